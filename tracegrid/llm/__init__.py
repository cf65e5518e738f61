"""Text corpus preparation for LLM training: filtering, deduplication, tokenization, sequence packing and sharding."""
