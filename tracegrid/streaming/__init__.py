"""Structured Streaming jobs that incrementally update tables from log, sample and minute streams."""
