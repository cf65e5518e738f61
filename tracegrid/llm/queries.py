"""Queries that run each corpus operator with production parameters, given a Spark session and a data directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.llm.chat import format_conversations
from tracegrid.llm.columns import text_or_empty
from tracegrid.llm.embedding_dedup import find_near_duplicate_vectors
from tracegrid.llm.identifiers import IDENTIFIER_KINDS
from tracegrid.llm.packing import SEQUENCE_TOKENS, pack_pieces
from tracegrid.llm.pii import find_personal_data
from tracegrid.llm.quality import score_quality
from tracegrid.llm.search import quantise, top_k_inner_products
from tracegrid.llm.sentence_pieces import PieceModel, round_trip
from tracegrid.llm.sharding import assign_shards, shard_for_key
from tracegrid.llm.simhash import find_near_duplicate_texts
from tracegrid.llm.tokens import TextEncoder, tokenize_and_chunk
from tracegrid.llm.urls import build_host_word_rules, classify_urls, build_site_rule

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
DOCUMENT_END_ID = 0
SITE_RULES = (
    build_site_rule("block", "net"),
    build_site_rule("allow", "example.net", "/en/"),
    build_site_rule("block", "example.com", "/de/"),
    build_site_rule("allow", "org", "/fr/"),
)
QUANTISATION_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (
        files("tracegrid.llm")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def site_levels() -> tuple[Column, Column]:
    """Return the source and language columns, which serve as host and path for documents without a URL."""
    return F.col("source"), F.col("lang")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree at cosine similarity >= 0.95, its component and whether it is the representative."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's evidence, site priors and posterior quality, and whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, *site_levels()).drop("identity")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant reply spans, dropping snapshots of other conversations."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component at Hamming distance <= 3."""
    components = find_near_duplicate_texts(
        read_table(spark, data_dir, "documents")
    ).drop("identity")
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    model = PieceModel.load(get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    return round_trip(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, with a checksum replacing its ids."""
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    pieces = tokenize_and_chunk(docs, encoder, SEQUENCE_TOKENS, DOCUMENT_END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site rule, falling back to keywords in its host name."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), [*SITE_RULES, *build_host_word_rules()]
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of its identifier spans and all spans to redact.

    The spans to redact include high-disclosure terms.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, return the 20 other vectors with the highest inner product after quantisation."""
    vector = quantise(F.col("embedding"), QUANTISATION_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        vectors,
        NUM_NEIGHBOURS,
        skip_own=True,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with 24 shards, and its shard after adding one more."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    )
