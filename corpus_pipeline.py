"""Turn raw documents into packed training sequences: quality filtering, near-deduplication, PII redaction and packing.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus tables. Every stage
except the last preserves the document schema. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.llm.pii import redact_personal_data
from tracegrid.llm.quality import drop_low_quality
from tracegrid.llm.queries import build_packing_manifest, read_table, site_levels
from tracegrid.llm.simhash import drop_near_duplicates
from tracegrid.storage import save, create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or, based on the corpus labels, are more likely low quality than not."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"), *site_levels())


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers and sensitive terms, and recompute ``n_chars``. All rows are kept, including null texts."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. A null or empty text yields a single EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing manifest.

    Each stage's output is written to shared storage and read back, after which its intermediate tables are deleted.
    """
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), f"{scratch_dir}/{stage_name}")
    return docs
