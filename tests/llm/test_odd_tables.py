"""Run every corpus query on empty tables and on tables with nulls, duplicates and conflicting column names."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tracegrid.llm import queries

# Synthetic test data.
TEXTS = [*EDGE_CASE_TEXTS, prose(1), f"{prose(2)} kim@example.org", "x" * 100_000]
VECTORS = [
    [1.0, 0.0],
    [1.0, 0.01],
    [0.0, 0.0],
    [],
    [None, 1.0],
    [float("nan"), 0.0],
    [3e38, -3e38],
    [0.5],
]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        [(text, "en", "web") for text in TEXTS],
    ),
    "labels": ("doc_id long, quality int", [(0,), (1,), (1,)]),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(vector,) for vector in VECTORS],
    ),
    "pages": (
        "page_id long, url string",
        [(text,) for text in [*TEXTS, "://", "http://a.net/"]],
    ),
    "conversations": (
        "conv_id long, turn long, role string, text string",
        [(0, "user", text) for text in TEXTS],
    ),
}
QUERIES = [
    queries.embedding_duplicates,
    queries.document_quality,
    queries.chat_transcripts,
    queries.simhash_duplicates,
    queries.sentencepiece_round_trip,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.top_inner_products,
    queries.document_shards,
]


def with_duplicates_and_nulls(rows: list[tuple]) -> list[tuple]:
    """Assign ids, duplicate every row, and add copies of the last two rows with each column set to null in turn."""
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    rows_with_nulls = [
        (*row[:i], None, *row[i + 1 :])
        for row in rows_with_ids[-2:]
        for i in range(len(row))
    ]
    return 2 * rows_with_ids + rows_with_nulls


@pytest.fixture(scope="module")
def results(
    spark, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[dict[tuple, Future]]:
    sources = (
        file.read_text("utf-8")
        for file in files("tracegrid.llm").iterdir()
        if file.name.endswith(".py")
    )
    internal_names = {
        name for source in sources for name in re.findall('"([a-z_0-9]+)"', source)
    }
    base_dir = tmp_path_factory.mktemp("corpora")
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(with_duplicates_and_nulls(rows), schema).coalesce(1)
        conflicting_df = with_conflicting_columns(
            df, *sorted(internal_names - set(df.columns))
        )
        for variant, variant_df in {
            "odd": df,
            "cluttered": conflicting_df,
            "empty": df.limit(0),
        }.items():
            variant_df.write.parquet(f"{base_dir}/{variant}/{name}.parquet")

    def run_query(query, variant: str) -> list[str]:
        return sorted(map(repr, query(spark, f"{base_dir}/{variant}").collect()))

    with ThreadPoolExecutor(4) as pool:
        variants = ("odd", "cluttered", "empty")
        yield {
            (query, variant): pool.submit(run_query, query, variant)
            for query in QUERIES
            for variant in variants
        }


@pytest.mark.parametrize("query", QUERIES)
def test_ignores_extra_columns_and_returns_no_rows_for_empty_input(results, query):
    assert results[query, "cluttered"].result() == results[query, "odd"].result() != []
    assert results[query, "empty"].result() == []
