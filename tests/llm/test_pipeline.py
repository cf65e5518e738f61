"""End-to-end tests for the corpus pipeline. The injected addresses and names are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tracegrid.llm.identifiers import find_identifiers
from tracegrid.llm.queries import read_table
from tracegrid.storage import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    original = prose(1, 3000)
    injected_texts = [
        original,
        original,
        original + " end",
        f"{prose(2)} kim@example.org",
        "BUY!! NOW!! " * 80,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (10_000 + n, text, None, None, None) for n, text in enumerate(injected_texts)
    ]
    docs = read_table(spark, corpus_dir, "documents").unionByName(
        spark.createDataFrame(rows + rows[:1], SCHEMA)
    )
    results = [with_conflicting_columns(docs, "identity", "kept", "spans", "length")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), "stage"))
    input_df, filtered_df, deduplicated_df, redacted_df, packed_df = results

    assert (
        input_df.dtypes
        == filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
    )
    is_injected = "doc_id BETWEEN 10000 AND 10008"
    assert [
        row[0] - 10_000
        for row in collect_sorted_rows(filtered_df.filter(is_injected), "doc_id")
    ] == [0, 0, 1, 2, 3]
    assert collect_sorted_rows(redacted_df.filter(is_injected), "doc_id", "text") == [
        (10_000, original),
        (10_003, f"{prose(2)} [EMAIL]"),
    ]
    unredacted_texts = dict(collect_sorted_rows(deduplicated_df, "doc_id", "text"))
    for doc_id, text, n_chars in collect_sorted_rows(
        redacted_df, "doc_id", "text", "n_chars"
    ):
        assert not find_identifiers(text) and n_chars == len(text)
        assert text == unredacted_texts[doc_id] or find_identifiers(
            unredacted_texts[doc_id]
        )
    assert [
        row[0] for row in collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id")
    ] == list(unredacted_texts)


def test_sensitive_name_is_redacted_in_documents_without_identifiers(spark, tmp_path):
    texts = [
        "Zyxwen waved.",
        *(f"Zyxwen kim@example.org {n}" for n in range(4)),
        *["No one waved."] * 200,
    ]
    docs = spark.createDataFrame(
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)], SCHEMA
    )
    redacted_df = corpus_pipeline.hide_personal_data(
        spark, docs.coalesce(3), str(tmp_path)
    )
    expected = [
        text.replace("Zyxwen", "[REMOVED]").replace("kim@example.org", "[EMAIL]")
        for text in texts
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


@pytest.mark.parametrize("count", [0, 12])
def test_run_packs_documents_from_input_directory(spark, tmp_path, count):
    rows = [(n, prose(n // 2), "en", "web", None) for n in range(count)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.range(count).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (n,) for n in range(0, count, 2)
    ]
