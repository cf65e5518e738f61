"""Tests for the quality classifier's held-out accuracy and the shrinkage of site priors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tracegrid.llm.quality import drop_low_quality, score_quality, url_levels
from tracegrid.llm.queries import document_quality, read_table, site_levels

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed).upper().replace(" ", "$$$ ")


def test_held_out_accuracy(spark, corpus_dir):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, labels.filter("doc_id % 2 = 0"), *site_levels())
    held_out = scores.drop("quality").join(labels.filter("doc_id % 2 = 1"), "doc_id")
    outcomes = np.array(collect_sorted_rows(held_out, "quality", "kept"))
    assert outcomes[outcomes[:, 0] == 1, 1].mean() > 0.98
    assert outcomes[outcomes[:, 0] == 0, 1].mean() < 0.1
    assert collect_sorted_rows(
        document_quality(spark, corpus_dir), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_site_prior_decides_borderline_text_and_sparse_sites_shrink_to_corpus_mean(
    spark, either_join
):
    borderline_text = prose(0, 60) + junk(0)[:500]
    sections = {
        "good.org/a": (60, 0),
        "good.org/b": (40, 0),
        "bad.org/a": (0, 60),
        "bad.org/b": (0, 40),
    }
    sections |= {
        "mixed.org/news": (50, 0),
        "mixed.org/ads": (0, 50),
        "good.org/new": (0, 0),
        "bad.org/new": (0, 0),
    }
    sections |= {"new.org/a": (0, 0), "small.org/a": (1, 0)}
    pages = [
        (section, borderline_text, index % 2) for index, section in enumerate(sections)
    ]
    for section, (good_count, bad_count) in sections.items():
        pages += [(section, prose(len(pages) + n), 1) for n in range(good_count)]
        pages += [(section, junk(len(pages) + n), 0) for n in range(bad_count)]
    rows = [
        (doc_id, text, f"https://{section}/{doc_id}")
        for doc_id, (section, text, _) in enumerate(pages)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    labels = spark.createDataFrame(
        [(doc_id, page[2]) for doc_id, page in enumerate(pages)], LABELS_SCHEMA
    )

    scores = sorted(score_quality(docs, labels, *url_levels(F.col("url"))).collect())
    by_section = dict(zip(sections, scores))
    assert [
        by_section[name].kept
        for name in ("good.org/a", "good.org/new", "mixed.org/news")
    ] == [True] * 3
    assert [
        by_section[name].kept for name in ("bad.org/a", "bad.org/new", "mixed.org/ads")
    ] == [False] * 3
    assert by_section["new.org/a"].path_quality == pytest.approx(0.5, abs=0.02)
    assert by_section["mixed.org/ads"].host_quality == pytest.approx(0.5, abs=0.02)
    assert (
        by_section["new.org/a"].path_quality
        < by_section["small.org/a"].path_quality
        < by_section["good.org/a"].path_quality
    )
    assert [row.kept for row in scores[len(sections) :]] == [
        page[2] == 1 for page in pages[len(sections) :]
    ]


def test_quality_filter_handles_edge_case_rows_and_labels(spark):
    texts = [
        *map(prose, range(30)),
        *map(junk, range(30)),
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
    ]
    docs = make_documents(
        spark, texts, (0, prose(0)), (None, prose(77)), (None, junk(77))
    )
    docs = with_conflicting_columns(
        docs, "identity", "host", "features", "quality", "kept"
    )
    label_rows = [(n, int(n < 30)) for n in range(60)] + [
        (0, 1),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, LABELS_SCHEMA), "vote"
    )
    null_levels = (F.lit(None), F.lit(None))

    filtered_df = drop_low_quality(docs, labels, *null_levels)
    assert filtered_df.columns == docs.columns
    expected = [(None, prose(77)), (0, prose(0)), *((n, prose(n)) for n in range(30))]
    assert (
        collect_sorted_rows(
            filtered_df.filter("doc_id IS NULL OR doc_id < 64"), "doc_id", "text"
        )
        == expected
    )
    assert set(
        collect_sorted_rows(
            score_quality(docs, labels.limit(0), *null_levels), "quality"
        )
    ) == {(0.5,)}
    assert drop_low_quality(docs.limit(0), labels, *null_levels).count() == 0
