"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import re
from hashlib import sha256
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tracegrid.llm import pii
from tracegrid.llm.identifiers import find_identifiers
from tracegrid.llm.pii import RedactionPolicy, redact_personal_data, term_disclosures
from tracegrid.llm.queries import personal_data_spans, read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+-( )é😀٣019",
    "a@b.c",
    "256",
    "0001",
    "10.0.0.",
    "4111 1111 1111 1111",
    "+1 555",
    "000000",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(character) for character in value if character.isdigit()]
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
            return 12 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def make_address_corpus() -> list[str]:
    """Build a corpus of four letters sharing an address, duplicates of one note, and filler that makes some words common."""
    address = "Ask Zyxwen at Mulberry road, Kim@example.org today."
    letters = [f"{prose(n, 30)} {address} {prose(n + 9, 30)}" for n in range(4)]
    filler_texts = [
        f"{prose(n, 600)} Ask at the mule road today." for n in range(100, 300)
    ]
    return [*letters, *["Quoblet uses 10.1.2.3"] * 5, "Zyxwen waved.", *filler_texts]


@settings(max_examples=1500, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_spans(text)


def test_repetitive_input_does_not_take_quadratic_time():
    for unit in ("a", "1", "1.", "@a", "+1 ", "a.", "1 "):
        assert find_identifiers(unit * 300_000 + " and a@b.org")[-1].kind == "email"


def test_disclosure_is_mutual_information_normalised_by_entity_self_information(spark):
    texts = make_address_corpus()
    disclosures = dict(
        collect_sorted_rows(term_disclosures(make_documents(spark, texts)))
    )
    total = len(texts) + 1
    assert disclosures["mulberry"] == pytest.approx(1)
    assert disclosures["zyxwen"] == pytest.approx(log(total / 5) / log(total / 4))
    assert (
        disclosures["road"]
        == disclosures["mul*"]
        == pytest.approx(log(total / 204) / log(total / 4))
    )
    assert "quoblet" not in disclosures


def test_sensitive_terms_are_generalised_or_removed(spark, either_join):
    texts = make_address_corpus()
    redacted_address = "[REMOVED] at Mul* road, [EMAIL]"
    expected = [
        text.replace("Zyxwen at Mulberry road, Kim@example.org", redacted_address)
        for text in texts
    ]
    expected = [
        text.replace("10.1.2.3", "[IP]").replace("Zyxwen waved", "[REMOVED] waved")
        for text in expected
    ]
    assert collect_sorted_rows(
        redact_personal_data(make_documents(spark, texts))
    ) == list(enumerate(expected))


def test_terms_are_redacted_throughout_long_text(spark):
    filler = "and on " * 40_000
    texts = [
        *make_address_corpus(),
        f"Mulberry Kim@example.org {filler}Mulberry {filler}Mulberry",
    ]
    redacted_df = redact_personal_data(make_documents(spark, texts)).filter(
        f"doc_id = {len(texts) - 1}"
    )
    assert redacted_df.first().text.split(filler) == ["Mul* [EMAIL] ", "Mul* ", "Mul*"]


def test_policy_can_redact_terms_in_documents_without_identifiers(spark):
    redacted_df = redact_personal_data(
        make_documents(spark, make_address_corpus()), RedactionPolicy(everywhere=True)
    )
    assert collect_sorted_rows(redacted_df.filter("doc_id = 9")) == [
        (9, "[REMOVED] waved.")
    ]


def test_policy_can_skip_documents_without_identifiers(spark):
    redacted_texts = dict(
        collect_sorted_rows(
            redact_personal_data(
                make_documents(spark, make_address_corpus()),
                RedactionPolicy(everywhere=False),
            )
        )
    )
    assert (
        redacted_texts[9] == "Zyxwen waved."
        and "[REMOVED] at Mul* road, [EMAIL]" in redacted_texts[0]
    )


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_query_finds_sensitive_terms_in_every_document(
    spark, tmp_path, monkeypatch, sieve_is_full
):
    if sieve_is_full:
        monkeypatch.setattr(
            pii, "sieve", lambda table, key: lambda keys: np.ones(len(keys), bool)
        )
    filler = "and on " * 160_000
    cases = {
        "😀 ÅSGÅRD, not Åsgårds": "generalised:2:8",
        f"{filler}Åsgård": f"generalised:{len(filler)}:{len(filler) + 6}",
        None: "",
        "åsgård+4222 222 222 222Åsgård": "generalised:0:6,phone:6:23,card:7:23,generalised:23:29",
        "zyxwen@example.org Zyxwen": "email:0:18,removed:19:25",
    }
    background_texts = [
        *(f"Åsgård Zyxwen kim@example.org {n}" for n in range(20)),
        *["Åsgeir"] * 500,
    ]
    make_documents(spark, [*cases, *background_texts]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans_df = personal_data_spans(spark, str(tmp_path)).filter(
        f"doc_id < {len(cases)}"
    )
    assert collect_sorted_rows(spans_df, "doc_id", "spans") == list(
        enumerate(cases.values())
    )


def test_redaction_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    cases = [(text, text) for text in EDGE_CASE_TEXTS]
    cases += [
        (f"😀 {long_text} a@b.org", f"😀 {long_text} [EMAIL]"),
        ("call +4222 222 222 222!", "call [PHONE]!"),
    ]
    extra_rows = [
        (None, "x@y.org"),
        (None, "x@y.org"),
        (None, "no one"),
        (0, "4111-1111-1111-1111"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _ in cases], *extra_rows),
        "spans",
        "identity",
        "added",
    )
    redacted_df = redact_personal_data(docs)
    expected = [
        *enumerate(text for _, text in cases),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        (None, "no one"),
    ]
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        [*expected, (0, "[CARD]")]
    )
    assert redact_personal_data(docs.limit(0)).count() == 0


def test_query_matches_reference_spans_and_reports_none_for_clean_documents(
    spark, corpus_dir
):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    actual = collect_sorted_rows(personal_data_spans(spark, corpus_dir))
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *counts, digest, reported_spans in actual:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in reported_spans.split(",")
            if span.startswith(tuple(PATTERNS))
        ] == expected_spans
        assert expected_spans or not reported_spans
