"""Redact personal data and terms that could re-identify it (based on Sanchez and Batet's C-sanitisation).

The protected entities are the identifiers found in the corpus. Masking an identifier is not enough if a street name or
nickname that almost always co-occurs with it remains. The information a term t reveals about an entity e is their
pointwise mutual information, ``log(P(t, e) / (P(t) P(e)))``. The entity is fully disclosed when this reaches its
information content, ``-log P(e)``, and the ratio of the two is the term's disclosure score. Probabilities are fractions
of all documents; ``P(t, e)`` only counts terms within the entity's context window. A high-disclosure term is
generalised to its stem if the stem has low disclosure, and removed otherwise.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.arrays import chunk_by_bytes, iter_texts
from tracegrid.llm.columns import document_key, text_or_empty
from tracegrid.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    canonical_entity_name,
    find_identifiers,
)
from tracegrid.llm.shipping import limit_arrow_batch_size
from tracegrid.llm.spread import salted_left_join, prefiltered_inner_join, sieve
from tracegrid.llm.terms import (
    STEM_LENGTH,
    WORD,
    document_counts,
    locate_terms,
    stem,
    build_word_char_mask,
)
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.storage import materialize

GENERALISED, REMOVED = "generalised", "removed"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_WORD_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class RedactionPolicy:
    """Criteria for redacting a term.

    The term must have a disclosure of at least ``max_disclosure`` for an entity and occur within ``window`` words of
    it in at least ``min_texts`` distinct texts, so that neither chance nor exact duplicates count as evidence. Such a
    term identifies the entity on its own, so it is redacted in all documents. If ``everywhere`` is false, it is
    redacted only in documents that contain an identifier.
    """

    max_disclosure: float = 0.9
    window: int = 8
    min_texts: int = 3
    everywhere: bool = True


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace the spans with spaces, preserving the offsets of the remaining words."""
    parts, cursor = [], 0
    for _, start, end in spans:
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _with_stems(words: set[str]) -> set[str]:
    return words | {stem(word) for word in words}


def _identifier_spans(text: Column) -> Column:
    @F.arrow_udf(_SPANS_SCHEMA)
    def find_identifiers_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_identifiers(text) for text in iter_texts(texts)], _SPANS_ARROW_TYPE
        )

    return find_identifiers_udf(text)


def _entity_contexts(text: Column, window: int) -> Column:
    """Return each entity in a text, as a hash, with the ``terms`` and stems in its context window."""
    arrow_type = pa.list_(
        pa.struct([("entity", pa.int64()), ("terms", pa.list_(pa.string()))])
    )

    def extract_contexts(text: str) -> list[tuple[int, list[str]]]:
        spans, contexts = find_identifiers(text), {}
        if not spans:
            return []
        words = np.fromiter(
            map(re.Match.span, WORD.finditer(_mask_spans(text, spans))),
            np.dtype((np.int32, 2)),
        )
        for span, index in zip(
            spans, np.searchsorted(words[:, 0], [span.start for span in spans])
        ):
            terms = contexts.setdefault(
                xxhash.xxh64_intdigest(canonical_entity_name(text, span).encode()) >> 1,
                set(),
            )
            terms.update(
                text[start:end].lower()
                for start, end in words[max(index - window, 0) : index + window]
            )
        return [
            (entity, sorted(_with_stems(terms))) for entity, terms in contexts.items()
        ]

    @F.arrow_udf("array<struct<entity: long, terms: array<string>>>")
    def extract_contexts_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_contexts(text) for text in iter_texts(texts)], arrow_type
        )

    return extract_contexts_udf(text)


def _compute_disclosures(
    texts: DataFrame, identifiers: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Compute the maximum ``disclosure`` of each term or stem that co-occurs with an entity often enough."""
    contexts = identifiers.select("identity.text_hash", F.inline("contexts"))
    entities = contexts.groupBy("entity").agg(F.count("*").alias("mentions"))
    entities = materialize(
        entities.filter(F.col("mentions") >= policy.min_texts), "entities"
    )
    frequent = salted_left_join(
        contexts, entities, "entity", spread_by="text_hash"
    ).filter(F.col("mentions").isNotNull())
    cooccurrences = frequent.withColumn("term", F.explode("terms")).groupBy(
        "entity", "mentions", "term"
    )
    pairs = cooccurrences.agg(
        F.count("*").alias("together"), F.count_distinct("text_hash").alias("texts")
    )
    pairs = materialize(pairs.filter(F.col("texts") >= policy.min_texts), "pairs")

    candidate_terms = materialize(pairs.select("term").distinct(), "suspects")
    partial_counts = texts.select("text").mapInArrow(
        document_counts, "term string, documents long"
    )
    counts_by_term = prefiltered_inner_join(
        partial_counts, candidate_terms, "term"
    ).groupBy("term")
    doc_frequencies = materialize(
        counts_by_term.agg(F.sum("documents").alias("documents")), "frequencies"
    )

    # Add one to the document count so that an entity mentioned in every document has non-zero information content.
    information_content = F.log((identifiers.count() + 1) / F.col("mentions"))
    pmi = information_content + F.log(
        F.col("together") / F.greatest("documents", "together")
    )
    pair_stats = salted_left_join(pairs, doc_frequencies, "term", spread_by="entity")
    return pair_stats.groupBy("term").agg(
        F.max(pmi / information_content).alias("disclosure")
    )


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join the materialized ``terms`` to their occurrences outside identifiers.

    A prefilter drops most other words before they leave the workers.
    """
    term_filter = sieve(terms, "term")
    arrow_type = pa.struct(
        [
            ("row", pa.int32()),
            ("term", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
        ]
    )

    def locate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_char_mask = build_word_char_mask()
        for batch in batches:
            doc_keys = batch["identity"]
            for chunk in chunk_by_bytes(batch["text"]):
                masked_texts = [
                    _mask_spans(text, find_identifiers(text))
                    for text in chunk.to_pylist()
                ]
                occurrences = locate_terms(masked_texts, term_filter, word_char_mask)
                while rows := list(islice(occurrences, _WORD_BATCH_SIZE)):
                    output_batch = pa.RecordBatch.from_struct_array(
                        pa.array(rows, arrow_type)
                    )
                    yield output_batch.set_column(
                        0, "identity", doc_keys.take(output_batch["row"])
                    )
                doc_keys = doc_keys[len(chunk) :]

    schema = f"identity {texts.dtypes[0][1]}, term string, start int, end int"
    return prefiltered_inner_join(
        texts.mapInArrow(locate_candidates, schema), terms, "term"
    )


def _term_spans(texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Collect the spans of high-disclosure terms into ``added``, for each document that contains any."""
    stems = risky_terms.filter(F.col("term").endswith("*")).select(
        F.col("term").alias("stem"), "disclosure"
    )
    terms = risky_terms.select(
        "term", F.concat(F.left("term", F.lit(STEM_LENGTH)), F.lit("*")).alias("stem")
    )
    can_generalise = F.col("disclosure").isNull() & (F.length("term") > STEM_LENGTH)
    actions = salted_left_join(terms, stems, "stem", spread_by="term")
    actions = actions.select(
        "term", F.when(can_generalise, GENERALISED).otherwise(REMOVED).alias("kind")
    )

    occurrences = _find_term_occurrences(texts, materialize(actions, "actions"))
    return occurrences.groupBy("identity").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("added")
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("identity"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )


def _scan(texts: DataFrame, policy: RedactionPolicy) -> tuple[DataFrame, DataFrame]:
    """Return the identifier ``spans`` of each document and the disclosure score of each term."""
    limit_arrow_batch_size(texts.sparkSession)
    spans = _identifier_spans(F.col("text"))
    contexts = _entity_contexts(F.col("text"), policy.window)
    identifiers = materialize(
        texts.select("identity", spans.alias("spans"), contexts.alias("contexts")),
        "identifiers",
    )
    return identifiers.drop("contexts"), _compute_disclosures(
        texts, identifiers, policy
    )


def term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``(term, disclosure)`` for all terms and stems with enough evidence, to help choose a threshold."""
    return _scan(_select_keyed_texts(docs), policy)[1]


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Locate identifiers and high-disclosure terms in documents ``(doc_id, text)``.

    Returns one row per input row with ``doc_id``, ``spans`` and ``identity``. Each span has a ``kind`` (one of
    ``IDENTIFIER_KINDS``, ``GENERALISED`` or ``REMOVED``), a ``start`` and an exclusive ``end`` in code points. Spans
    are sorted by start, then kind. A null or empty text has no spans. Duplicate rows count as separate documents but
    not as distinct texts, and get identical results. Other columns are ignored; empty input gives an empty result.
    """
    texts = _select_keyed_texts(docs)
    identifiers, disclosures = _scan(texts, policy)
    risky_terms = materialize(
        disclosures.filter(F.col("disclosure") >= policy.max_disclosure), "revealing"
    )
    term_spans = materialize(_term_spans(texts, risky_terms), "added")
    applicable_term_spans = F.when(
        F.lit(policy.everywhere) | (F.size("spans") > 0), F.col("added")
    )
    kind_order = F.array(*map(F.lit, (*IDENTIFIER_KINDS, GENERALISED, REMOVED)))
    sortable_spans = F.transform(
        F.concat(
            "spans", F.coalesce(applicable_term_spans, F.array().cast(_SPANS_SCHEMA))
        ),
        lambda span: F.struct(
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        ),
    )
    joined = identifiers.join(broadcast_if_fits(term_spans), "identity", "left")
    return joined.select(
        "identity.doc_id",
        F.sort_array(sortable_spans)["span"].alias("spans"),
        "identity",
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [
                text[cursor:start],
                stem(text[start:end]) if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact the spans from ``find_personal_data`` in ``text``, keeping all rows and columns of ``docs``.

    An identifier is replaced by a tag such as ``[EMAIL]``, and overlapping identifiers share the first tag. A term is
    replaced by its stem, such as ``Mul*``, or by ``[REMOVED]``. Texts without spans, including nulls, are unchanged and
    are not sent from the JVM to the redaction UDF.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_lists = (
            [Span(**span) for span in doc_spans.as_py() or ()] for doc_spans in spans
        )
        return pa.array(
            [
                _redact(text, doc_spans)
                for text, doc_spans in zip(iter_texts(texts), span_lists)
            ],
            pa.string(),
        )

    docs_with_pii = find_personal_data(docs, policy).filter(F.size("spans") > 0)
    edits = materialize(docs_with_pii.select("identity", "spans").distinct(), "edits")
    needs_redaction = edits["spans"].isNotNull()
    redacted_text = redact_udf(
        F.when(needs_redaction, F.make_valid_utf8("text")), edits["spans"]
    )
    joined = docs.join(
        broadcast_if_fits(edits), document_key() == edits["identity"], "left"
    )
    joined = joined.withColumn(
        "text", F.when(needs_redaction, redacted_text).otherwise(F.col("text"))
    )
    return joined.drop(edits["identity"], edits["spans"])
