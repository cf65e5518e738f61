"""Convert logged chat turns to training texts, dropping conversations that are a prefix of a longer one.

Services often log a snapshot of the whole history with every new turn. Each turn therefore gets a rolling hash of its
conversation prefix, and a conversation is dropped if its final hash matches a non-final hash of another. Hashing and
deduplication shuffle digests only. The texts are shuffled once, for rendering, after a bitmap of the retained ids has
filtered out snapshots and each task has deduplicated its own rows. Everything uses built-in Spark SQL.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.llm.columns import text_or_empty
from tracegrid.llm.spread import prefilter_by_bitmap, with_group_index
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.storage import materialize

TURNS_PER_PART = 1024
_TURN_KEY = ["conv_id", "place"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def defuse(self, text: Column) -> Column:
        """Replace the template's delimiters with U+FFFD, so that a message cannot inject a fake turn."""
        return F.regexp_replace(
            text, f"{re.escape(self.opening)}|{re.escape(self.closing)}", "�"
        )


def _with_turn_sort_key(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add the sort key ``place``: the turn number (nulls last), then a digest of role and text."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.unknown_role))
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, text_or_empty()), 256)
    ).substr(1, 16)
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", digest.alias("digest")
    )
    valid_turns = turns.filter(F.col("conv_id").isNotNull())
    return valid_turns.select(
        "conv_id",
        sort_key.alias("place"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _prefix_hashes(indexed_turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn, plus the conversation's ``n_turns``.

    The rolling hash XORs hashes of position and digest, so a block needs only one aggregate per preceding block.
    """
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "place.digest")
        for name in _HASH_COLUMNS
    }
    turns = indexed_turns.withColumns(turn_hashes).drop("place")
    conv_window = Window.partitionBy("conv_id")
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count("*").alias("size"),
        *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS),
    )
    preceding_hashes = {
        name: F.bit_xor(name).over(conv_window.orderBy("block")).bitwiseXOR(F.col(name))
        for name in _HASH_COLUMNS
    }
    block_prefixes = blocks.select(
        "conv_id",
        "block",
        F.sum("size").over(conv_window).alias("n_turns"),
        F.struct(
            *(value.alias(name) for name, value in preceding_hashes.items())
        ).alias("earlier"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("position")
    rolling_hashes = [
        F.bit_xor(name)
        .over(block_window)
        .bitwiseXOR(F.col("earlier")[name])
        .alias(name)
        for name in _HASH_COLUMNS
    ]
    return turns.join(block_prefixes.hint("merge"), ["conv_id", "block"]).select(
        "conv_id", "position", "n_turns", *rolling_hashes
    )


def _find_maximal_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_turns, n_copies)`` for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest id.
    """
    prefixes = materialize(_prefix_hashes(indexed_turns), "prefixes")
    is_last_turn = F.col("position") == F.col("n_turns") - 1
    by_hash = prefixes.filter(is_last_turn).groupBy(*_HASH_COLUMNS, "n_turns")
    conversations = by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return conversations.join(
        prefixes.filter(~is_last_turn).select(*_HASH_COLUMNS).distinct(),
        _HASH_COLUMNS,
        "left_anti",
    ).drop(*_HASH_COLUMNS)


def _loss_mask_spans(turns: Column) -> Column:
    """Return the spans of the trained role's text within the concatenation of a part's rendered turns."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["rendered"])
        span = F.struct(
            (acc["end"] + turn["trained_from"]).alias("start"), (end - 1).alias("end")
        )
        spans = F.when(turn["trained_from"].isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<end: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations from logged turns ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (identical conversations, including this one), ``text`` and
    ``trained_spans``: the end-exclusive code point offsets of each reply by the trained role, including its closing
    delimiter. Each conversation is one row with part 0, or several parts if it has more than ``turns_per_part`` turns.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Duplicate rows count once.
    Distinct turns with the same number are all kept, ordered by digest, and unnumbered turns sort last. A null text is
    treated as empty, a null role as the template's unknown role, and rows with a null ``conv_id`` are dropped. Other
    columns are ignored; empty input gives an empty result.
    """
    keyed_turns = _with_turn_sort_key(turns, template)
    indexed_turns = with_group_index(
        keyed_turns.select(*_TURN_KEY).distinct(), "conv_id", ["place"], "position"
    )
    last_part = F.floor((F.col("n_turns") - 1) / turns_per_part).cast("int")
    maximal_parts = _find_maximal_conversations(indexed_turns).withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    )
    maximal_parts = materialize(maximal_parts, "maximal")

    part = F.floor(F.col("position") / turns_per_part).cast("int")
    overflow_turns = materialize(
        indexed_turns.select(*_TURN_KEY, part.alias("part")).filter("part > 0"),
        "overflow",
    )
    candidate_turns = prefilter_by_bitmap(keyed_turns, maximal_parts, "conv_id")
    turns_with_part = candidate_turns.join(
        broadcast_if_fits(overflow_turns), _TURN_KEY, "left"
    ).fillna({"part": 0})
    header = F.concat(
        F.lit(template.opening), template.defuse(F.col("role")), F.lit("\n")
    )
    rendered_turn = F.struct(
        "place",
        F.concat(
            header, template.defuse(F.col("text")), F.lit(template.closing + "\n")
        ).alias("rendered"),
        F.when(F.col("role") == template.trained_role, F.length(header)).alias(
            "trained_from"
        ),
    )
    parts = turns_with_part.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(rendered_turn)).alias("turns")
    )
    rendered_parts = parts.join(broadcast_if_fits(maximal_parts), ["conv_id", "part"])
    return rendered_parts.withColumns(
        {
            "text": F.array_join("turns.rendered", ""),
            "trained_spans": _loss_mask_spans(F.col("turns")),
        }
    ).drop("turns")
