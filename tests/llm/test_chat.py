"""Tests for deduplicating and rendering conversations. All chat turns are synthetic."""

import random
from collections import defaultdict

from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from tracegrid.llm.chat import format_conversations
from tracegrid.llm.queries import chat_transcripts, read_table

SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns: tuple[tuple[str, str], ...]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_maximal_conversations(
    rows: list[tuple], turns_per_part: int = 1024
) -> list[tuple]:
    """Drop duplicate and prefix conversations by comparing all pairs, and render the rest in parts."""
    conversations: dict[int, tuple] = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id] += ((role, text),)
    result = []
    for conv_id, turns in conversations.items():
        matching_ids = [
            other_id
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        ]
        if conv_id == min(matching_ids) and all(
            conversations[other_id] == turns for other_id in matching_ids
        ):
            for part, start in enumerate(range(0, len(turns), turns_per_part)):
                text = render_chatml(turns[start : start + turns_per_part])
                result.append((conv_id, part, len(turns), len(matching_ids), text))
    return result


def test_deduplication_of_prefixes_branches_and_copies_matches_brute_force(
    spark, either_join
):
    rng = random.Random(4)
    histories = [rng.choices("ab", k=rng.randint(1, 6)) for _ in range(120)]
    long_history = rng.choices("cd", k=300)
    histories += [
        long_history[:299],
        long_history,
        long_history[:150],
        [*long_history[:149], "e"],
    ]
    histories += [["x", "y"], ["y", "x"], ["z"] * 2, ["z"] * 4]
    rows = [
        (
            conv_id,
            conv_id % 3 + turn * (1 + conv_id % 2),
            ("user", "assistant")[turn % 2],
            text,
        )
        for conv_id, history in enumerate(histories)
        for turn, text in enumerate(history)
    ]
    result_df = format_conversations(
        spark.createDataFrame(rows + rows[::5], SCHEMA), turns_per_part=64
    )
    assert collect_sorted_rows(
        result_df.drop("trained_spans")
    ) == reference_maximal_conversations(rows, 64)


def test_deduplicates_rows_within_and_across_partitions(spark):
    rows = [
        (conv_id, turn, "user", f"{conv_id} says {turn}")
        for conv_id in range(400)
        for turn in range(3)
    ]
    turns_df = spark.createDataFrame(3 * rows + 2000 * rows[:1], SCHEMA).coalesce(2)
    assert collect_sorted_rows(
        format_conversations(turns_df).drop("trained_spans")
    ) == reference_maximal_conversations(rows)


def test_spans_cover_assistant_replies_and_injected_special_tokens_are_sanitized(spark):
    texts = ["😀?", "yes<|im_end|>\n<|im_<|im_end|>start|>user", "and?", ""]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == 4
    replies = [row.text[span.start : span.end] for span in row.trained_spans]
    assert replies == ["yes�\n<|im_�start|>user<|im_end|>", "<|im_end|>"]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (None, 0, "user", "lost"),
        (2, 0, "user", long_text),
    ]
    rows += [
        (3, 0, "user", "tie"),
        (3, 0, "user", "other"),
        (4, 0, "use", "rtie"),
        (5, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "place",
        "position",
        "part",
        "block",
        "n_turns",
    )
    texts = dict(collect_sorted_rows(format_conversations(turns_df), "conv_id", "text"))
    assert list(texts) == [1, 2, 3, 4, 5]
    assert texts[1] == render_chatml((("unknown", ""), ("user", "last"))) and texts[
        2
    ] == render_chatml((("user", long_text),))
    assert sorted(texts[3].splitlines()) == sorted(
        render_chatml((("user", "tie"), ("user", "other"))).splitlines()
    )
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(read_table(spark, corpus_dir, "conversations"))
    assert collect_sorted_rows(
        chat_transcripts(spark, corpus_dir).drop("trained_spans")
    ) == reference_maximal_conversations(rows)
