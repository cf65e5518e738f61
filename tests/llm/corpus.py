"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mir", "ten", "su", "vra", "nel", "o", "pi", "dus", "é", "ban"]
COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "a",
    "a  b ",
    " lead",
    "▁x ▁",
    "ß İ 漢字かな 😀\x00",
    "<s></s>",
    "x\r\ny\u00a0z\x1c",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate reproducible sentences of synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(words)
    ).capitalize()


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    *extra_rows: tuple[int | None, str | None],
) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with ids 0, 1, ..., followed by ``extra_rows`` with explicit ids."""
    return spark.createDataFrame(
        [*enumerate(texts), *extra_rows], "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("clutter") for name in (*names, "a.b")})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours: dict[int, list[int]] = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    labels: dict[int, int] = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels
