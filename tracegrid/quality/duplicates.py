"""Reports on duplicate timestamps and overlapping source files."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    MINUTE,
    to_microseconds,
    month_of,
    month_start,
    period_index,
)
from tracegrid.functions.numbers import null_if_missing
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.operators.reshape import scope_columns
from tracegrid.operators.samples import (
    READ_ORDER,
    first_in_read_order,
    has_skewed_minute,
    filter_valid_time,
)
from tracegrid.session import get_shuffle_partitions
from tracegrid.storage import materialize
from tracegrid.variables import GASES_ONLY_ANALYZER

FILES_PER_SLICE = 128

# Enough bits to hold any timestamp up to the year 9999 in microseconds.
_TIME_BITS = 59

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def _salted_pair_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join files under the aliases ``a`` and ``b``, salting join keys that are skewed on the right side."""
    salt_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / FILES_PER_SLICE).alias("slices")
    )
    skewed_keys = broadcast_if_fits(
        materialize(salt_counts.filter(F.col("slices") > 1), "crowded-keys")
    )
    left, right = (
        side.join(skewed_keys, keys, "left").fillna({"slices": 1})
        for side in (left, right)
    )
    left = left.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    right = right.withColumn("slice", F.pmod(F.xxhash64("source_file"), "slices"))
    repartitioned = right.repartition(
        get_shuffle_partitions(right.sparkSession), *keys, "slice"
    ).hint("merge")
    return left.alias("a").join(repartitioned.alias("b"), [*keys, "slice"])


def _find_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Return pairs of files from the same site where one starts within the other's time span.

    Each span is decomposed into a few dyadic intervals (aligned cells whose lengths are powers of two), and each start
    time falls in one cell per length. An equi-join on the cell matches exactly the overlapping pairs, however long or
    dense the spans are.
    """
    levels = spans.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_TIME_BITS)))
    )
    start = to_microseconds("start")
    end = to_microseconds("end")
    level = F.col("level")
    first_cell = F.call_function("shiftright", start - 1, level) + 1
    stop_cell = F.call_function("shiftright", end + 1, level)
    # Among a level's fully covered cells, only the first and last can lack a sibling to merge with at the next level.
    unpaired_cells = F.array_compact(
        F.array(
            F.when(first_cell % 2 == 1, first_cell),
            F.when(stop_cell % 2 == 1, stop_cell - 1),
        )
    )
    covering_cells = levels.filter(first_cell < stop_cell).withColumn(
        "cell", F.explode(unpaired_cells)
    )
    start_cells = levels.withColumn("cell", F.call_function("shiftright", start, level))
    return (
        _salted_pair_join(covering_cells, start_cells, ["site", "level", "cell"])
        .filter(
            (F.col("a.start") < F.col("b.start"))
            | (F.col("a.source_file") < F.col("b.source_file"))
        )
        .select(
            "site",
            F.least("a.source_file", "b.source_file").alias("file_a"),
            F.greatest("a.source_file", "b.source_file").alias("file_b"),
            F.col("b.start").alias("overlap_start"),
            F.least("a.end", "b.end").alias("overlap_end"),
        )
    )


def _count_shared_times(samples: DataFrame) -> DataFrame:
    """Count the timestamps shared by each pair of files.

    Timestamps that occur in the same set of files are grouped by a 128-bit fingerprint of that set. The self-join then
    pairs files once per set instead of once per timestamp, and only pairs files that actually overlap.
    """
    time_key = ["utc_time", "site"]
    file_times = (
        samples.select(*time_key, "source_file").distinct().repartition(*time_key)
    )
    file_sets = (
        file_times.groupBy(*time_key)
        .agg(
            F.count("*").alias("files"),
            F.struct(
                *(F.bit_xor(F.xxhash64(F.lit(seed), "source_file")) for seed in (0, 1))
            ).alias("fingerprint"),
        )
        .filter(F.col("files") > 1)
        .groupBy("site", "fingerprint")
        .agg(F.min("utc_time").alias("utc_time"), F.count("*").alias("times"))
    )
    set_members = materialize(
        file_times.join(file_sets, time_key).drop("fingerprint"), "shared-times"
    )
    return (
        _salted_pair_join(set_members, set_members, time_key)
        .select(
            "site",
            "a.times",
            F.col("a.source_file").alias("file_a"),
            F.col("b.source_file").alias("file_b"),
        )
        .filter(F.col("file_a") < F.col("file_b"))
        .groupBy("site", "file_a", "file_b")
        .agg(F.sum("times").alias("shared_times"))
    )


def find_file_overlaps(samples: DataFrame) -> DataFrame:
    """Return pairs of a site's source files whose time spans overlap or touch, with their shared timestamp count."""
    samples = filter_valid_time(samples).filter(
        F.col("site").isNotNull() & F.col("source_file").isNotNull()
    )
    spans = samples.groupBy("site", "source_file").agg(
        F.min("utc_time").alias("start"), F.max("utc_time").alias("end")
    )
    pairs = _find_overlapping_spans(materialize(spans, "spans"))
    return pairs.join(
        _count_shared_times(samples), ["site", "file_a", "file_b"], "left"
    ).fillna({"shared_times": 0})


def find_duplicate_times(samples: DataFrame) -> DataFrame:
    """Return each duplicated timestamp, the line that deduplication keeps, and whether the duplicates conflict.

    Rows are reduced by line, then by file, then by timestamp. Normally a single shuffle by timestamp serves all three
    steps and filters out unique timestamps first. That shuffle is skipped when the data is skewed, because it would
    send all the lines from a stuck clock to one task.
    """
    # Infinite readings have been removed, so infinity is a safe sentinel for null in comparisons.
    value_columns = {"species": F.col("species").cast("double")} | {
        name: null_if_missing(name) for name in GASES_ONLY_ANALYZER.readings
    }
    filled_columns = (
        F.coalesce(value, F.lit(math.inf)).alias(name)
        for name, value in value_columns.items()
    )
    rows = filter_valid_time(samples).select(
        "utc_time", "site", *READ_ORDER, *filled_columns
    )
    if not has_skewed_minute(samples):
        is_duplicate = F.count("*").over(Window.partitionBy("utc_time", "site")) > 1
        rows = rows.withColumn("is_repeated", is_duplicate).filter("is_repeated")
    lines = rows.distinct()
    per_file = lines.groupBy("utc_time", "site", "source_file").agg(
        F.count("*").alias("lines"),
        F.min("line_no").alias("line_no"),
        F.greatest(*(F.min(name) < F.max(name) for name in value_columns)).alias(
            "conflicting"
        ),
        *(F.min(name).alias(name) for name in value_columns),
    )
    per_time = per_file.groupBy("utc_time", "site").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("file_count"),
        first_in_read_order()["source_file"].alias("kept_file"),
        first_in_read_order()["line_no"].alias("kept_line"),
        F.greatest(
            F.max("conflicting"), *(F.min(name) < F.max(name) for name in value_columns)
        ).alias("conflicting"),
    )
    return per_time.filter(F.col("line_count") > 1).select(
        "site", *per_time.drop("site").columns
    )


def estimate_coverage(samples: DataFrame) -> DataFrame:
    """Estimate the distinct readings and minutes per site and UTC month, per site, and overall.

    Only HyperLogLog sketches are shuffled. The site-month groups are disjoint, so totals are sums of their estimates.
    """
    row_count = F.count("*")
    distinct_keys = {
        "readings": to_microseconds("utc_time"),
        "minutes": period_index("utc_time", MINUTE),
    }
    monthly_counts = (
        filter_valid_time(samples)
        .groupBy("site", month_start("utc_time").alias("month"))
        .agg(
            row_count.alias("sample_rows"),
            *(
                F.least(
                    F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS)),
                    row_count,
                ).alias(name)
                for name, value in distinct_keys.items()
            ),
        )
        .withColumn("month", month_of("month"))
    )
    count_columns = ["sample_rows", *distinct_keys]
    totals = monthly_counts.rollup("site", "month").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals.select(*scope_columns(), *count_columns)
