"""Order-dependent operations on long time series that avoid sorting a whole series in one task.

A window partitioned by site would put all rows of a high-volume site in one task. These operators instead partition
each series into time *blocks*, process the blocks in parallel, and exchange minimal data across block boundaries:

* :func:`with_overlapping_blocks` replicates rows near a boundary, for bounded window frames;
* :func:`with_preceding_aggregates` propagates one summary row per block, for cumulative aggregates;
* :func:`collapse_runs` merges the first and last partial runs of adjacent blocks, for runs of any length.

The block ID is an integer in ``BLOCK_COLUMN`` that must be non-decreasing in series order.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracegrid.functions.clock import duration
from tracegrid.functions.numbers import ColumnOrName, as_column, integer_divide
from tracegrid.session import estimate_num_partitions

BLOCK_COLUMN = "block"
IS_OWN_ROW_COLUMN = "own"

# An aggregate function that can be reapplied to its own partial results, such as sum, min or max.
AggregateFunction = Callable[[ColumnOrName], Column]


def block_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by block and series keys. The block is first because it is the cheaper sort key."""
    return Window.partitionBy(BLOCK_COLUMN, *keys)


def with_overlapping_blocks(
    rows: DataFrame,
    position: ColumnOrName,
    block_size: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Assign rows to blocks of ``block_size`` positions, replicating rows to overlap by ``before`` and ``after``.

    ``IS_OWN_ROW_COLUMN`` is false on the replicated rows. Filter on it after evaluating the window functions.
    """
    position = as_column(position)
    block_ids = F.sequence(
        integer_divide(position - after, block_size),
        integer_divide(position + before, block_size),
    )
    return rows.withColumn(BLOCK_COLUMN, F.explode(block_ids)).withColumn(
        IS_OWN_ROW_COLUMN, F.col(BLOCK_COLUMN) == integer_divide(position, block_size)
    )


def spread_blocks(blocks: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition by block and site, with a partition count that scales with the size of ``source``."""
    return blocks.repartition(estimate_num_partitions(source), BLOCK_COLUMN, "site")


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    in_ranges: bool = False,
    **aggregations: tuple[AggregateFunction, ColumnOrName],
) -> DataFrame:
    """Add aggregates over all preceding rows of the same series; they are null on its first row.

    ``(F.max, "time")`` gives the previous time and ``(F.sum, F.lit(1))`` the number of preceding rows. ``order`` must
    be consistent with ``BLOCK_COLUMN``, and its first column must not be null. The input is read twice. ``in_ranges``
    range-partitions the blocks, as required for writing ordered files, at the cost of sampling the input.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, (agg_func, _) in aggregations.items()
        }

    rows = rows.withColumns(
        {name: as_column(value) for name, (_, value) in aggregations.items()}
    )
    # One summary row per block holds the aggregate of all preceding blocks. Its sort key is null, so it sorts first.
    block_summaries_df = (
        rows.groupBy(BLOCK_COLUMN, *keys)
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
        .withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN))
        )
    )
    combined_df = rows.unionByName(block_summaries_df, allowMissingColumns=True)
    if in_ranges:
        combined_df = combined_df.repartitionByRange(*keys, BLOCK_COLUMN)
    return combined_df.withColumns(
        aggregate_preceding(block_window(*keys).orderBy(*order))
    ).filter(F.col(order[0]).isNotNull())


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    in_ranges: bool = False,
) -> DataFrame:
    """Add a 1-based row number per series. Has the same requirements as :func:`with_preceding_aggregates`."""
    counted_df = with_preceding_aggregates(
        rows, keys, order, in_ranges=in_ranges, **{output_col: (F.sum, F.lit(1))}
    )
    return counted_df.withColumn(output_col, F.zeroifnull(output_col) + 1)


def continues_run(
    order: WindowSpec,
    start_col: str,
    end_col: str,
    max_gap: int,
    same: Sequence[str] = (),
) -> Column:
    """Return whether a row starts within ``max_gap`` seconds of the previous row's end and matches it on ``same``."""
    is_continuation = F.col(start_col) - F.lag(end_col).over(order) <= duration(max_gap)
    for name in same:
        is_continuation &= F.col(name) == F.lag(name).over(order)
    return is_continuation


def run_start(order: WindowSpec, start_col: str, is_continuation: Column) -> Column:
    """Return the start of the current run, taken from the latest row so far that is not a continuation."""
    new_run_start = F.when(is_continuation, None).otherwise(F.col(start_col))
    return F.max(new_run_start).over(order.rowsBetween(Window.unboundedPreceding, 0))


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    measures: Mapping[str, tuple[AggregateFunction, ColumnOrName]],
    same: Sequence[str] = (),
) -> DataFrame:
    """Sessionize rows: aggregate each maximal run of rows at most ``max_gap`` seconds apart that match on ``same``.

    Times must be distinct within a series. Returns the keys, ``same``, ``start_time``, ``end_time`` and the measures.
    """
    measures = {
        "start_time": (F.min, time_col),
        "end_time": (F.max, time_col),
        **measures,
    }

    local_window = block_window(*keys).orderBy(time_col)
    partial_runs_df = (
        rows.withColumns(
            {
                "run": run_start(
                    local_window,
                    time_col,
                    continues_run(local_window, time_col, time_col, max_gap, same),
                ),
                "outermost": F.lag(time_col).over(local_window).isNull()
                | F.lead(time_col).over(local_window).isNull(),
            }
        )
        .groupBy(BLOCK_COLUMN, *keys, "run", *same)
        .agg(
            F.max("outermost").alias("outermost"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ),
        )
    )

    # The first and last runs of each block get a null lane, so they can be merged in one window partition per series.
    # Interior runs are already complete and stay partitioned by block.
    merge_window = Window.partitionBy("lane", *keys).orderBy("start_time")
    crosses_boundary = F.col(BLOCK_COLUMN) != F.lag(BLOCK_COLUMN).over(merge_window)
    is_continuation = crosses_boundary & continues_run(
        merge_window, "start_time", "end_time", max_gap, same
    )
    return (
        partial_runs_df.withColumn(
            "lane", F.when(~F.col("outermost"), F.col(BLOCK_COLUMN))
        )
        .withColumn("run", run_start(merge_window, "start_time", is_continuation))
        .groupBy("lane", *keys, "run", *same)
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .drop("lane", "run")
    )


def split_into_periods(
    rows: DataFrame, time_col: str, num_periods: int
) -> list[DataFrame]:
    """Split rows into at most ``num_periods`` consecutive time ranges with roughly equal row counts."""
    quantiles = [i / num_periods for i in range(1, num_periods)]
    if not quantiles:
        return [rows]
    boundaries = (
        rows.agg(
            F.percentile_approx(time_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    boundary_filters = [
        F.col(time_col) >= F.lit(boundary).cast("timestamp_ntz")
        for boundary in dict.fromkeys(boundaries)
    ]
    return [
        rows.filter(start & ~end)
        for start, end in pairwise([F.lit(True), *boundary_filters, F.lit(False)])
    ]
