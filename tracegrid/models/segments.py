"""Binary segmentation of each site's hourly CH4, to detect calibration jumps and persistent level shifts.

If the ``k`` points before a split have a cumulative deviation ``s`` from the mean of all ``n``, the two sides' means
differ by ``s n / (k (n - k))``, and the split reduces the squared error by ``s`` times that. A single cumulative sum
therefore scores every candidate split. Long segments are split in parallel by Spark; segments that fit in one task are
finished in pandas.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import hour_start, hourly_means
from tracegrid.functions.numbers import integer_divide
from tracegrid.operators.blocks import BLOCK_COLUMN, with_preceding_aggregates
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize
from tracegrid.variables import CH4

POINTS_PER_TASK = 50_000

_SEGMENT_KEY = ["site", "segment"]
_RESULT_COLUMNS = ["site", "first", "last", "hours", "level"]


def _segment_in_pandas(
    points_df: DataFrame, min_hours: int, min_shift: float
) -> DataFrame:
    def split_segment(key: tuple, segment_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = segment_pdf.sort_values("hour")
        stack = [(sorted_pdf["hour"].to_numpy(), sorted_pdf["mean"].to_numpy())]
        segments = []
        while stack:
            hours, values = stack.pop()
            n = len(values)
            left_counts = np.arange(min_hours, n - min_hours + 1)
            cusum = np.cumsum(values - values.mean())[left_counts - 1]
            shift = cusum * n / (left_counts * (n - left_counts))
            if (
                len(left_counts)
                and abs(shift[best_index := np.argmax(cusum * shift)]) > min_shift
            ):
                stack += zip(
                    np.split(hours, [left_counts[best_index]]),
                    np.split(values, [left_counts[best_index]]),
                )
            else:
                segments.append((key[0], hours[0], hours[-1], n, values.mean()))
        return pd.DataFrame(segments, columns=_RESULT_COLUMNS)

    schema = "site string, first bigint, last bigint, hours bigint, level double"
    return points_df.groupBy(*_SEGMENT_KEY).applyInPandas(split_segment, schema)


def _find_best_splits(
    points_df: DataFrame, min_hours: int, min_shift: float, block_hours: int
) -> DataFrame:
    """Return the split hour (``cut``) of each segment to split. Rows need their segment's ``hours`` and ``level``."""
    cumulative_df = with_preceding_aggregates(
        points_df.withColumn(BLOCK_COLUMN, integer_divide("hour", block_hours)),
        _SEGMENT_KEY,
        ["hour"],
        before=(F.sum, F.lit(1)),
        excess=(F.sum, F.col("mean") - F.col("level")),
    )
    left_count = F.col("before")
    right_count = F.col("hours") - F.col("before")
    shift = F.col("excess") * F.col("hours") / (left_count * right_count)
    best_split = F.min(
        F.struct(
            (-F.col("excess") * shift).alias("error"),
            "hour",
            F.abs(shift).alias("shift"),
        )
    )
    best_splits_df = (
        cumulative_df.where((left_count >= min_hours) & (right_count >= min_hours))
        .groupBy(*_SEGMENT_KEY)
        .agg(best_split.alias("best"))
    )
    return best_splits_df.where(F.col("best.shift") > min_shift).select(
        *_SEGMENT_KEY, F.col("best.hour").alias("cut")
    )


def find_steady_segments(
    series_df: DataFrame,
    min_hours: int = 24,
    min_shift: float = 0.005,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Recursively split each series while its best split with ``min_hours`` points per side exceeds ``min_shift``."""
    points_df = materialize(
        hourly_means(series_df, [CH4]).drop("gas").withColumn("segment", F.lit(0)),
        "hourly-ch4",
    )
    result_dfs = []
    while True:
        segments_df = points_df.groupBy(*_SEGMENT_KEY).agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.count("*").alias("hours"),
            F.avg("mean").alias("level"),
        )
        long_segments_df = segments_df.where(F.col("hours") > points_per_task)
        if long_segments_df.isEmpty():
            result_dfs.append(_segment_in_pandas(points_df, min_hours, min_shift))
            break
        long_segments_df = materialize(long_segments_df, "long-segments")
        short_points_df = points_df.join(
            broadcast_if_small(long_segments_df), _SEGMENT_KEY, "left_anti"
        )
        long_points_df = points_df.join(
            broadcast_if_small(long_segments_df), _SEGMENT_KEY
        )
        splits_df = broadcast_if_small(
            materialize(
                _find_best_splits(
                    long_points_df, min_hours, min_shift, points_per_task
                ),
                "cuts",
            )
        )
        result_dfs.append(_segment_in_pandas(short_points_df, min_hours, min_shift))
        result_dfs.append(
            long_segments_df.join(splits_df, _SEGMENT_KEY, "left_anti").select(
                *_RESULT_COLUMNS
            )
        )

        new_segment_id = F.when(F.col("hour") >= F.col("cut"), F.col("cut")).otherwise(
            F.col("segment")
        )
        points_df = materialize(
            points_df.join(splits_df, _SEGMENT_KEY)
            .withColumn("segment", new_segment_id)
            .drop("cut"),
            "halves",
        )

    result_df = reduce(DataFrame.unionByName, result_dfs)
    bound_cols = hour_start("first_hour", "first"), hour_start("last_hour", "last")
    return result_df.select("site", *bound_cols, "hours", F.col("level").alias("mean"))
