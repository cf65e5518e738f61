"""Tests for log line deduplication."""

import re

import pytest

from tests.compare import get_physical_plan
from tests.rows import time_at, sample, table, values
from tracegrid import session
from tracegrid.quality.timing import find_backward_steps


def test_backward_steps_deduplication_scales_partitions_with_row_count(
    spark, monkeypatch: pytest.MonkeyPatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 20
    backward_steps = find_backward_steps(
        table(
            "raw_samples",
            num_partitions
            * [sample(time_at(1), line_no=1), sample(time_at(0), line_no=2)],
        )
    )
    assert re.search(
        rf"hashpartitioning\(source_file#\w+, line_no#\w+, {num_partitions}\)",
        get_physical_plan(backward_steps),
    )
    assert values(backward_steps, "line_no", "seconds_back") == [(2, 60)]
