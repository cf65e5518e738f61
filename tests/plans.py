"""Helpers for recording the query plans of a job's writes and actions, not just that of the DataFrame it returns."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import get_physical_plan

_TAG = "test.recording"
_ACTIONS = ("collect", "count", "isEmpty", "toArrow", "toPandas")
_PLAN_ANTIPATTERNS = r"CartesianProduct|BroadcastNestedLoopJoin|Join Cross|BatchEvalPython|Window.*\n.*\n.*SinglePartition"


def create_recording_session(spark: SparkSession, name: str) -> SparkSession:
    """Create a session whose plans are recorded under ``name``. The sessions of its streaming queries inherit the tag."""
    session = spark.newSession()
    session.conf.set(_TAG, name)
    return session


@contextmanager
def recording() -> Iterator[dict[str, list[str]]]:
    """Capture the plans that recording sessions run inside the ``with`` block, keyed by recording name."""
    plans: dict[str, list[str]] = defaultdict(list)

    def with_plan_capture(method: Callable) -> Callable:
        def wrapper(df: DataFrame):
            if name := df.sparkSession.conf.get(_TAG, None):
                execution = df._jdf.queryExecution()
                plans[name].append(
                    execution.analyzed().toString()
                    if df.isStreaming
                    else get_physical_plan(df)
                )
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for action in _ACTIONS:
            patch.setattr(
                DataFrame, action, with_plan_capture(getattr(DataFrame, action))
            )
        for writer in ("write", "writeStream"):
            patch.setattr(
                DataFrame,
                writer,
                property(with_plan_capture(getattr(DataFrame, writer).fget)),
            )
        yield plans


def find_antipatterns(plans: list[str]) -> list[str]:
    """Return the cross joins, row-at-a-time Python UDFs and unpartitioned windows found in the plans."""
    return [match for plan in plans for match in re.findall(_PLAN_ANTIPATTERNS, plan)]
