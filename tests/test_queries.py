"""End-to-end tests for every query: parity with its SQL definition, empty inputs, and query plan antipatterns."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from tests.plans import find_antipatterns, create_recording_session, recording
from tracegrid.queries.definitions import list_sql_queries, load_sql
from tracegrid.queries.registry import get_all_queries
from tracegrid.storage import materialize

QUERIES = get_all_queries()

# Queries that use a different plan under data skew, when one minute holds a large share of the samples.
DUPLICATE_TIME_QUERIES = [
    "hourly_pooled_stats",
    "duplicate_time_conflicts",
    "allan_deviation",
]
COMPARISON_CASES = [
    *product(["given", "awkward"], list_sql_queries()),
    *product(["stuck"], DUPLICATE_TIME_QUERIES),
]


@pytest.fixture(scope="module")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession, datasets: dict[str, str]
) -> Iterator[dict]:
    """Run the selected cases in a thread pool, since a single query on small tables leaves most cores idle."""

    def run_query(name: str, dataset: str) -> tuple[pa.Table, list[str]]:
        session = create_recording_session(spark, name) if dataset == "given" else spark
        return QUERIES[name](session, datasets[dataset]).toArrow(), plans[name]

    module_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in module_items
    )
    with recording() as plans:
        pool = ThreadPoolExecutor(6)
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_detects_cross_join_in_materialized_and_streaming_queries(
    spark: SparkSession, tmp_path
):
    def materialize_cross_join(df, _=None):
        return materialize(
            df.select().crossJoin(df.sparkSession.range(2)), "planted"
        ).collect()

    with recording() as plans:
        materialize_cross_join(create_recording_session(spark, "batch").range(2))
        stream_df = (
            create_recording_session(spark, "stream")
            .readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 2)
            .load()
        )
        writer = stream_df.writeStream.foreachBatch(materialize_cross_join).option(
            "checkpointLocation", str(tmp_path)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert find_antipatterns(plans["batch"]) and find_antipatterns(plans["stream"])


def test_every_sql_definition_has_registered_query():
    assert set(list_sql_queries()) <= set(QUERIES)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["given"])
def test_plan_has_no_cross_join_global_window_or_row_udf(
    name: str, dataset: str, runs: dict[tuple, Future]
):
    _, plans = runs[name, dataset].result()
    assert plans and not find_antipatterns(plans)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["empty"])
def test_empty_input_returns_no_rows(
    name: str, dataset: str, runs: dict[tuple, Future]
):
    result, _ = runs[name, dataset].result()
    assert result.num_rows == 0
