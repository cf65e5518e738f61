"""L1 jobs: compute downsampled means for all months, or incrementally for those that are due or stale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.operators.marks import (
    get_checkpoints,
    get_due_months,
    with_staleness,
    get_sites_without_l1_checkpoint,
)
from tracegrid.operators.merge import (
    MONTH_KEY,
    filter_from_cutoff,
    union_with_origin,
    with_cutoff,
    with_month,
)
from tracegrid.operators.rollup import compute_bucket_means
from tracegrid.plans.l0 import MonthRange
from tracegrid.plans.publish import Publication, Store
from tracegrid.sinks.exports import Exporter
from tracegrid.sinks.runs import Tables
from tracegrid.sinks.tables import l1_table
from tracegrid.storage import materialize
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer


def _get_month_end_times(series: DataFrame) -> DataFrame:
    return series.groupBy(*MONTH_KEY).agg(F.max("local_time").alias("last_time"))


def build_l1(
    series: DataFrame,
    thresholds: DataFrame,
    path: str,
    analyzer: Analyzer = DEFAULT_ANALYZER,
) -> DataFrame:
    """Write the means of a full L0 series to a table partitioned by frequency, site and month, and return it."""
    table = l1_table(series.sparkSession, path, analyzer)
    table.replace(
        compute_bucket_means(with_month(series), thresholds, analyzer=analyzer)
    )
    return table.read()


def _recompute_months(
    store: Store, months: DataFrame, thresholds: DataFrame, rounding: bool
) -> Tables:
    series = store.l0.read_partitions(months)
    means = compute_bucket_means(
        series, thresholds, analyzer=store.analyzer, rounding=rounding
    )
    return {"rows": means, "months": _get_month_end_times(series)}


def _filter_sites(df: DataFrame, sites: Sequence[str]) -> DataFrame:
    return df.filter(F.col("site").isin(*sites)) if sites else df


def stage_due_months(
    store: Store,
    thresholds: DataFrame,
    sites: Sequence[str] = (),
    rounding: bool = True,
) -> Publication:
    """Stage the means of the due months, or resume an unfinished L1 run. Other L0 partitions are not read."""

    def recompute() -> Tables:
        ledger = _filter_sites(store.ledger.read(), sites)
        due_months = get_due_months(
            ledger,
            store.l0.stored_partitions(below=get_sites_without_l1_checkpoint(ledger)),
        )
        return _recompute_months(store, due_months, thresholds, rounding)

    return Publication(store, "L1", recompute)


def run_l1(
    store: Store,
    thresholds: DataFrame,
    exporter: Exporter | None = None,
    sites: Sequence[str] = (),
    rounding: bool = True,
) -> Publication:
    """Run the incremental L1 job end to end for the given sites, or for all sites by default.

    Each due month is fully recomputed and overwritten, so reruns are idempotent. With ``rounding``, means are rounded
    to the precision of their 1-minute inputs.
    """
    return stage_due_months(store, thresholds, sites, rounding).complete(exporter)


def refresh_l1(
    store: Store,
    thresholds: DataFrame,
    month_range: MonthRange | None = None,
    exporter: Exporter | None = None,
    sites: Sequence[str] = (),
    rounding: bool = True,
) -> Publication:
    """Recompute all stale months and any in ``month_range``, regardless of the checkpoints.

    A month is stale if its L0 data was written after its L1 means, and none remain for these sites afterwards. The
    staged ``reasons`` table records which months were stale. Any interrupted run is completed first, since it may
    have been started for a different purpose.
    """

    def recompute() -> Tables:
        months = with_staleness(
            _filter_sites(store.l0.stored_partitions(), sites), store.ledger.read()
        )
        needs_refresh = F.col("stale") | (
            month_range.holds(F.col("month")) if month_range else False
        )
        refresh_months = materialize(months.filter(needs_refresh), "stale-months")
        return {
            **_recompute_months(store, refresh_months, thresholds, rounding),
            "reasons": refresh_months,
        }

    publication = Publication(store, "L1", recompute).complete(exporter)
    return (
        refresh_l1(store, thresholds, month_range, exporter, sites, rounding)
        if publication.run.resumed
        else publication
    )


def append_minutes(
    series: DataFrame, store: Store, exporter: Exporter | None = None
) -> Publication:
    """Append rows unchanged to the stored 1-minute L1 partitions, starting at each site's L1 checkpoint.

    Overlapping rows are not deduplicated, so that provisional and final values can be compared.
    """
    minutes = with_month(
        series.select(
            "site", F.lit(1).alias("freq"), "local_time", *store.analyzer.l1_columns
        )
    )

    def append() -> Tables:
        affected_months = _get_month_end_times(minutes).join(
            get_checkpoints(store.ledger.read(), "L1"), "site", "left"
        )
        stored = store.l1.read_partitions(minutes)
        months = materialize(with_cutoff(affected_months, stored), "cutoffs")
        return {
            "rows": union_with_origin(stored, filter_from_cutoff(minutes, months)),
            "months": months,
        }

    return Publication(store, "L1", append).complete(exporter)
