"""Aggregate raw samples into the quality-controlled 1-minute series (L0)."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.numbers import exact_mean
from tracegrid.operators.catalog import (
    mask_disabled_columns,
    get_raw_variables,
    add_extras_to_catalog,
)
from tracegrid.operators.grid import reindex_to_minute_grid
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.operators.samples import READ_ORDER, clean_samples_by_minute
from tracegrid.storage import materialize
from tracegrid.variables import GASES_ONLY_ANALYZER, DEFAULT_ANALYZER, Analyzer, Gas


@dataclass(frozen=True)
class Network:
    """Configuration for building L0 from raw samples.

    Attributes:
        sites: Site registry: ``site``, inlet ``height`` and ``utc_offset`` in hours.
        catalog: Enabled variables: ``site``, ``stage``, ``ordinal``, ``variable`` and ``unit``.
        analyzer: The gases and auxiliary readings to process.
    """

    sites: DataFrame
    catalog: DataFrame
    analyzer: Analyzer = DEFAULT_ANALYZER

    def with_extras(self) -> "Network":
        """Return a copy that includes every additional raw catalog variable in L0 and L1."""
        base_analyzer = Analyzer(self.analyzer.gases, auxiliaries=())
        base_variables = {*base_analyzer.log_variables, *base_analyzer.l0_variables}
        extras = tuple(
            name
            for name in get_raw_variables(self.catalog)
            if name not in base_variables
        )
        catalog = materialize(add_extras_to_catalog(self.catalog, extras), "catalog")
        return Network(self.sites, catalog, replace(self.analyzer, extras=extras))

    def check(self, samples: DataFrame) -> None:
        """Validate the sample schema and the site registry.

        Raises:
            ValueError: If a key or gas column is missing, or a site is registered more than once, which would
                duplicate its rows in joins.
        """
        required = [
            "site",
            *READ_ORDER,
            "utc_time",
            "species",
            *(gas.reading for gas in self.analyzer.gases),
        ]
        missing_columns = sorted(set(required) - set(samples.columns))
        if missing_columns:
            raise ValueError(
                f"The samples lack the columns {', '.join(missing_columns)}."
            )
        duplicate = (
            self.sites.groupBy("site").count().filter(F.col("count") > 1).first()
        )
        if duplicate:
            raise ValueError(f"Site {duplicate.site!r} is registered more than once.")


def has_min_readings(gas: Gas) -> Column:
    """Return an aggregate expression that is true if a minute has at least ``gas.min_samples`` readings."""
    return F.count(gas.reading) >= gas.min_samples


def compute_minute_means(
    cleaned: DataFrame, sites: DataFrame, analyzer: Analyzer = GASES_ONLY_ANALYZER
) -> DataFrame:
    """Average cleaned samples per local ``minute``, renamed to ``local_time``, and add the site's ``height``.

    A gas with too few readings gets a null mean and standard deviation. Auxiliary readings have no minimum count.
    Means are exact, so the last published digit never depends on Spark's summation order.
    """
    gas_aggs = []
    for gas in analyzer.gases:
        meets_minimum = has_min_readings(gas)
        gas_aggs.append(F.when(meets_minimum, exact_mean(gas.reading)).alias(gas.avg))
        gas_aggs.append(F.when(meets_minimum, F.stddev_samp(gas.reading)).alias(gas.sd))
    means = cleaned.groupBy("site", F.col("minute").alias("local_time")).agg(
        F.count("*").alias("samples"),
        *gas_aggs,
        *(exact_mean(name).alias(name) for name in analyzer.auxiliary_columns),
    )
    return means.join(broadcast_if_small(sites), "site").select(
        "site", "local_time", "samples", *analyzer.l0_columns
    )


def aggregate_raw_samples(
    samples: DataFrame,
    sites: DataFrame,
    analyzer: Analyzer = GASES_ONLY_ANALYZER,
    is_skewed: bool | None = None,
) -> DataFrame:
    """Clean raw samples and aggregate them with :func:`compute_minute_means`.

    Samples are deduplicated first so that duplicates do not count towards a minute's minimum number of readings.
    """
    return compute_minute_means(
        clean_samples_by_minute(samples, sites, analyzer, is_skewed), sites, analyzer
    )


def compute_minute_statistics(samples: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Compute the count, mean, standard deviation and range of the cleaned samples per minute and gas.

    The minimum count is reported in ``passes`` but not enforced. Minutes are in ``local_time`` if ``sites`` is given.
    Otherwise they are in ``utc_time`` and unregistered sites are included.
    """
    return aggregate_per_gas(
        clean_samples_by_minute(samples, sites),
        ["site", F.col("minute").alias("utc_time" if sites is None else "local_time")],
        lambda gas: {
            "n": F.count(gas.reading),
            "mean": F.avg(gas.reading),
            "sd": F.stddev_samp(gas.reading),
            "lowest": F.min(gas.reading),
            "highest": F.max(gas.reading),
            "passes": has_min_readings(gas),
        },
    )


def minute_series(
    samples: DataFrame,
    spans: DataFrame,
    network: Network,
    is_skewed: bool | None = None,
) -> DataFrame:
    """Build the L0 series for the given month spans.

    Deduplicates and masks the samples, converts them to local time, averages them per minute, enforces minimum counts,
    masks variables disabled in the catalog and reindexes to the minute grid.
    """
    means = aggregate_raw_samples(
        samples, network.sites, network.analyzer, is_skewed
    ).drop("samples")
    return reindex_to_minute_grid(
        mask_disabled_columns(means, network.catalog, network.analyzer), spans
    )
