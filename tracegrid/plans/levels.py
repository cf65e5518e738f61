"""Publish L0 and L1 in a single run for every variable enabled in the catalog."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.minutes import Network
from tracegrid.plans.l0 import LogScope, run_l0
from tracegrid.plans.l1 import refresh_l1
from tracegrid.plans.publish import Store
from tracegrid.sinks.exports import Exporter
from tracegrid.variables import Level


def publish_all_variables(
    scope: LogScope,
    network: Network,
    thresholds: DataFrame,
    store: Store,
    exporter: Exporter | None = None,
) -> tuple[Network, Store]:
    """Run L0 and refresh L1, including every raw catalog variable as an extra at both levels.

    L1 is rounded if the store rounds L0. Returns the network and store configured with the extra variables.
    """
    network = network.with_extras()
    store = replace(store, analyzer=network.analyzer)
    exporter = exporter and replace(
        exporter, catalog=network.catalog, analyzer=network.analyzer
    )
    run_l0(scope, network, store, exporter)
    refresh_l1(
        store,
        thresholds,
        exporter=exporter,
        sites=scope.sites,
        rounding=store.places is not None,
    )
    return network, store


def unpivot_published_values(store: Store, catalog: DataFrame) -> DataFrame:
    """Return non-null L0 and L1 values in long form with units, for the catalog variables of each site and level."""

    def unpivot_level(series: DataFrame, level: Level) -> DataFrame:
        variables = store.analyzer.variables(level)
        value_map = F.map_from_arrays(
            F.lit(variables), F.array(*map(store.analyzer.column, variables))
        )
        key = ["site", F.lit(level).alias("level"), "freq", "local_time"]
        return series.select(
            *key, F.explode(value_map).alias("variable", "value")
        ).dropna(subset="value")

    values = unpivot_level(
        store.l0.read().withColumn("freq", F.lit(1)), "L0"
    ).unionByName(unpivot_level(store.l1.read(), "L1"))
    joined = values.join(
        broadcast_if_small(catalog.withColumnRenamed("stage", "level")),
        ["site", "level", "variable"],
    )
    return joined.select(
        "site", "level", "freq", "local_time", "variable", "unit", "value"
    )
