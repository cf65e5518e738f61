"""Source apportionment of gas enhancements using the CO tracer method.

Combustion is the only local source of CO. The CO2:CO and CH4:CO emission ratios are fitted from each site's own plumes
and determine the amount attributed to ``traffic``. The remaining CO2 is attributed to ``respiration`` and the remaining
CH4 to ``gas_leak``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.background import compute_enhancements
from tracegrid.analysis.pollution import HIGH_CO
from tracegrid.analysis.summaries import MIN_MINUTES_PER_HOUR, hour_start
from tracegrid.functions.clock import HOUR, period_index
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import save
from tracegrid.variables import CH4, CO, CO2, GASES

# The source assigned to the non-traffic remainder of each gas.
_OTHER_SOURCES = {"co2": "respiration", "ch4": "gas_leak"}

# Minimum correlation between CO and CO2 for an hour to count as a plume.
_MIN_PLUME_CORRELATION = 0.9


def fit_traffic_profiles(series: DataFrame) -> DataFrame:
    """Return the plume count and mean within-hour slopes ``co2_per_co`` and ``ch4_per_co`` for each site with plumes.

    The rollup row with a null site aggregates the plumes of the whole network.
    """
    hourly = (
        series.dropna(subset=[CO.avg, CO2.avg])
        .groupBy("site", period_index("local_time", HOUR))
        .agg(
            ((F.count("*") >= MIN_MINUTES_PER_HOUR) & (F.max(CO.avg) > HIGH_CO)).alias(
                "is_polluted"
            ),
            F.regr_r2(CO2.avg, CO.avg).alias("r2"),
            *(F.regr_slope(gas.avg, CO.avg).alias(gas.name) for gas in (CO2, CH4)),
        )
    )
    plumes = hourly.filter(
        F.col("is_polluted")
        & (F.col("r2") >= _MIN_PLUME_CORRELATION**2)
        & (F.col("co2") > 0)
    )
    ratios = (
        F.when(F.avg(gas) < 0, 0.0).otherwise(F.avg(gas)).alias(f"{gas}_per_co")
        for gas in _OTHER_SOURCES
    )
    return plumes.rollup("site").agg(F.count("*").alias("plumes"), *ratios)


def apportion_sources(series: DataFrame, output_dir: str) -> DataFrame:
    """Return the ``contribution`` in ppm per site, hour, gas and source. Writes ratios to ``<output_dir>/profiles``.

    Contributions are non-negative and sum to the gas's ``enhancement``, which is clipped to 0 below the background.
    ``ratio_source`` is ``site`` if the ratio comes from the site's own plumes, or ``network`` if the site has none.
    If neither ratio exists, or the hour has no CO, the sources cannot be separated and everything is ``unattributed``.
    """
    profiles = save(fit_traffic_profiles(series), f"{output_dir}/profiles")
    clipped_enhancement = F.max(F.greatest("enhancement", F.lit(0.0)))
    hourly = (
        compute_enhancements(series)
        .groupBy("site", "hour")
        .pivot("gas", [gas.name for gas in GASES])
        .agg(clipped_enhancement)
    )
    network_profile = profiles.filter(F.col("site").isNull()).first()

    def build_contribution(
        gas: str, source: str, amount: Column, ratio_source: Column | None = None
    ) -> Column:
        labels = F.lit(gas).alias("gas"), F.lit(source).alias("source")
        ratio_source_col = F.lit(ratio_source).cast("string").alias("ratio_source")
        return F.struct(
            *labels,
            F.col(gas).alias("enhancement"),
            amount.alias("contribution"),
            ratio_source_col,
        )

    contributions = [build_contribution("co", "traffic", F.col("co"))]
    for gas, other_source in _OTHER_SOURCES.items():
        ratio_name = f"{gas}_per_co"
        traffic_estimate = F.col("co") * F.coalesce(
            ratio_name, F.lit(network_profile and network_profile[ratio_name])
        )
        traffic = F.when(traffic_estimate.isNotNull(), F.least(traffic_estimate, gas))
        ratio_source = F.when(F.col(ratio_name).isNotNull(), "site").otherwise(
            "network"
        )
        contributions.append(build_contribution(gas, "traffic", traffic, ratio_source))
        contributions.append(
            build_contribution(gas, other_source, F.col(gas) - traffic, ratio_source)
        )
        contributions.append(
            build_contribution(
                gas, "unattributed", F.when(traffic_estimate.isNull(), F.col(gas))
            )
        )
    joined = hourly.join(broadcast_if_small(profiles), "site", "left")
    return joined.select(
        "site", hour_start(), F.inline(F.array(*contributions))
    ).dropna(subset=["enhancement", "contribution"])
