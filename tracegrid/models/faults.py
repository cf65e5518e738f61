"""Instrument fault detection: hourly fault scores and per-minute anomaly scores."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import MIN_MINUTES_PER_HOUR
from tracegrid.functions.clock import HOUR, floor_time
from tracegrid.functions.numbers import round_scaled
from tracegrid.models.estimates import ESTIMATE_DECIMALS
from tracegrid.operators.blocks import BLOCK_COLUMN, with_preceding_aggregates
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize, save
from tracegrid.variables import CO2, GASES

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 16.27

_HOUR_KEY = ["site", "hour_start"]


def _build_fault_features(series: DataFrame) -> DataFrame:
    """Build hourly features (``symptoms``) for noise, leaks and frozen output, centred on each site's mean."""
    hour_window = Window.partitionBy("hour_start", "site").orderBy("local_time")
    readings = series.withColumn("hour_start", floor_time("local_time", HOUR))
    readings = readings.withColumns(
        {
            gas.name: F.abs(F.col(gas.avg) - F.lag(gas.avg).over(hour_window))
            for gas in GASES
        }
    )

    # On a log scale the centred features are ratios. Adding one unit of the published precision avoids log(0).
    log_jump = F.log(F.col(CO2.name) + 0.01)
    is_frozen = F.greatest(*(gas.name for gas in GASES)) == 0
    features = {
        f"{gas.name}_noise": F.avg(F.log(F.col(gas.sd) + 1e-4)) for gas in GASES
    } | {
        "noise_spread": F.stddev_pop(F.log(F.col(CO2.sd) + 1e-4)),
        "roughness": F.avg(log_jump),
        "largest_jump": F.max(log_jump),
        "variation": F.log(F.stddev_pop(CO2.avg) + 0.01),
        "frozen": F.sqrt(F.avg(is_frozen.cast("double"))),
    }
    hourly = readings.groupBy(*_HOUR_KEY).agg(
        F.count(CO2.avg).alias("minutes"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    hourly = materialize(
        hourly.filter(F.col("minutes") >= MIN_MINUTES_PER_HOUR), "symptoms"
    )
    site_means = hourly.groupBy("site").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in features)
    )
    centred_features = F.array(
        *(F.zeroifnull(F.col(name) - F.col(f"usual_{name}")) for name in features)
    )
    return hourly.join(broadcast_if_small(site_means), "site").select(
        *_HOUR_KEY, centred_features.alias("symptoms")
    )


def compute_auc_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the positive (``faulty_rows``) and negative (``sound_rows``) counts and the ROC AUC.

    Scores are ranked within blocks of width 0.001, so only block totals are combined across blocks.
    """
    positives = F.col("faulty_rows")
    negatives = F.col("sound_rows")
    score_counts = predictions.groupBy("kind", "score").agg(
        F.count_if("faulty").alias("faulty_rows"),
        F.count_if(~F.col("faulty")).alias("sound_rows"),
    )
    blocked = score_counts.withColumn(BLOCK_COLUMN, F.floor(F.col("score") * 1000))
    ranked = with_preceding_aggregates(
        blocked, ["kind"], ["score"], lower=(F.sum, negatives)
    )
    ranked = ranked.withColumn("outranked", F.zeroifnull("lower") + negatives / 2)
    auc = F.try_divide(
        F.sum(positives * F.col("outranked")),
        F.sum(positives).cast("double") * F.sum(negatives),
    )
    return ranked.agg(
        F.sum(positives).alias("faulty_rows"),
        F.sum(negatives).alias("sound_rows"),
        auc.alias("roc_area"),
    )


def score_hours(series: DataFrame, reviews: DataFrame, output_dir: str) -> DataFrame:
    """Score every hour with a logistic regression trained on the latest operator label of each reviewed hour.

    Hours of day divisible by four are held out. Writes the model to ``<output_dir>/model`` and its test metrics to
    ``<output_dir>/report``. Unless the training set contains both classes, no model is fitted and every score is 0.5.
    """
    labels = (
        reviews.dropna(subset="faulty")
        .groupBy(*_HOUR_KEY)
        .agg(F.max_by("faulty", "review_id").alias("faulty"))
    )
    split = (
        F.when(F.col("faulty").isNull(), "unreviewed")
        .when(F.hour("hour_start") % 4 == 0, "test")
        .otherwise("train")
    )
    hourly = materialize(
        _build_fault_features(series)
        .join(labels, _HOUR_KEY, "left")
        .withColumn("kind", split),
        "labelled-hours",
    )
    hourly = hourly.withColumns(
        {
            "features": array_to_vector("symptoms"),
            "label": F.col("faulty").cast("double"),
        }
    )
    train_df = hourly.filter(F.col("kind") == "train")

    if train_df.agg(F.min("faulty") < F.max("faulty")).first()[0]:
        LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df).save(
            f"{output_dir}/model"
        )
        model = LogisticRegressionModel.load(f"{output_dir}/model")
        hourly = model.transform(hourly)
        score = round_scaled(vector_to_array("probability")[1], ESTIMATE_DECIMALS)
    else:
        score = F.lit(0.5)
    scored = hourly.select(*_HOUR_KEY, "faulty", "kind", score.alias("score"))
    save(
        compute_auc_report(scored.filter(F.col("kind") == "test")),
        f"{output_dir}/report",
    )
    return scored


def score_gas_mix(
    series: DataFrame, min_rows: int = 30, min_determinant: float = 1e-6
) -> DataFrame:
    """Score each minute that has all three gases by its squared Mahalanobis distance from the site mean.

    Sites whose gases are constant or almost perfectly correlated have a near-singular covariance and are dropped.
    """
    a, b, c = columns = [gas.avg for gas in GASES]
    complete_rows = series.select("site", "local_time", *columns).dropna()
    pairs = {"ab": (a, b), "ac": (a, c), "bc": (b, c)}
    site_stats = complete_rows.groupBy("site").agg(
        (
            (F.count("*") >= min_rows)
            & F.least(*(F.min(name) < F.max(name) for name in columns))
        ).alias("varies"),
        *(F.avg(name).alias(f"{name}_mean") for name in columns),
        *(F.stddev_samp(name).alias(f"{name}_sd") for name in columns),
        *(
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(
                name
            )
            for name, (x, y) in pairs.items()
        ),
    )
    ab, ac, bc = map(F.col, pairs)
    site_stats = site_stats.withColumn(
        "determinant", 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc
    )
    site_stats = materialize(
        site_stats.filter(F.col("varies") & (F.col("determinant") >= min_determinant)),
        "gas-mixes",
    )

    # Invert the 3x3 correlation matrix in closed form using its cofactors.
    x, y, z = (
        (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_sd") for name in columns
    )
    squared_terms = (
        x * x * (1 - bc * bc) + y * y * (1 - ac * ac) + z * z * (1 - ab * ab)
    )
    cross_terms = (
        x * y * (ac * bc - ab) + x * z * (ab * bc - ac) + y * z * (ab * ac - bc)
    )
    score = (squared_terms + 2 * cross_terms) / F.col("determinant")
    scored = complete_rows.join(broadcast_if_small(site_stats), "site").select(
        "site", "local_time", score.alias("score")
    )
    return scored.withColumn("unusual", F.col("score") > ANOMALY_SCORE_THRESHOLD)
