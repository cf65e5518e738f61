"""Document quality scoring with hierarchical empirical Bayes.

A classifier computes the evidence for each text: the log-likelihood ratio of good to bad. The prior comes from the
document's host and path. The fraction of good documents under a path is shrunk towards that of its host, and the
host's towards that of the corpus, with the shrinkage strength estimated from the between-group variance. The site
prior therefore dominates for ambiguous texts, while clear-cut texts and those from sites with few documents are scored
mainly on their own evidence.
"""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.arrays import to_padded_matrix
from tracegrid.llm.columns import document_key, text_or_empty
from tracegrid.llm.shipping import limit_arrow_batch_size
from tracegrid.llm.spread import hash_sample, salted_left_join
from tracegrid.llm.text_features import TextFeatures, text_features
from tracegrid.llm.urls import url_host, url_path
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.storage import materialize

MAX_TRAINING_ROWS = 100_000
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50
# Prior weights are pseudo-counts of documents: at least 1, and this value if groups differ only by sampling noise.
_FULL_POOLING_WEIGHT = 1e9


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on ``TextFeatures`` that separates a text's evidence from the training set's log-odds."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, is_good: np.ndarray) -> "Classifier":
        """Fit by Newton's method with L2 regularisation. If either class has no examples, all evidence is zero."""
        base_log_odds = log((is_good.sum() + 1) / ((~is_good).sum() + 1))
        if is_good.all() or not is_good.any():
            return cls((0.0,) * features.shape[1], 0.0, base_log_odds)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            predicted = (1 + np.tanh((design @ coefficients + base_log_odds) / 2)) / 2
            hessian = design.T * (
                predicted * (1 - predicted)
            ) @ design + _L2_PENALTY * np.eye(len(coefficients))
            step = np.linalg.solve(
                hessian, design.T @ (is_good - predicted) - _L2_PENALTY * coefficients
            )
            coefficients += step / max(np.abs(step).max(), 1)
            if np.abs(step).max() < 1e-9:
                break
        weights = coefficients[:-1] / scale
        return cls(
            tuple(weights.tolist()),
            float(coefficients[-1] - weights @ mean),
            base_log_odds,
        )

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of good to bad."""
        return sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )


def url_levels(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and first path directory, the usual grouping levels for ``score_quality``."""
    return url_host(url), F.regexp_extract(url_path(url), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _train_classifier(
    featurized: DataFrame, labels: DataFrame, max_rows: int
) -> Classifier:
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("vote"))
        .filter("vote != 0.5")
    )
    examples = featurized.join(votes, featurized["identity.doc_id"] == votes["doc_id"])
    examples = materialize(examples.select("identity", "features", "vote"), "examples")
    sample = hash_sample(examples, "identity", max_rows).drop("identity").toArrow()
    features = to_padded_matrix(sample["features"], len(TextFeatures._fields)).astype(
        np.float64
    )
    return Classifier.fit(features, sample["vote"].to_numpy() > 0.5)


def _estimate_prior_weight(groups: DataFrame) -> float:
    """Estimate the weight of the parent's rate as a pseudo-count, using the beta-binomial method of moments.

    Each group has ``good`` out of ``n`` documents, and its parent ``parent_good`` out of ``parent_n``. The variance of
    groups around their parents, in excess of sampling noise, gives an estimate of the intraclass correlation.
    """
    n = F.col("n")
    parent_rate = F.col("parent_good") / F.col("parent_n")
    noise = parent_rate * (1 - parent_rate) * (1 - n / F.col("parent_n"))
    dispersion = n * (F.col("good") / n - parent_rate) ** 2
    correlation = (
        groups.agg(
            F.try_divide(F.sum(dispersion - noise), F.sum(noise * (n - 1)))
        ).first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / _FULL_POOLING_WEIGHT) - 1, 1.0)


def _site_priors(scored: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return counts per ``path``, plus expressions for the host and path posteriors of documents joined to them.

    The estimates are leave-one-out: a document is excluded from its own prior because its evidence is added later.
    """
    host_aggs = [F.sum("n").alias("parent_n"), F.sum("good").alias("parent_good")]
    path_aggs = [F.count("*").alias("n"), F.sum("vote").alias("good")]
    paths = materialize(scored.groupBy("host", "path").agg(*path_aggs), "paths")
    hosts = materialize(paths.groupBy("host").agg(*host_aggs), "hosts")
    sites = materialize(
        salted_left_join(paths, hosts, "host", spread_by="path").drop("host"), "sites"
    )
    count, good = (
        total or 0
        for total in hosts.agg(F.sum("parent_n"), F.sum("parent_good")).first()
    )
    host_stats = hosts.toDF("host", "n", "good").withColumns(
        {"parent_n": F.lit(count or 1), "parent_good": F.lit(good)}
    )

    def shrink(
        good_col: str, count_col: str, prior_mean: Column, weight: float
    ) -> Column:
        return (F.col(good_col) - F.col("vote") + weight * prior_mean) / (
            F.col(count_col) - 1 + weight
        )

    host_rate = shrink(
        "parent_good",
        "parent_n",
        F.lit((good + 1) / (count + 2)),
        _estimate_prior_weight(host_stats),
    )
    return (
        sites,
        host_rate,
        shrink("good", "n", host_rate, _estimate_prior_weight(sites)),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score documents ``(doc_id, text)`` using priors grouped by ``host`` and, within each host, by ``path``.

    The classifier is trained on ``labels`` ``(doc_id, quality)``, where 1 is good, using at most ``max_training_rows``
    documents sampled by hash. Site statistics cover all documents, labelled or not. Returns one row per input row with
    ``doc_id``, ``evidence``, the priors ``host_quality`` and ``path_quality``, the posterior ``quality``, ``kept``
    (whether the posterior reaches ``threshold``) and ``identity``.

    A null or blank text is never kept. A null host or path is treated as a regular group. Null labels are ignored and
    multiple labels are resolved by majority vote, with ties treated as unlabelled. With no labels at all, every quality
    is 0.5. Duplicate rows are each counted and get identical results. Other columns are ignored; empty input gives an
    empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    host, path = (F.coalesce(level.cast("string"), F.lit("")) for level in (host, path))
    featurized = docs.select(
        document_key().alias("identity"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, path).alias("path"),
        text_features(text_or_empty()).alias("features"),
    )
    featurized = materialize(featurized, "features")
    classifier = _train_classifier(featurized, labels, max_training_rows)
    # Round votes to multiples of 2^-12 so that their sums are exact regardless of aggregation order.
    vote = (
        F.round(_sigmoid(F.col("evidence") + classifier.base_log_odds) * 2**12) / 2**12
    )
    scored = featurized.withColumn(
        "evidence", classifier.evidence(F.col("features"))
    ).withColumn("vote", vote)

    sites, host_quality, path_quality = _site_priors(scored)
    prior = F.least(F.greatest(path_quality, F.lit(1e-6)), F.lit(1 - 1e-6))
    quality = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    has_words = F.col("features")[TextFeatures._fields.index("word_count")] > 0
    return salted_left_join(scored, sites, "path", spread_by="identity").select(
        "identity.doc_id",
        "evidence",
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
        quality.alias("quality"),
        (has_words & (quality >= threshold)).alias("kept"),
        "identity",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``kept``, preserving all columns.

    If the same id and text appear on several sites, they are kept only if they pass on every site.
    """
    scores = score_quality(docs, labels, host, path, threshold)
    rejected = materialize(scores.filter("NOT kept").select("identity"), "rejected")
    return docs.join(
        broadcast_if_fits(rejected), document_key() == rejected["identity"], "left_anti"
    )
