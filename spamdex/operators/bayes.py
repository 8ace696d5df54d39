"""Multinomial naive Bayes trained with one distributed aggregation.

With smoothing λ, ``N_c`` training documents of class ``c`` (``N`` in all,
``C`` classes present) and ``T_cj`` the summed count of bucket ``j`` in
class ``c``::

    pi_c     = ln(N_c + λ) - ln(N + C·λ)
    theta_cj = ln(T_cj + λ) - ln(Σ_j T_cj + F·λ)      for all F buckets

Training reads the sparse features once: a ``groupBy(label, bucket)``
whose partial aggregation leaves at most ``C × F`` rows per task; only
those sums reach the driver. With two classes the model is linear in the
counts (weights ``theta_1 - theta_0``, intercept ``pi_1 - pi_0``), so
scoring is a dot product evaluated inside each row, with no join or
shuffle. A one-class training set predicts its class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamdex.operators.features import NUM_FEATURES, sparse_dot, token_dot


@dataclass
class NaiveBayesModel:
    labels: list[float]
    pi: list[float]
    theta: list[list[float]]
    num_features: int = NUM_FEATURES
    smoothing: float = 1.0
    hash_scheme: str = "java"
    tokenizer: str = "classifier"
    class_counts: list[int] = field(default_factory=list)

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    @property
    def is_binary(self) -> bool:
        return sorted(self.labels) == [0.0, 1.0]

    def log_odds(self) -> tuple[list[float], float]:
        """Weights ``theta_1 - theta_0`` and intercept ``pi_1 - pi_0``."""
        one, zero = self.labels.index(1.0), self.labels.index(0.0)
        weights = [a - b for a, b in zip(self.theta[one], self.theta[zero])]
        return weights, self.pi[one] - self.pi[zero]

    def margin_from_pairs(self, pairs: Column) -> Column:
        """Log-odds of spam for sparse counts; null unless both classes were seen."""
        if not self.is_binary:
            return F.lit(None).cast("double")
        weights, intercept = self.log_odds()
        return F.lit(intercept) + sparse_dot(pairs, weights)

    def margin_from_buckets(self, buckets: Column) -> Column:
        """Log-odds of spam from the bucket id of every token."""
        if not self.is_binary:
            return F.lit(None).cast("double")
        weights, intercept = self.log_odds()
        return F.lit(intercept) + token_dot(buckets, weights)

    def prediction(self, margin: Column) -> Column:
        """1.0 iff the margin is positive; a one-class model predicts its class."""
        if self.is_binary:
            return F.when(margin > 0, F.lit(1.0)).when(margin.isNotNull(), F.lit(0.0))
        if len(self.labels) == 1:
            return F.lit(self.labels[0])
        if not self.labels:
            return F.lit(None).cast("double")
        raise ValueError("naive Bayes prediction needs labels 0.0 and 1.0")


def class_statistics(pairs_df: DataFrame, label_col: str = "label", num_features: int = NUM_FEATURES) -> tuple[dict, dict]:
    """Documents per class and summed bucket counts per (class, bucket).

    One job: each document is counted once (on its first pair, or on its
    null pair when it has no tokens) inside the same ``groupBy``.
    """
    rows = pairs_df.select(F.col(label_col).alias("label"), F.posexplode_outer("pairs").alias("pos", "p"))
    agg = rows.groupBy("label", F.col("p.bucket").alias("bucket")).agg(
        F.sum(F.coalesce(F.col("p.tf"), F.lit(0.0))).alias("t"),
        F.sum(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)).alias("docs"),
    )
    docs: dict[float, int] = {}
    sums: dict[float, dict[int, float]] = {}
    for label, bucket, t, n in agg.collect():
        docs[label] = docs.get(label, 0) + int(n)
        if bucket is not None:
            sums.setdefault(label, {})[int(bucket)] = float(t)
    return docs, sums


def model_from_statistics(docs: dict, sums: dict, smoothing: float = 1.0, num_features: int = NUM_FEATURES, **meta) -> NaiveBayesModel:
    labels = sorted(label for label, n in docs.items() if n > 0)
    n_total = sum(docs[c] for c in labels)
    lam = float(smoothing)
    pi, theta = [], []
    for c in labels:
        pi.append(math.log(docs[c] + lam) - math.log(n_total + len(labels) * lam))
        row = sums.get(c, {})
        denom = math.log(sum(row.values()) + num_features * lam)
        theta.append([math.log(row.get(j, 0.0) + lam) - denom for j in range(num_features)])
    return NaiveBayesModel(
        labels=labels, pi=pi, theta=theta, num_features=num_features, smoothing=lam,
        class_counts=[docs[c] for c in labels], **meta,
    )


def fit_naive_bayes(pairs_df: DataFrame, label_col: str = "label", smoothing: float = 1.0, num_features: int = NUM_FEATURES, **meta) -> NaiveBayesModel:
    """Fit on every row of ``pairs_df`` (columns ``label`` and ``pairs``)."""
    docs, sums = class_statistics(pairs_df, label_col, num_features)
    return model_from_statistics(docs, sums, smoothing, num_features, **meta)


def model_table(spark, model: NaiveBayesModel) -> DataFrame:
    """``label, bucket, log_prior, log_likelihood`` for every class and bucket."""
    rows = [
        (float(c), j, float(model.pi[i]), float(model.theta[i][j]))
        for i, c in enumerate(model.labels)
        for j in range(model.num_features)
    ]
    return spark.createDataFrame(rows, "label double, bucket int, log_prior double, log_likelihood double")


def accuracy(scored: DataFrame, prediction_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """One row: ``n_correct``, ``n_total`` and ``accuracy`` (null when empty)."""
    return scored.agg(
        F.count_if(F.col(prediction_col) == F.col(label_col)).alias("n_correct"),
        F.count(F.lit(1)).alias("n_total"),
    ).select(
        "n_correct", "n_total",
        F.when(F.col("n_total") > 0, F.col("n_correct") / F.col("n_total")).cast("double").alias("accuracy"),
    )
