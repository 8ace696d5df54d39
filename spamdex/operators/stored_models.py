"""Checking and applying stored classifiers kept as rows of a table.

A stored model row carries its metadata (class, feature width F, class
count) and its parameters: a ``logistic`` struct (weights, intercept,
threshold) or a ``bayes`` struct (labels, pi, theta, model_type). A row is
usable only when metadata and parameters agree; scoring with a model that
disagrees would silently produce wrong verdicts.

A ``hash_scheme`` column tells how a model's tokens were hashed; models without
one use the Java hash.

Every message is scored with every usable model, which is what the result
holds. The messages are read once and hashed once a scheme and feature width; the
models stay rows of a table, which is sent to the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamdex.functions.hashing import java_bucket_counts
from spamdex.operators.features import PAIR_TYPE, with_murmur3_pairs

LOGISTIC_SUFFIX = "LogisticRegressionModel"
NAIVE_BAYES_SUFFIX = "NaiveBayesModel"
HASH_SCHEMES = ("java", "murmur3")


def _fault(models: DataFrame) -> Column:
    """The first check that a model row fails, null if it is valid.

    Naive Bayes that saw a single class passes if it names its hash scheme: only
    models saved by :func:`spamdex.sources.model_store.save_model` do both.
    """
    F_ = F.col("num_features")
    is_lr = F.col("model_class").endswith(LOGISTIC_SUFFIX)
    is_nb = F.col("model_class").endswith(NAIVE_BAYES_SUFFIX)
    lr_set = F.col("logistic").isNotNull() & F.col("logistic.weights").isNotNull()
    nb_set = (
        F.col("bayes").isNotNull()
        & F.col("bayes.labels").isNotNull()
        & F.col("bayes.pi").isNotNull()
        & F.col("bayes.theta").isNotNull()
    )
    class_ok = (is_lr & lr_set & F.col("bayes").isNull()) | (is_nb & nb_set & F.col("logistic").isNull())
    theta_ok = F.forall(F.col("bayes.theta"), lambda row: F.coalesce(F.size(row) == F_, F.lit(False)))
    classes = F.col("num_classes")
    length_ok = (F_ > 0) & F.when(
        is_lr, F.size("logistic.weights") == F_
    ).otherwise(
        (F.size("bayes.labels") == classes) & (F.size("bayes.pi") == classes) & (F.size("bayes.theta") == classes) & theta_ok
    )
    scheme = F.col("hash_scheme") if "hash_scheme" in models.columns else F.lit(None).cast("string")
    classes_ok = (classes == 2) | (is_nb & scheme.isNotNull() & (classes == 1))
    return (
        F.when(~F.coalesce(classes_ok, F.lit(False)), F.lit("num_classes"))
        .when(~F.coalesce(class_ok, F.lit(False)), F.lit("class"))
        .when(~F.coalesce(length_ok, F.lit(False)), F.lit("length"))
        .when(~scheme.isin(*HASH_SCHEMES), F.lit("hash_scheme"))
    )


def validity(models: DataFrame) -> DataFrame:
    """``model_id``, ``valid`` and ``reason`` (first failing check, null if valid)."""
    fault = _fault(models)
    return models.select("model_id", fault.isNull().alias("valid"), fault.alias("reason"))


def usable_models(models: DataFrame) -> DataFrame:
    """The rows of ``models`` that pass all checks."""
    return models.where(_fault(models).isNull())


def _dot(counts: Column, weights: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda acc, p: acc + F.element_at(weights, p["bucket"] + 1) * p["tf"])


def score_with_models(messages: DataFrame, models: DataFrame, id_col: str = "msg_id", text_col: str = "text") -> DataFrame:
    """One row per (model, message): ``model_id``, id, ``prediction``, ``verdict``.

    Each message's tokens are counted once for every hash scheme and feature width
    among the models, before the messages meet the models.
    """
    if "hash_scheme" not in models.columns:
        models = models.withColumn("hash_scheme", F.lit("java"))
    models = models.withColumn("hash_scheme", F.coalesce("hash_scheme", F.lit("java")))
    hashed, counts = messages.select(id_col, text_col), F.lit(None).cast(PAIR_TYPE)
    for scheme, width in models.select("hash_scheme", "num_features").distinct().collect():
        name = f"_{scheme}{width}"
        if scheme == "murmur3":
            hashed = with_murmur3_pairs(hashed, text_col, width, name).drop("_tokens")
        else:
            hashed = hashed.withColumn(name, F.when(F.col(text_col).isNotNull(), java_bucket_counts(F.col(text_col), width)))
        counts = F.when((F.col("hash_scheme") == scheme) & (F.col("num_features") == width), F.col(name)).otherwise(counts)
    # The models go to the messages; otherwise each part of the models would read and hash all messages anew.
    pairs = hashed.drop(text_col).crossJoin(
        F.broadcast(models.select("model_id", "model_class", "num_features", "hash_scheme", "logistic", "bayes"))
    ).withColumn("_b", counts)
    # Sums over weights that a model doesn't have are left out.
    margin = F.coalesce("logistic.intercept", F.lit(0.0)) + _dot(F.col("_b"), F.col("logistic.weights"))
    sums = [F.get("bayes.pi", F.lit(i)) + _dot(F.col("_b"), F.get("bayes.theta", F.lit(i))) for i in (0, 1)]
    scored = pairs.select(
        "model_id", id_col, "model_class", "logistic.threshold", "bayes.labels",
        F.when(F.col("logistic").isNotNull(), margin).alias("margin"),
        *[F.when(F.col("bayes").isNotNull(), s).alias(f"s{i}") for i, s in enumerate(sums)],
    )
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    logistic = F.when(F.col("threshold").isNull(), score).when(score > F.col("threshold"), 1.0).otherwise(0.0)
    bayes = (
        F.when((F.size("labels") == 1) | (F.col("s0") > F.col("s1")), F.col("labels")[0])
        .when(F.col("s1") > F.col("s0"), F.get("labels", F.lit(1)))
        .otherwise(0.0)
    )
    chosen = F.when(F.col("model_class").endswith(LOGISTIC_SUFFIX), logistic).otherwise(bayes)
    return scored.select("model_id", id_col, chosen.alias("prediction")).withColumn(
        "verdict", F.when(F.col("prediction") == 1.0, F.lit("SPAM")).otherwise(F.lit("HAM"))
    )
