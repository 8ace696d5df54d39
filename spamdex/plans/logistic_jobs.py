"""Logistic regression jobs on the mail corpus.

The model is fitted on every labelled document (no holdout) by 100
full-batch gradient steps, with no intercept, step 1/sqrt(t) and L2
penalty 0.01; it predicts spam when ``w·x > 0``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.operators.bayes import accuracy
from spamdex.operators.logistic import LogisticModel, fit_logistic_gd, fit_logistic_lbfgs
from spamdex.plans.corpus import inbound_messages, labelled_features, score_messages
from spamdex.sources.model_store import load_model, save_model
from spamdex.sources.storage import new_output_path


def train_logistic(
    spark: SparkSession, root: str, record_loss: bool = False, features: DataFrame | None = None
) -> tuple[LogisticModel, list[float]]:
    """Gradient-descent fit on all labelled documents of the corpus, or on their stored ``features``."""
    return fit_logistic_gd(labelled_features(spark, root) if features is None else features, record_loss=record_loss)


def weights_table(spark: SparkSession, weights) -> DataFrame:
    return spark.createDataFrame([(j, float(w)) for j, w in enumerate(weights)], "bucket int, weight double")


def lr_weights(spark: SparkSession, root: str) -> DataFrame:
    """bucket, weight after 100 gradient steps."""
    model, _ = train_logistic(spark, root)
    return weights_table(spark, model.weights)


def lr_loss_per_step(spark: SparkSession, root: str) -> DataFrame:
    """step, loss: the regularized training loss after each gradient step."""
    _, losses = train_logistic(spark, root, record_loss=True)
    return spark.createDataFrame([(t + 1, float(v)) for t, v in enumerate(losses)], "step int, loss double")


def lr_training_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """n_correct, n_total, accuracy of the fitted model on its own training documents."""
    feats = labelled_features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = fit_logistic_gd(feats)
        margin = model.margin_from_pairs(F.col("pairs"))
        row = accuracy(feats.select("label", model.prediction(margin).alias("prediction"))).collect()[0]
    finally:
        feats.unpersist()
    return spark.createDataFrame([tuple(row)], "n_correct bigint, n_total bigint, accuracy double")


def lr_lbfgs_weights(spark: SparkSession, root: str) -> DataFrame:
    """bucket, weight minimizing the same regularized loss, by L-BFGS to convergence."""
    model = fit_logistic_lbfgs(labelled_features(spark, root))
    return weights_table(spark, model.weights)


def classify_inbound_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Every inbound message: margin, prediction and verdict of the logistic model."""
    model, _ = train_logistic(spark, root)
    scored = score_messages(inbound_messages(spark, root), model)
    return scored.select("msg_id", "margin", "prediction", "verdict")


def train_spam_detector_logistic(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The whole logistic training job: featurize (persisted), fit, save, read back.

    Returns weights, intercept, threshold, num_features, num_classes of the
    saved model.
    """
    feats = labelled_features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = fit_logistic_gd(feats)
    finally:
        feats.unpersist()
    path = out_path or new_output_path(spark, "logistic_model")
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    return spark.createDataFrame(
        [(loaded.weights, float(loaded.intercept), loaded.threshold, loaded.num_features, 2)],
        "weights array<double>, intercept double, threshold double, num_features bigint, num_classes bigint",
    )
