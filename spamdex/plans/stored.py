"""Jobs over the table of stored classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.operators.bayes import fit_naive_bayes
from spamdex.operators.stored_models import LOGISTIC_SUFFIX, NAIVE_BAYES_SUFFIX, score_with_models, usable_models, validity
from spamdex.plans.corpus import feature_table, inbound_messages, labelled_features, train_detector
from spamdex.plans.logistic_jobs import train_logistic
from spamdex.sources.model_store import read_model_folders, save_model
from spamdex.sources.storage import new_output_path
from spamdex.sources.tables import STORED_MODELS, read_table


def validate_stored_models(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """model_id, valid, reason of every stored model; invalid ones are set aside.

    Rows failing a check are written with their reason to a table of
    rejected models, so nothing downstream scores with them.
    """
    models = read_table(spark, root, STORED_MODELS)
    checked = validity(models)
    rejected = models.join(checked.where(~F.col("valid")), "model_id")
    rejected.write.mode("errorifexists").parquet(rejected_path or new_output_path(spark, "rejected_models"))
    return checked


def _score(spark, root, suffix: str | None) -> DataFrame:
    models = usable_models(read_table(spark, root, STORED_MODELS))
    if suffix:
        models = models.where(F.col("model_class").endswith(suffix))
    messages = inbound_messages(spark, root).where(F.col("text").isNotNull())
    return score_with_models(messages, models)


def score_stored_logistic(spark: SparkSession, root: str) -> DataFrame:
    """model_id, msg_id, prediction, verdict for every valid stored logistic model."""
    return _score(spark, root, LOGISTIC_SUFFIX)


def score_stored_bayes(spark: SparkSession, root: str) -> DataFrame:
    """model_id, msg_id, prediction, verdict for every valid stored naive Bayes model."""
    return _score(spark, root, NAIVE_BAYES_SUFFIX)


def stored_model_spam_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per valid stored model: messages scored, spam verdicts and spam share."""
    scored = _score(spark, root, None)
    agg = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("verdict") == "SPAM").alias("n_spam")
    )
    models = validity(read_table(spark, root, STORED_MODELS)).where("valid").select("model_id")
    out = models.join(agg, "model_id", "left").select(
        "model_id",
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
        F.coalesce("n_spam", F.lit(0)).cast("bigint").alias("n_spam"),
    )
    return out.withColumn("spam_share", F.when(F.col("n_messages") > 0, F.col("n_spam") / F.col("n_messages")))


def score_model_folders(spark: SparkSession, root: str, folder: str, rejected_path: str | None = None) -> DataFrame:
    """model, msg_id, prediction, verdict of every model folder under ``folder`` that loads.

    Folders whose metadata and parameters disagree are written to a table of
    rejected models and score nothing.
    """
    models = read_model_folders(spark, folder)
    rejected = models.join(validity(models).where(~F.col("valid")), "model_id")
    rejected.write.mode("errorifexists").parquet(rejected_path or new_output_path(spark, "rejected_models"))
    messages = inbound_messages(spark, root).where(F.col("text").isNotNull())
    return score_with_models(messages, usable_models(models)).withColumnRenamed("model_id", "model")


def save_trained_models(spark: SparkSession, root: str, folder: str) -> None:
    """Train naive Bayes with both hash schemes and the logistic model, and save each in ``folder``."""
    newer = labelled_features(spark, root, scheme="murmur3").where(F.col("split") == "train")
    features = feature_table(spark, root)
    save_model(spark, train_detector(spark, root, features=features), f"{folder}/trained-naive-bayes")
    save_model(spark, fit_naive_bayes(newer, hash_scheme="murmur3"), f"{folder}/trained-naive-bayes-murmur3")
    save_model(spark, train_logistic(spark, root, features=features)[0], f"{folder}/trained-logistic")


def vote_of_model_folders(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """msg_id, n_models, n_spam and the majority's verdict, over all model folders that load.

    A tie is HAM. Messages without text have no row.
    """
    votes = score_model_folders(spark, root, folder).groupBy("msg_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"), F.count_if(F.col("verdict") == "SPAM").cast("int").alias("n_spam")
    )
    return votes.withColumn("verdict", F.when(2 * F.col("n_spam") > F.col("n_models"), "SPAM").otherwise("HAM"))
