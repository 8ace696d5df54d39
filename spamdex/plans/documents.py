"""Index and spam jobs over a generic prose table ``documents`` (+ ``labels``).

Documents are rows with non-null text, keyed by ``doc_id``. A document is
labelled when ``labels`` has a row for it with a non-null ``quality``;
spam means ``quality = 0``. The reproducible split hashes the decimal id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.functions.labels import holdout_side
from spamdex.operators.bayes import accuracy, fit_naive_bayes
from spamdex.operators.features import bucket_pairs, sparse_rows
from spamdex.operators.index import inverted_index, term_counts
from spamdex.operators.logistic import fit_logistic_gd
from spamdex.plans.corpus import verdict
from spamdex.plans.logistic_jobs import weights_table
from spamdex.sources.tables import DOCUMENTS, LABELS, read_table


def _documents(spark, root) -> DataFrame:
    return read_table(spark, root, DOCUMENTS).select("doc_id", "text").where(F.col("text").isNotNull())


def _labelled_pairs(spark, root) -> DataFrame:
    """doc_id, label (null when unlabelled), split, pairs for every document.

    One shuffle join on doc_id; the feature grouping that follows reuses
    its partitioning.
    """
    labels = read_table(spark, root, LABELS).where(F.col("quality").isNotNull()).select(
        "doc_id", F.when(F.col("quality") == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label")
    )
    docs = _documents(spark, root).join(labels, "doc_id", "left").withColumn("split", holdout_side(F.col("doc_id")))
    return bucket_pairs(docs, "doc_id", "text", keys=("label", "split"))


def documents_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """word -> {doc_id -> count} over the documents, with n_docs and n_occurrences."""
    return inverted_index(term_counts(_documents(spark, root), "doc_id"), "doc_id")


def documents_hashed_tf(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, bucket, tf: classifier-token counts per Java-hash bucket."""
    return sparse_rows(bucket_pairs(_documents(spark, root), "doc_id", "text"), "doc_id").select("doc_id", "bucket", "tf")


def documents_nb_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of naive Bayes over the labelled documents."""
    feats = _labelled_pairs(spark, root).where(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_naive_bayes(feats.where(F.col("split") == "train"))
        margin = model.margin_from_pairs(F.col("pairs"))
        test = feats.where(F.col("split") == "test").select("label", model.prediction(margin).alias("prediction"))
        row = accuracy(test).collect()[0]
    finally:
        feats.unpersist()
    return spark.createDataFrame([tuple(row)], "n_correct bigint, n_total bigint, accuracy double")


def documents_lr_weights(spark: SparkSession, root: str) -> DataFrame:
    """bucket, weight of the gradient-descent logistic model over all labelled documents."""
    model, _ = fit_logistic_gd(_labelled_pairs(spark, root).where(F.col("label").isNotNull()))
    return weights_table(spark, model.weights)


def documents_detect_spam(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, prediction, verdict for every unlabelled document.

    Training is a single aggregation over the labelled train side; scoring
    is a projection over the unlabelled side.
    """
    feats = _labelled_pairs(spark, root)
    model = fit_naive_bayes(feats.where(F.col("label").isNotNull() & (F.col("split") == "train")))
    margin = model.margin_from_pairs(F.col("pairs"))
    scored = feats.where(F.col("label").isNull()).select("doc_id", model.prediction(margin).alias("prediction"))
    return scored.withColumn("verdict", verdict(F.col("prediction")))
