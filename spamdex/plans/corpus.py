"""Shared inputs of the mail jobs: current documents, features, messages.

Every job takes ``root``, a folder holding the domain's Parquet tables
(``mail_files``, ``inbound_mails``, ``raw_files``, ``stored_models``,
``documents``, ``labels``), and returns a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.functions.labels import holdout_side, path_label
from spamdex.operators.bayes import NaiveBayesModel, fit_naive_bayes
from spamdex.operators.features import NUM_FEATURES, bucket_pairs, token_buckets, with_murmur3_pairs
from spamdex.operators.index import term_counts
from spamdex.operators.versions import current_document_keys, current_documents, first_deliveries
from spamdex.sources.storage import new_output_path
from spamdex.sources.tables import INBOUND_MAILS, MAIL_FILES, read_table


def mail_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MAIL_FILES)


def mail_documents(spark: SparkSession, root: str, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Current version of every corpus file whose current text is not null."""
    return current_documents(mail_files(spark, root), columns)


def mail_postings(spark: SparkSession, root: str, keys: Sequence[str] = ()) -> DataFrame:
    """``uri``, ``keys``..., ``word`` and ``count`` for every word of the same documents."""
    return term_counts(mail_documents(spark, root, ("text", *keys)), keys=keys, distinct_docs=True)


def mail_document_keys(spark: SparkSession, root: str, columns: Sequence[str] = ()) -> DataFrame:
    """``uri`` and ``columns`` of the same documents, without moving their texts."""
    return current_document_keys(mail_files(spark, root), columns)


def labelled_features(
    spark: SparkSession,
    root: str,
    keys: Sequence[str] = (),
    num_features: int = NUM_FEATURES,
    scheme: str = "java",
) -> DataFrame:
    """``uri``, ``label`` (path rule), ``split`` (md5 holdout), ``keys``..., ``pairs``."""
    docs = mail_documents(spark, root, ("text", *keys)).select(
        "uri", "text", *keys, path_label(F.col("uri")).alias("label"), holdout_side(F.col("uri")).alias("split")
    )
    return bucket_pairs(docs, "uri", "text", keys=("label", "split", *keys), num_features=num_features, scheme=scheme, distinct_docs=True)


def feature_table(spark: SparkSession, root: str, name: str | None = None, buckets: int | None = None, num_features: int = NUM_FEATURES, scheme: str = "java") -> DataFrame:
    """The rows of :func:`labelled_features`, stored as the table ``name`` for any number of training jobs.

    The table lies in ``buckets`` by ``uri`` (by default as many as the session's
    shuffle partitions), so joins and groupings by ``uri`` need no exchange. Fails
    if the table exists. Without a ``name``, it gets a new one.
    """
    name = name or f"labelled_features_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = labelled_features(spark, root, num_features=num_features, scheme=scheme).repartition(buckets, "uri")
    rows.write.bucketBy(buckets, "uri").sortBy("uri").option("path", new_output_path(spark, name)).saveAsTable(name)
    return spark.table(name)


def inbound_messages(spark: SparkSession, root: str, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Each inbound ``msg_id`` once, from its earliest delivery."""
    return first_deliveries(read_table(spark, root, INBOUND_MAILS), columns)


def train_detector(spark: SparkSession, root: str, smoothing: float = 1.0, features: DataFrame | None = None) -> NaiveBayesModel:
    """Naive Bayes on the training side of the labelled corpus: the spam detector.

    ``features`` are those of a stored :func:`feature_table`; without them they are made anew.
    """
    feats = labelled_features(spark, root) if features is None else features
    return fit_naive_bayes(feats.where(F.col("split") == "train"), smoothing=smoothing)


def verdict(prediction: Column) -> Column:
    """``'SPAM'`` for prediction 1.0, ``'HAM'`` for any other value, null for null."""
    return F.when(prediction == 1.0, F.lit("SPAM")).when(prediction.isNotNull(), F.lit("HAM"))


def score_messages(messages: DataFrame, model, id_col: str = "msg_id", text_col: str = "text") -> DataFrame:
    """Adds ``margin``, ``prediction`` and ``verdict`` to every message row.

    The message's tokens are hashed as the model was trained, and summed
    against its literal weights inside the row: no join, no shuffle. Null text
    gives nulls.
    """
    present = F.col(text_col).isNotNull()
    if model.hash_scheme == "java":
        scored = messages.withColumn("margin", F.when(present, model.margin_from_buckets(token_buckets(F.col(text_col), model.num_features))))
    elif model.hash_scheme == "murmur3":
        hashed = with_murmur3_pairs(messages, text_col, model.num_features)
        scored = hashed.withColumn("margin", F.when(present, model.margin_from_pairs(F.col("_pairs")))).drop("_pairs", "_tokens")
    else:
        raise ValueError(f"unknown hash scheme {model.hash_scheme!r}")
    return scored.withColumn("prediction", F.when(present, model.prediction(F.col("margin")))).withColumn("verdict", verdict(F.col("prediction")))
