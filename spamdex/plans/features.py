"""Feature jobs: hashed term frequencies, training rows, bucket load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.functions.hashing import java_bucket
from spamdex.functions.tokens import classifier_tokens
from spamdex.operators.features import NUM_FEATURES, bucket_pairs, dense_features, sparse_rows
from spamdex.plans.corpus import labelled_features, mail_documents


def hashed_tf(spark: SparkSession, root: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """uri, bucket, tf: classifier-token counts per Java-hash bucket of every current mail."""
    pairs = bucket_pairs(mail_documents(spark, root), num_features=num_features, distinct_docs=True)
    return sparse_rows(pairs).select("uri", "bucket", "tf")


def hashed_tf_murmur3(spark: SparkSession, root: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """uri, bucket, tf with MurmurHash3 buckets, for models trained under that scheme."""
    pairs = bucket_pairs(mail_documents(spark, root), num_features=num_features, scheme="murmur3")
    return sparse_rows(pairs).select("uri", "bucket", "tf")


def training_set(spark: SparkSession, root: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """uri, label, features: the path label and the dense bucket counts of every mail."""
    feats = labelled_features(spark, root, num_features=num_features)
    return feats.select("uri", "label", dense_features(F.col("pairs"), num_features).alias("features"))


def bucket_collision_report(spark: SparkSession, root: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per bucket: distinct tokens hashed into it and their occurrences.

    Tokens are counted first (partial aggregation per task), and each
    distinct token is hashed once.
    """
    docs = mail_documents(spark, root)
    tokens = docs.select(F.explode(classifier_tokens(F.col("text"))).alias("token"))
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    bucketed = per_token.select(java_bucket(F.col("token"), num_features).alias("bucket"), "n")
    return bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_tokens"), F.sum("n").alias("n_occurrences"))
