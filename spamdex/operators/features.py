"""Hashed term-frequency features.

A document's feature vector counts its classifier tokens per hash bucket,
raw counts with no weighting or normalization. Two hash schemes exist:

* ``"java"``: Java ``String.hashCode`` (the classifier's original scheme);
* ``"murmur3"``: MurmurHash3 x86 32-bit with seed 42 over UTF-8 bytes, as
  computed by ``pyspark.ml.feature.HashingTF``.

Features are kept sparse per document, ``pairs = array<struct<bucket, tf>>``
sorted by bucket, which is what training and scoring consume. Tokens are
counted inside each document's row; only documents that may come in several rows
are grouped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spamdex.functions.hashing import java_bucket_counts, java_token_hashes
from spamdex.functions.tokens import classifier_tokens
from spamdex.sources.storage import new_output_path

NUM_FEATURES = 200
PAIR_TYPE = "array<struct<bucket:int,tf:double>>"


def token_buckets(text: Column, num_features: int = NUM_FEATURES) -> Column:
    """``array<int>``: the Java bucket of each classifier token of ``text``."""
    return F.transform(java_token_hashes(text), lambda h: F.pmod(h, F.lit(num_features)))


def bucket_pairs(
    docs: DataFrame,
    id_col: str = "uri",
    text_col: str = "text",
    keys: Sequence[str] = (),
    num_features: int = NUM_FEATURES,
    scheme: str = "java",
    distinct_docs: bool = False,
) -> DataFrame:
    """``id``, ``keys``..., ``pairs`` (sparse counts) and ``n_tokens``.

    Every document keeps a row, also one without tokens (empty ``pairs``). With
    ``distinct_docs`` the caller vouches that no two rows share ``id`` and ``keys``;
    else the Java counts of such rows are added up.
    """
    if scheme == "murmur3":
        return _murmur3_pairs(docs, id_col, text_col, keys, num_features)
    if scheme != "java":
        raise ValueError(f"unknown hash scheme {scheme!r}")
    counted = docs.select(id_col, *keys, java_bucket_counts(F.col(text_col), num_features).alias("pairs"))
    if not distinct_docs:
        counts = counted.select(id_col, *keys, F.inline_outer("pairs")).groupBy(id_col, *keys, "bucket").agg(F.sum("tf").alias("tf"))
        pair = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "tf"))
        counted = counts.groupBy(id_col, *keys).agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    n_tokens = F.aggregate("pairs", F.lit(0).cast("bigint"), lambda n, p: n + p["tf"].cast("bigint"))
    return counted.withColumn("n_tokens", n_tokens)


def with_murmur3_pairs(docs: DataFrame, text_col: str, num_features: int = NUM_FEATURES, out_col: str = "_pairs") -> DataFrame:
    """``docs`` with ``out_col`` (sparse MurmurHash3 counts) and ``_tokens``; null text has none."""
    tokens = F.coalesce(classifier_tokens(F.col(text_col)), F.array().cast("array<string>"))
    hashed = HashingTF(numFeatures=num_features, inputCol="_tokens", outputCol="_vec").transform(docs.withColumn("_tokens", tokens))
    sparse = F.unwrap_udt("_vec")
    pairs = F.zip_with(sparse["indices"], sparse["values"], lambda i, v: F.struct(i.alias("bucket"), v.alias("tf")))
    return hashed.withColumn(out_col, pairs).drop("_vec")


def _murmur3_pairs(docs, id_col, text_col, keys, num_features) -> DataFrame:
    hashed = with_murmur3_pairs(docs.select(id_col, *keys, text_col), text_col, num_features)
    return hashed.select(id_col, *keys, F.col("_pairs").alias("pairs"), F.size("_tokens").cast("bigint").alias("n_tokens"))


def sparse_rows(pairs_df: DataFrame, id_col: str = "uri", keys: Sequence[str] = ()) -> DataFrame:
    """One row per (document, bucket) with ``tf > 0``."""
    return pairs_df.select(id_col, *keys, F.inline("pairs"))


def dense_features(pairs: Column, num_features: int = NUM_FEATURES) -> Column:
    """``array<double>`` of length ``num_features`` from sparse ``pairs``.

    Walks the bucket-sorted pairs once, appending zeros for the buckets in
    between (the accumulator is the array built so far).
    """
    filled = F.aggregate(
        pairs,
        F.array().cast("array<double>"),
        lambda acc, p: F.concat(acc, F.array_repeat(F.lit(0.0), p["bucket"] - F.size(acc)), F.array(p["tf"])),
    )
    return F.concat(filled, F.array_repeat(F.lit(0.0), F.lit(num_features) - F.size(filled)))


def with_vectors(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``rows`` with their ``pairs`` as a sparse Spark ML vector, ``features``.

    The rows are written as a table on the way: a vector is stored as a struct, and
    only a reader can take such a struct for a vector. Wide features cost no more
    than narrow ones.
    """
    spark, path = rows.sparkSession, new_output_path(rows.sparkSession, "vectors")
    stored = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(num_features).alias("size"),
        F.col("pairs.bucket").alias("indices"), F.col("pairs.tf").alias("values"),
    )
    table = rows.withColumn("features", stored).drop("pairs")
    table.write.parquet(path)
    fields = [StructField("features", VectorUDT()) if f.name == "features" else f for f in table.schema]
    return spark.read.schema(StructType(fields)).parquet(path)


def sparse_dot(pairs: Column, weights: Sequence[float]) -> Column:
    """Σ weights[bucket] · tf over ``pairs``; ``weights`` become a literal."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.element_at(w, p["bucket"] + 1) * p["tf"])


def token_dot(buckets: Column, weights: Sequence[float]) -> Column:
    """Σ weights[bucket] over a bucket array: the same dot product, per token."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.element_at(w, b + 1))
