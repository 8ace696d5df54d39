"""Approximate corpus statistics with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Percentiles of document length reported per corpus.
LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(words: DataFrame, col: str = "word", rsd: float = 0.01) -> DataFrame:
    """One row ``n_words_est``: HyperLogLog++ estimate of distinct values (relative error ~rsd)."""
    return words.agg(F.approx_count_distinct(col, rsd).cast("double").alias("n_words_est"))


def heavy_hitters(words: DataFrame, col: str = "word", support: float = 0.005, slack: float = 0.001) -> DataFrame:
    """Values making up at least ``support`` of all rows, with their counts.

    Pass 1 runs Spark's one-pass frequent-items sketch (bounded memory per
    task) at ``support - slack``: a superset of the answer with at most
    ``1 / (support - slack)`` candidates. Pass 2 counts just those
    candidates exactly (plus the total) and keeps values at or above
    ``support - slack / 2``, so nothing below ``support - slack`` is kept.
    """
    low = support - slack
    candidates = words.stat.freqItems([col], low).collect()[0][0]
    if not candidates:
        return words.sparkSession.createDataFrame([], f"{col} string, est_count double")
    bucket = F.when(F.col(col).isin(list(candidates)), F.col(col))
    counts = words.select(bucket.alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    with_total = counts.select("w", "n", total.alias("total"))
    keep = with_total.where(F.col("w").isNotNull() & (F.col("n") >= (support - slack / 2) * F.col("total")))
    return keep.select(F.col("w").alias(col), F.col("n").cast("double").alias("est_count"))


def length_quantiles(lengths: DataFrame, keys=("corpus",), col: str = "n_tokens", accuracy: int = 10000) -> DataFrame:
    """Per ``keys``: approximate quantiles of ``col`` (rank error about 1/accuracy)."""
    qs = F.percentile_approx(col, list(LENGTH_QUANTILES), accuracy)
    agg = lengths.groupBy(*keys).agg(qs.alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in LENGTH_QUANTILES]).alias("q"), F.col("vals").alias("v"))
    return agg.select(*keys, F.inline(pairs)).select(*keys, F.col("q").cast("double").alias("q"), F.col("v").cast("bigint").alias(col))
