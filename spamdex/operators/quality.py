"""Data-quality checks of scanned files and raw file bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamdex.functions.render import utf16_key

# Validation reasons of a scanned row, in the order they are tested.
REASONS = ("null_text", "size_mismatch", "blank", "not_txt", "ok")
# Folder layout of a text drop: <root>/sNNN/<folder>/<file>.
DROP_FILE_PATTERN = r"/s[0-9]+/[^/]+/[^/]+$"


def row_reason(text: Column, size_bytes: Column, uri: Column) -> Column:
    """First failing check of a scanned row, or ``'ok'``."""
    blank = F.length(F.translate(text, " \t\r\n", "")) == 0
    return (
        F.when(text.isNull(), F.lit("null_text"))
        .when(size_bytes != F.octet_length(text), F.lit("size_mismatch"))
        .when(blank, F.lit("blank"))
        .when(~uri.endswith(".txt"), F.lit("not_txt"))
        .otherwise(F.lit("ok"))
    )


def with_reason(mail_files: DataFrame) -> DataFrame:
    return mail_files.withColumn("reason", row_reason(F.col("text"), F.col("size_bytes"), F.col("uri")))


def reason_counts(reasoned: DataFrame) -> DataFrame:
    """Per reason: rows and distinct uris."""
    return reasoned.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("uri").alias("n_uris"))


def exact_duplicates(docs: DataFrame, id_col: str = "uri") -> DataFrame:
    """Texts held by two or more documents: ``text_md5``, ``n_uris``, ``uris``.

    Grouping is by the md5 digest, so the shuffle carries 32-character
    digests and ids instead of whole texts.
    """
    keyed = docs.select(F.md5(F.col("text")).alias("text_md5"), F.col(id_col))
    grouped = keyed.groupBy("text_md5").agg(
        F.count_distinct(id_col).alias("n_uris"),
        F.collect_set(F.struct(utf16_key(F.col(id_col)).alias("k"), F.col(id_col).alias("id"))).alias("ids"),
    )
    return grouped.where(F.col("n_uris") >= 2).select(
        "text_md5", "n_uris", F.transform(F.array_sort("ids"), lambda e: e["id"]).alias("uris")
    )


def scan_lag(mail_files: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per corpus: rows, rows scanned more than ``late_hours`` after modification, max lag."""
    lag_us = F.unix_micros("scanned_at") - F.unix_micros("modified_at")
    return mail_files.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag_us > F.lit(int(late_hours * 3600 * 1_000_000))).alias("n_late"),
        (F.max(lag_us) / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours"),
    )


def file_flags(raw_files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Per file: what a folder read would skip, and bytes that need care."""
    path = F.col(path_col)
    content = F.col(content_col)
    name = F.element_at(F.split(path, "/"), -1)
    return raw_files.select(
        path.alias("path"),
        (name.startswith("_") | name.startswith(".")).alias("hidden"),
        (~F.regexp_like(path, F.lit(DROP_FILE_PATTERN))).alias("nested"),
        (~name.endswith(".txt")).alias("not_txt"),
        (F.length(content) == 0).alias("empty"),
        (~F.is_valid_utf8(content.cast("string"))).alias("invalid_utf8"),
        (F.substring(content, 1, 3) == F.unhex(F.lit("EFBBBF"))).alias("has_bom"),
        F.contains(content, F.unhex(F.lit("0D"))).alias("has_cr"),
    )
