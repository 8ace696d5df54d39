"""Upserts into Parquet tables without a transactional table format.

Both tables here take one batch at a time, each as a part of its own, and are
merged when read:

* a postings index, where every batch of scan rows adds the versions it saw and
  their postings, and the newest version of each file counts;
* a verdict table, merged by message.

An update writes only its own rows, whatever the size of the table. Parts may
arrive in any order, and a part that is complete is never written again, so
rerunning one changes nothing. Rows that arrive late are a batch with a name of its
own. :func:`compact_index` and :func:`compact_verdicts` merge the stored parts, so
that readers open few of them and stale rows go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.functions.tokens import index_tokens
from spamdex.operators.index import term_counts, word_counts
from spamdex.operators.versions import current_versions
from spamdex.sources.storage import PARTS_PER_LEVEL, compact_parts, finished_parts, is_stored, new_output_path, part_folder, replaced_parts, write_part

VERSION_COLUMNS = ("modified_at", "scanned_at")
CHANGES = "day date, n_added bigint, n_removed bigint"


def index_scan_batch(spark: SparkSession, path: str, batch: str, rows: DataFrame) -> bool:
    """Add the scan rows of one batch to the index at ``path``; False if ``batch`` is in it already.

    The postings are written first: the versions are what makes them count.
    """
    if is_stored(spark, f"{path}/versions", batch):
        return False
    current = current_versions(rows, ("text", *VERSION_COLUMNS), with_row_count=False)
    name = F.lit(batch).alias("batch")
    write_part(term_counts(current.where(F.col("text").isNotNull()), distinct_docs=True).select("uri", "word", "count", name), f"{path}/postings", batch)
    versions = rows.groupBy("uri").agg(F.max(F.struct(*VERSION_COLUMNS)).alias("v")).select("uri", "v.*", name)  # the texts need not move again
    write_part(versions, f"{path}/versions", batch)
    return True


def _newest_versions(versions: DataFrame) -> DataFrame:
    """uri, version columns and batch of each file's newest version."""
    return versions.groupBy("uri").agg(F.max(F.struct(*VERSION_COLUMNS, "batch")).alias("v")).select("uri", "v.*")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of its own. Spark knows its size, and sends a small one to the postings instead of moving those."""
    path = new_output_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _current_postings(spark: SparkSession, path: str, parts: list[str], versions: DataFrame, newest: DataFrame) -> DataFrame:
    """The postings in ``parts``, of which ``versions`` are the versions, without those of replaced versions.

    Every posting belongs to a version of its part, so it is enough to look for the replaced ones, which are few.
    """
    replaced = _stored(versions.select("uri", "batch").join(newest, ["uri", "batch"], "left_anti"), "replaced_versions")
    postings = spark.read.parquet(*[part_folder(spark, f"{path}/postings", p) for p in parts])
    return postings.where(F.col("uri").isNotNull()).join(replaced, ["uri", "batch"], "left_anti")


def _read_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The newest versions and their postings, each with the batch that brought them."""
    parts = finished_parts(spark, f"{path}/versions")
    if not parts:
        versions = spark.createDataFrame([], "uri string, modified_at timestamp, scanned_at timestamp, batch string")
        return versions, spark.createDataFrame([], "uri string, word string, count bigint, batch string")
    versions = spark.read.parquet(*parts.values())
    newest = _newest_versions(versions)
    return newest, _current_postings(spark, path, list(parts), versions, newest)


def read_index_postings(spark: SparkSession, path: str) -> DataFrame:
    """uri, word, count of each file's newest version in the index at ``path``.

    A file whose newest text is null has a version but no postings.
    """
    return _read_index(spark, path)[1].select("uri", "word", "count")


def compact_index(spark: SparkSession, path: str, fan: int = PARTS_PER_LEVEL) -> int:
    """Merge the index's parts by levels, ``fan`` at a time; returns the number of merges.

    Postings of files that any stored part has a newer version of are dropped.
    """

    def merge(names: list[str], merged: str) -> None:
        stored = finished_parts(spark, f"{path}/versions")
        newest = _newest_versions(spark.read.parquet(*stored.values()))
        merging = spark.read.parquet(*[stored[n] for n in names])
        versions = merging.join(newest, ["uri", *VERSION_COLUMNS, "batch"], "left_semi")
        postings = _current_postings(spark, path, names, merging, newest)
        # As with a batch, the versions are what makes the postings count.
        write_part(postings.select("uri", "word", "count", "batch"), f"{path}/postings", merged)
        write_part(versions.select("uri", *VERSION_COLUMNS, "batch"), f"{path}/versions", merged)

    return compact_parts(spark, f"{path}/versions", merge, fan)


def index_scan_days(spark: SparkSession, path: str, batch: str, rows: DataFrame) -> bool:
    """Add the scan rows of one or many days, and keep what each day changed for :func:`index_history`."""
    if is_stored(spark, f"{path}/versions", batch):
        return False
    write_part(_daily_changes(spark, path, rows), f"{path}/changes", batch)
    return index_scan_batch(spark, path, batch, rows)


def _daily_changes(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """day, n_added, n_removed: postings that come and go with each UTC day of scans in ``rows``.

    Each file's versions are put in order, the stored one first, and the postings of
    neighbouring versions compared inside a row. A changed count is one removal and one addition.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("scanned_at") / 86_400_000_000).cast("int")).alias("day")
    newest, postings = _read_index(spark, path)
    stored = newest.select("uri", F.struct(*VERSION_COLUMNS).alias("stored"))
    latest = rows.groupBy("uri", day).agg(F.max(F.struct(*VERSION_COLUMNS, "text")).alias("version"))
    in_order = Window.partitionBy("uri").orderBy("day")
    known = latest.withColumn("earlier", F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).join(stored, "uri", "left")
    newer = F.struct(*[F.col(f"version.{c}") for c in VERSION_COLUMNS]) > F.col("stored")
    changed = known.where((F.col("earlier").isNull() | (F.col("version") > F.col("earlier"))) & (F.col("stored").isNull() | newer)).select(
        "uri", "day", "version.text", F.row_number().over(in_order).alias("n"), F.lag("version.text").over(in_order).alias("replaced")
    )
    # Only files that are scanned again have stored postings to compare with.
    again = _stored(newest.select("uri").join(rows.select("uri"), "uri", "left_semi"), "files_scanned_again")
    posting = F.concat_ws(" ", "count", "word")
    before = postings.join(again, "uri").groupBy("uri").agg(F.collect_list(posting).alias("before"))

    def held(text: str) -> Column:
        return F.transform(word_counts(index_tokens(F.col(text))), lambda e: F.concat_ws(" ", e["count"], e["word"]))

    none = F.array().cast("array<string>")
    versions = changed.join(before, "uri", "left").select(
        "day", F.coalesce(held("text"), none).alias("now"), F.coalesce(F.when(F.col("n") == 1, F.col("before")).otherwise(held("replaced")), none).alias("before")
    )
    events = versions.select("day", F.size(F.array_except("now", "before")).alias("n_added"), F.size(F.array_except("before", "now")).alias("n_removed"))
    days = rows.select(day, F.lit(0).alias("n_added"), F.lit(0).alias("n_removed"))
    return events.unionByName(days).groupBy("day").agg(F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed"))


def index_history(spark: SparkSession, path: str) -> DataFrame:
    """day, n_added, n_removed, n_live: how each day of scans changed the index at ``path``."""
    stored = finished_parts(spark, f"{path}/versions").keys() | replaced_parts(spark, f"{path}/versions")
    folders = [folder for batch, folder in finished_parts(spark, f"{path}/changes").items() if batch in stored]
    changes = spark.read.parquet(*folders) if folders else spark.createDataFrame([], CHANGES)
    by_day = changes.groupBy("day").agg(F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return by_day.withColumn("n_live", F.sum(F.col("n_added") - F.col("n_removed")).over(so_far))


def merge_deliveries(spark: SparkSession, path: str, batch: str, deliveries: DataFrame, score) -> bool:
    """Merge one batch of deliveries, a day's for instance, into the verdict table at ``path``.

    ``score`` maps a DataFrame with ``text`` to one with ``verdict`` added.
    Returns False (and changes nothing) when ``batch`` is already merged. Only
    the batch's own rows are written, so batches may be merged in any order.
    """
    if is_stored(spark, path, batch):
        return False
    firsts = (
        deliveries.groupBy("msg_id")
        .agg(
            F.max(F.struct((-F.unix_micros("delivered_at")).alias("neg"), F.col("text"))).alias("f"),
            F.max("delivered_at").alias("last_delivered_at"),
            F.count(F.lit(1)).alias("n_deliveries"),
        )
        .select(
            "msg_id",
            F.timestamp_micros(-F.col("f.neg")).alias("first_delivered_at"),
            F.col("f.text").alias("text"),
            "last_delivered_at",
            "n_deliveries",
        )
    )
    batch_rows = score(firsts).select("msg_id", "verdict", "first_delivered_at", "last_delivered_at", "n_deliveries")
    write_part(batch_rows, path, batch)
    return True


def _merged_verdicts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("msg_id").agg(
        F.min(F.struct("first_delivered_at", "verdict")).getField("verdict").alias("verdict"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The verdict table: per message, the rows of all finished batches merged."""
    parts = finished_parts(spark, path)
    if not parts:
        return spark.createDataFrame(
            [], "msg_id bigint, verdict string, first_delivered_at timestamp, last_delivered_at timestamp, n_deliveries bigint"
        )
    return _merged_verdicts(spark.read.parquet(*parts.values()))


def compact_verdicts(spark: SparkSession, path: str, fan: int = PARTS_PER_LEVEL) -> int:
    """Merge the verdict table's parts by levels, ``fan`` at a time; returns the number of merges."""

    def merge(names: list[str], merged: str) -> None:
        parts = finished_parts(spark, path)
        write_part(_merged_verdicts(spark.read.parquet(*[parts[n] for n in names])), path, merged)

    return compact_parts(spark, path, merge, fan)
