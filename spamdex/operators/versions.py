"""Current versions of scanned files and first deliveries of messages.

A corpus file can be seen by many scans: unchanged re-scans, rewrites with
a newer modification time, late rows and plain repeated rows. Its current
version is the row with the latest ``modified_at``, then the latest
``scanned_at``, then the greatest text (null text lowest).

Both reductions are a single aggregation of ``max(struct(...))`` by key, so
Spark combines the rows of a key map-side before the shuffle: a file or a
message that recurs in a third of all rows still sends one row per map
task, never an unbounded group to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("modified_at", "scanned_at", "text")
FILE_COLUMNS = ("corpus", "mailbox", "text", "size_bytes", "modified_at", "scanned_at")


def current_versions(mail_files: DataFrame, columns: Sequence[str] = FILE_COLUMNS, with_row_count: bool = True) -> DataFrame:
    """One row per ``uri``: its current version, plus ``n_rows`` seen.

    ``columns`` picks what to carry besides ``uri``; carrying fewer columns
    shrinks the shuffle. Null texts are kept (see :func:`current_documents`).
    """
    extra = [c for c in columns if c not in VERSION_ORDER]
    latest = F.max(F.struct(*VERSION_ORDER, *extra)).alias("v")
    aggs = [latest] + ([F.count(F.lit(1)).alias("n_rows")] if with_row_count else [])
    out = mail_files.groupBy("uri").agg(*aggs)
    return out.select("uri", *[F.col(f"v.{c}").alias(c) for c in columns], *(["n_rows"] if with_row_count else []))


def current_documents(mail_files: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Current versions whose text is not null: the documents of the corpus."""
    cols = list(dict.fromkeys(["text", *columns]))
    return current_versions(mail_files, cols, with_row_count=False).where(F.col("text").isNotNull())


def current_document_keys(mail_files: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """``uri`` and ``columns`` of the corpus's documents.

    Only whether a text is null decides which files are documents, so a flag
    is shuffled in place of the text.
    """
    version = F.struct("modified_at", "scanned_at", F.col("text").isNotNull().alias("has_text"), *columns)
    latest = mail_files.groupBy("uri").agg(F.max(version).alias("v")).where("v.has_text")
    return latest.select("uri", *[F.col(f"v.{c}").alias(c) for c in columns])


def first_deliveries(inbound_mails: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """One row per ``msg_id`` from its earliest delivery (ties: greatest text).

    Output: ``msg_id``, ``delivered_at`` and the requested ``columns``.
    """
    extra = [c for c in columns if c not in ("text", "delivered_at")]
    order = F.struct((-F.unix_micros("delivered_at")).alias("neg_delivered"), F.col("text"), *[F.col(c) for c in extra])
    out = inbound_mails.groupBy("msg_id").agg(F.max(order).alias("v"))
    cols = [F.timestamp_micros(-F.col("v.neg_delivered")).alias("delivered_at")]
    cols += [F.col(f"v.{c}").alias(c) for c in columns if c != "delivered_at"]
    return out.select("msg_id", *cols)


def delivery_counts(inbound_mails: DataFrame) -> DataFrame:
    """Per ``msg_id``: deliveries, distinct delivery times, first and last."""
    return inbound_mails.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("delivered_at").alias("n_distinct_times"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def file_versions(mail_files: DataFrame) -> DataFrame:
    """Per ``uri``: distinct (modified_at, text) versions and their time span.

    Texts are compared by their md5 digest, so the distinct count shuffles
    32-character digests instead of whole texts (null text is a version).
    """
    version = F.struct(F.col("modified_at"), F.md5(F.col("text")).alias("digest"))
    return mail_files.groupBy("uri").agg(
        F.count_distinct(version).alias("n_versions"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )
