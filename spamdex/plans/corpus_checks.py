"""Corpus bookkeeping jobs: versions, validation, duplicates, labels, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.functions.labels import holdout_side, path_label
from spamdex.operators.quality import exact_duplicates, reason_counts, scan_lag, with_reason
from spamdex.operators.versions import current_versions, delivery_counts, file_versions
from spamdex.plans.corpus import mail_document_keys, mail_documents, mail_files
from spamdex.sources.storage import new_output_path
from spamdex.sources.tables import INBOUND_MAILS, read_table


def write_current_versions(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the current version of every corpus file as a Parquet table.

    Columns: uri, corpus, mailbox, text, size_bytes, modified_at,
    scanned_at and n_rows (mail_files rows seen for the uri).
    """
    current_versions(mail_files(spark, root)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current versions written to a new table under the shared folder, read back."""
    return write_current_versions(spark, root, new_output_path(spark, "current_versions"))


def rescanned_files(spark: SparkSession, root: str) -> DataFrame:
    """Files seen in two or more versions (distinct modified_at and text)."""
    return file_versions(mail_files(spark, root)).where(F.col("n_versions") >= 2)


def scan_lag_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus: rows, rows scanned over 72 hours late, largest lag in hours."""
    return scan_lag(mail_files(spark, root))


def validate_mail_files(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Reason counts of every scanned row; rows failing a check go to a quarantine table.

    The quarantine keeps the bad rows with their reason; the result has one
    row per reason with its rows and distinct uris.
    """
    reasoned = with_reason(mail_files(spark, root))
    path = quarantine_path or new_output_path(spark, "quarantine")
    reasoned.where(F.col("reason") != "ok").write.mode("errorifexists").parquet(path)
    return reason_counts(reasoned)


def exact_duplicate_mails(spark: SparkSession, root: str) -> DataFrame:
    """Groups of current files with byte-identical text."""
    return exact_duplicates(mail_documents(spark, root))


def label_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct uri with its path label (1.0 spam, 0.0 ham)."""
    uris = mail_files(spark, root).select("uri").distinct()
    return uris.select("uri", path_label(F.col("uri")).alias("label"))


def class_balance_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Spam and ham documents per corpus under the path rule."""
    docs = mail_document_keys(spark, root, ("corpus",)).select("corpus", path_label(F.col("uri")).alias("label"))
    return docs.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("label") == 1.0).alias("n_spam"),
        F.count_if(F.col("label") == 0.0).alias("n_ham"),
    )


def mailbox_spam_share(spark: SparkSession, root: str) -> DataFrame:
    """Per collecting mailbox (null is one group): documents, spam, spam share."""
    docs = mail_document_keys(spark, root, ("mailbox",)).select("mailbox", path_label(F.col("uri")).alias("label"))
    agg = docs.groupBy("mailbox").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("label") == 1.0).alias("n_spam"))
    return agg.withColumn("spam_share", F.col("n_spam") / F.col("n_docs"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 70/30 split of the documents by an md5 of their uri."""
    return mail_document_keys(spark, root).select("uri", holdout_side(F.col("uri")).alias("split"))


def random_holdout_split(spark: SparkSession, root: str, train_fraction: float = 0.7) -> DataFrame:
    """Unseeded random split: each document lands in train with probability 0.7."""
    docs = mail_document_keys(spark, root)
    return docs.select("uri", F.when(F.rand() < train_fraction, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def inbound_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once, with their delivery span."""
    return delivery_counts(read_table(spark, root, INBOUND_MAILS)).where(F.col("n_deliveries") >= 2)
