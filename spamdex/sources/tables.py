"""Parquet tables of the mail domain, read from one folder per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads; each lives at ``<root>/<name>.parquet``.
MAIL_FILES = "mail_files"
INBOUND_MAILS = "inbound_mails"
RAW_FILES = "raw_files"
STORED_MODELS = "stored_models"
DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"
BENCHMARK = "benchmark"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))
