"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamdex.sources.storage import new_output_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later jobs start from the files, so they neither repeat the work nor
    depend on executors that may be lost.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column | str) -> Column:
    """The text as UTF-8 bytes; Python tasks then need not decode it."""
    return F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary")
