"""Prepare a text corpus for training: filter, deduplicate, hide personal data and pack.

``STAGES`` are applied one after another. Each gets the session, the documents
that the stage before it kept and the folder of tables, and every result is
written as a table before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamdex.llm.byte_bpe import read_ranks
from spamdex.llm.common import saved
from spamdex.llm.pii_surrogates import surrogate_key, with_surrogates
from spamdex.llm.quality_classifier import keep_likely_good
from spamdex.llm.quality_rules import keep_good_documents
from spamdex.llm.sequence_packing import pack_documents
from spamdex.llm.simhash import keep_one_of_each_group
from spamdex.sources.tables import DOCUMENTS, LABELS, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good_documents(docs, read_table(spark, root, LABELS))


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the byte network thinks good; it learns from the whole table, bad documents included."""
    return keep_likely_good(docs, read_table(spark, root, LABELS), read_table(spark, root, DOCUMENTS))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs, shingle_words=3, distance=3)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    return with_surrogates(docs, surrogate_key(spark))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, root, DOCUMENTS)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
