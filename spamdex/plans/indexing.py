"""Indexing jobs over the mail corpus: tokens, postings, inverted index.

All of them start from the current version of every corpus file (null
current text skipped) and use index-mode words: LF becomes a space, words
are split at single spaces, nothing else is normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.operators.index import (
    delta_blocks,
    document_frequency,
    document_lengths,
    index_lines,
    inverted_index,
    numbered,
    posting_lines,
    sharded_index,
    term_counts,
    token_positions,
    top_words,
)
from spamdex.functions.tokens import index_tokens
from spamdex.operators.sketches import approx_distinct, heavy_hitters, length_quantiles
from spamdex.plans.corpus import mail_document_keys, mail_documents, mail_files, mail_postings
from spamdex.sources.index_text import read_index_lines, write_index_text
from spamdex.sources.storage import new_output_path


def tokenize_index_mode(spark: SparkSession, root: str) -> DataFrame:
    """Every index word occurrence of every current mail: uri, pos, word."""
    return token_positions(mail_documents(spark, root), "uri", "text", mode="index", out_col="word")


def tokenize_classifier_mode(spark: SparkSession, root: str) -> DataFrame:
    """Every classifier token occurrence of every current mail: uri, pos, token."""
    return token_positions(mail_documents(spark, root), "uri", "text", mode="classifier", out_col="token")


def mail_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flat postings of the corpus: uri, word, count."""
    return mail_postings(spark, root).select("uri", "word", "count")


def mail_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """word -> {uri -> count} over all current mails, with n_docs and n_occurrences."""
    return inverted_index(mail_postings(spark, root))


def mail_index_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each index entry rendered as one text line: word, line."""
    return index_lines(mail_postings(spark, root))


def mail_posting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each posting rendered as one text line: uri, word, line."""
    return posting_lines(mail_postings(spark, root))


def document_frequency_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus and word: documents holding it and total occurrences."""
    postings = mail_postings(spark, root, ("corpus",))
    return document_frequency(postings, keys=("corpus",))


def mail_top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k words held by the most current mails: rank, word, n_docs, n_occurrences."""
    return top_words(mail_postings(spark, root), k)


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus: documents, tokens, distinct words and tokens per document."""
    docs = mail_documents(spark, root, ("corpus",))
    lengths = document_lengths(docs, keys=("corpus",)).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.min("n_tokens").alias("min_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        F.avg("n_tokens").alias("mean_tokens"),
    )
    words = (
        term_counts(docs, keys=("corpus",), distinct_docs=True)
        .select("corpus", "word")
        .distinct()
        .groupBy("corpus")
        .agg(F.count(F.lit(1)).alias("n_words"))
    )
    joined = lengths.join(words, "corpus", "left")
    return joined.select(
        "corpus", "n_docs", "n_tokens", F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        "min_tokens", "max_tokens", "mean_tokens",
    )


def write_mail_index(spark: SparkSession, root: str, path: str, range_bytes: int = 16 << 20) -> None:
    """Write the rendered index in word order as one text file; about ``range_bytes`` of it are sorted at a time."""
    entries = F.size(F.array_distinct(index_tokens(F.col("text")))).cast("bigint") * (F.octet_length("uri") + 4)  # "uri=n, "
    size = mail_files(spark, root).where(F.col("text").isNotNull()).agg(F.sum(entries)).first()[0] or 0
    write_index_text(mail_index_lines(spark, root), path, ranges=size // range_bytes + 1)


def write_and_reread_index(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the rendered index in word order as one text file, read it back.

    Returns line_no (1-based, file order) and line; equal to the rendered
    lines in word order when order and content survive the round trip.
    """
    path = out_path or new_output_path(spark, "index_text")
    write_mail_index(spark, root, path)
    return read_index_lines(spark, path)


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct index words of the corpus (HyperLogLog++)."""
    words = mail_documents(spark, root).select(F.explode(index_tokens(F.col("text"))).alias("word"))
    return approx_distinct(words)


def sharded_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """The inverted index of the mail corpus in rows that stay small for common words."""
    return sharded_index(mail_postings(spark, root))


def delta_coded_index(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The inverted index as delta-coded blocks of 128 postings: word, block, doc_gaps, counts.

    Writes the blocks to ``blocks`` and the documents' numbers and uris to ``documents``.
    """
    path = out_path or new_output_path(spark, "delta_coded_index")
    numbered(mail_document_keys(spark, root)).write.mode("errorifexists").parquet(f"{path}/documents")
    docs = mail_documents(spark, root).join(spark.read.parquet(f"{path}/documents"), "uri").select("doc", "text")
    blocks = delta_blocks(term_counts(docs, "doc", distinct_docs=True))
    blocks.write.mode("errorifexists").parquet(f"{path}/blocks")
    return spark.read.parquet(f"{path}/blocks")


def approx_frequent_words(spark: SparkSession, root: str, support: float = 0.005) -> DataFrame:
    """Words making up at least 0.5 % of all index tokens, with their counts."""
    words = mail_documents(spark, root).select(F.explode(index_tokens(F.col("text"))).alias("word"))
    return heavy_hitters(words, "word", support=support)


def approx_document_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus: approximate median, 90th and 99th percentile of words per mail."""
    lengths = document_lengths(mail_documents(spark, root, ("corpus",)), keys=("corpus",))
    return length_quantiles(lengths, keys=("corpus",))


def write_index_by_corpus(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """One inverted index per corpus, written partitioned by corpus (one folder each)."""
    postings = mail_postings(spark, root, ("corpus",))
    index = inverted_index(postings, keys=("corpus",)).select("corpus", "word", "postings", "n_docs")
    index.write.mode("errorifexists").partitionBy("corpus").parquet(out_path)
    # With its schema given, a corpus named like a number stays a string.
    return spark.read.schema(index.schema).parquet(out_path).select("corpus", "word", "postings", "n_docs")


def index_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Per-corpus indexes written under the shared folder, read back."""
    return write_index_by_corpus(spark, root, new_output_path(spark, "index_by_corpus"))
