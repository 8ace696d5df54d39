"""Inverted index building blocks.

The flat postings table ``(doc, word, count)`` is the scalable product: it
is built by counting each document's words inside its row. When every document
has one row (as in the output of :func:`spamdex.operators.versions.current_versions`),
that takes neither an exchange nor a table of all counts in memory.

The map form ``word -> {doc -> count}`` groups postings by word. One entry
per document holding the word is inherent to that form, so its largest row
grows with the number of documents holding the most common word; use the
flat postings, :func:`document_frequency`, :func:`sharded_index` or
:func:`delta_blocks` where that matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamdex.functions.render import render_index_line, render_posting, sorted_entries, utf16_key
from spamdex.functions.tokens import classifier_tokens, index_tokens
from spamdex.sources.storage import new_output_path

TOKENIZERS = {"index": index_tokens, "classifier": classifier_tokens}


def token_positions(docs: DataFrame, id_col: str = "uri", text_col: str = "text", mode: str = "index", out_col: str = "word") -> DataFrame:
    """One row per token occurrence: ``id``, 0-based ``pos`` and the token."""
    tokens = TOKENIZERS[mode](F.col(text_col))
    return docs.select(id_col, F.posexplode(tokens).alias("pos", out_col)).select(
        id_col, F.col("pos").cast("int").alias("pos"), out_col
    )


def word_counts(tokens: Column) -> Column:
    """``array<struct<word, count>>``: each distinct word of an array and how often it occurs, in word order.

    Equal words lie side by side in the sorted array, so a word's count is the
    distance from its first place to that of the next word.
    """

    def counted(words: Column) -> Column:
        firsts = F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i)))
        runs = F.transform(F.array(firsts), lambda at: F.transform(
            at, lambda i, k: F.struct(F.get(words, i).alias("word"), (F.coalesce(F.get(at, k + 1), F.size(words)) - i).cast("bigint").alias("count"))
        ))
        return F.get(runs, F.lit(0))

    # As the argument of a function, the sorted array is made once and not for every word.
    return F.get(F.transform(F.array(F.sort_array(tokens)), counted), F.lit(0))


def term_counts(docs: DataFrame, id_col: str = "uri", text_col: str = "text", keys: Sequence[str] = (), distinct_docs: bool = False) -> DataFrame:
    """Flat postings: ``id``, ``keys``..., ``word``, ``count`` (occurrences).

    ``keys`` are columns that depend on the document only (a corpus, say)
    and ride along. Words are counted inside each row. With ``distinct_docs`` the
    caller vouches that no two rows share ``id`` and ``keys``, and the counts are
    final; else those of such rows are added up.
    """
    counts = docs.select(id_col, *keys, F.inline(word_counts(index_tokens(F.col(text_col)))))
    return counts if distinct_docs else counts.groupBy(id_col, *keys, "word").agg(F.sum("count").alias("count"))


def inverted_index(postings: DataFrame, id_col: str = "uri", keys: Sequence[str] = ()) -> DataFrame:
    """``keys``..., ``word``, ``postings`` map of doc -> count, ``n_docs``, ``n_occurrences``."""
    return postings.groupBy(*keys, "word").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(id_col), F.col("count")))).alias("postings"),
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("count").alias("n_occurrences"),
    )


def word_sizes(postings: DataFrame) -> DataFrame:
    """``word`` and ``n_docs``, the number of its postings, as a table of its own.

    Spark knows the size of a stored table, so it sends a small one to the
    postings and need not move those to join the two.
    """
    spark = postings.sparkSession
    path = new_output_path(spark, "word_sizes")
    postings.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")).write.parquet(path)
    return spark.read.parquet(path)


def sharded_index(postings: DataFrame, id_col: str = "uri", shard_docs: int = 256) -> DataFrame:
    """``word``, ``shard``, ``postings`` (map of doc -> count) and ``n_docs`` of the word.

    A word held by d documents has d / ``shard_docs`` shards, rounded up, and an
    md5 of the document's id picks one. So rows stay about as small for the most
    common word as for any other.
    """
    number = F.conv(F.substring(F.md5(F.col(id_col)), 1, 8), 16, 10).cast("bigint")
    sizes = word_sizes(postings)
    shard = F.pmod(number, F.ceil(F.col("n_docs") / shard_docs)).cast("int")
    return postings.join(sizes, "word").groupBy("word", shard.alias("shard"), "n_docs").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(id_col), F.col("count")))).alias("postings")
    ).select("word", "shard", "postings", "n_docs")


def index_lines(postings: DataFrame, id_col: str = "uri") -> DataFrame:
    """``word`` and its one-line text form, entries ordered by doc code units."""
    grouped = postings.groupBy("word").agg(sorted_entries(F.col(id_col), F.col("count")).alias("entries"))
    return grouped.select("word", render_index_line(F.col("word"), F.col("entries")).alias("line"))


def posting_lines(postings: DataFrame, id_col: str = "uri") -> DataFrame:
    """Each posting with its one-line text form."""
    return postings.select(id_col, "word", render_posting(F.col(id_col), F.col("word"), F.col("count")).alias("line"))


def order_by_word(df: DataFrame, word_col: str = "word") -> DataFrame:
    """Sort rows by word in Java (UTF-16 code unit) order, empty word first."""
    return df.orderBy(utf16_key(F.col(word_col)))


def document_frequency(postings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys``..., ``word``: ``n_docs`` holding it and ``n_occurrences``."""
    return postings.groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("count").alias("n_occurrences")
    )


def top_words(postings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words held by the most documents (ties: word code units).

    ``limit`` after ``orderBy`` plans a per-partition top-k and a merge of
    at most ``k`` rows per partition, so no full sort happens.
    """
    df = document_frequency(postings)
    top = df.orderBy(F.col("n_docs").desc(), utf16_key(F.col("word"))).limit(k)
    ranked = top.select(
        F.struct(
            (-F.col("n_docs")).alias("neg_docs"), utf16_key(F.col("word")).alias("key"), "word", "n_docs", "n_occurrences"
        ).alias("r")
    )
    ordered = ranked.agg(F.array_sort(F.collect_list("r")).alias("rows"))
    return ordered.select(F.posexplode("rows").alias("i", "r")).select(
        (F.col("i") + 1).cast("int").alias("rank"), "r.word", "r.n_docs", "r.n_occurrences"
    )


def document_lengths(docs: DataFrame, id_col: str = "uri", keys: Sequence[str] = ()) -> DataFrame:
    """``id``, ``keys``... and ``n_tokens``, the document's index-word count."""
    return docs.select(id_col, *keys, F.size(index_tokens(F.col("text"))).cast("bigint").alias("n_tokens"))


def numbered(docs: DataFrame, id_col: str = "uri") -> DataFrame:
    """``id`` and ``doc``: the documents' places, from 0, in code-point order of their ids.

    The sorted ids are written as a table. A row's place is its place in its own
    partition plus the rows of all partitions before it, of which there is one number each.
    """
    spark = docs.sparkSession
    path = new_output_path(spark, "sorted_ids")
    rows = docs.select(id_col).orderBy(id_col).select(id_col, F.monotonically_increasing_id().alias("place"))
    rows.select(id_col, F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("place")).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return stored.join(starts, "part").select(id_col, (F.col("start") + F.col("place")).alias("doc"))


def delta_blocks(postings: DataFrame, numbers: DataFrame | None = None, id_col: str = "uri", size: int = 128, range_docs: int = 1 << 16) -> DataFrame:
    """The index in blocks of ``size`` postings: ``word``, ``block``, ``doc_gaps`` and ``counts``.

    ``numbers`` has the ``doc`` number of each id; without it, the postings hold
    ``doc`` themselves. ``doc_gaps`` holds a block's first number and then the distances
    between neighbouring ones. Postings are first put into lists, one for a word and a range of
    ``range_docs`` documents. The lists are stored, and each is cut where blocks end, counted
    from the end of the list before it. So single postings are moved once, and a word that
    is in all documents is never sorted as a whole.
    """
    spark = postings.sparkSession
    rows = postings if numbers is None else postings.join(numbers, id_col)
    lists = rows.groupBy("word", F.floor(F.col("doc") / range_docs).alias("range")).agg(F.array_sort(F.collect_list(F.struct("doc", "count"))).alias("held"))
    path = new_output_path(spark, "posting_lists")
    lists.select("word", "range", F.size("held").alias("n"), F.col("held.doc").alias("docs"), F.col("held.count").alias("counts")).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.partitionBy("word").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("word", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def piece(block: Column) -> Column:
        first = F.greatest(block * size - F.col("start"), F.lit(0)).cast("int")
        length = F.least((block + 1) * size - F.col("start"), F.col("n")).cast("int") - first
        return F.struct(block.cast("int").alias("block"), F.slice("docs", first + 1, length).alias("docs"), F.slice("counts", first + 1, length).alias("counts"))

    touched = F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("n") - 1) / size))
    pieces = stored.join(starts, ["word", "range"]).select("word", F.inline(F.transform(touched, piece)))
    blocks = pieces.groupBy("word", "block").agg(F.array_sort(F.collect_list(F.struct("docs", "counts"))).alias("held"))
    whole = blocks.select("word", "block", F.flatten("held.docs").alias("docs"), F.flatten("held.counts").alias("counts"))
    gaps = F.transform("docs", lambda doc, i: F.when(i == 0, doc).otherwise(doc - F.get("docs", i - 1)))
    return whole.select("word", "block", gaps.alias("doc_gaps"), "counts")


def decoded_blocks(blocks: DataFrame) -> DataFrame:
    """``word``, ``doc`` and ``count`` of every posting in :func:`delta_blocks`."""
    sums = F.transform("doc_gaps", lambda gap, i: F.aggregate(F.slice("doc_gaps", 1, i + 1), F.lit(0).cast("bigint"), lambda a, b: a + b))
    return blocks.select("word", F.inline(F.arrays_zip(sums.alias("doc"), F.col("counts").alias("count"))))
