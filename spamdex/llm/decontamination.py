"""Find the words of training documents that also stand in benchmark items.

Benchmarks and documents are compared by winnowing. Every window of a fixed number
of words keeps the smallest hash of its shorter runs of words as its fingerprint,
so a shared passage at least as long as a window shares a fingerprint as well.
Fingerprints that meet are extended to the whole windows around them, and where
all words agree, they count as copied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.llm.common import saved, utf8
from spamdex.sources.tables import BENCHMARK, DOCUMENTS, read_table

WINDOW = 10  # words
GRAM = 5  # words behind one hash
FILTER_BITS = 1 << 25
KEY = ["size", "print", "window"]  # a window's length in words, fingerprint and hash of all its words

# ASCII letters and digits and all bytes above ASCII belong to words; capitals are lowered.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text."""
    words = (text or b"").translate(_LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` neighbouring words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for at in range(size if len(total) else 0):
        total = (total ^ words[at : at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)  # an odd number near 2^64 / golden ratio
        total ^= total >> np.uint64(32)
    return total


def fingerprints(words: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every window of ``size`` words: its fingerprint and the hash of all its words."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    runs = run_hashes(words, min(gram, size))
    least = np.lib.stride_tricks.sliding_window_view(runs, size - min(gram, size) + 1).min(axis=1)
    return least, run_hashes(words, size)


def _windows(text: Column, sizes: list[int] | None, window: int, gram: int, known: np.ndarray | None = None) -> Column:
    """Struct of n_words and found, the windows of a text.

    ``sizes`` are the lengths of the windows; without them, they are ``window``
    words long, or as long as the text if it is shorter. ``known`` is a bitmap;
    windows whose fingerprint has no bit there are left out.
    """

    @F.arrow_udf("struct<n_words: long, found: array<struct<start: long, size: int, print: long, window: long>>>")
    def windows(texts: pa.Array) -> pa.Array:
        counts, ends, columns = [], [0], [[np.empty(0, np.int64)] for _ in range(4)]
        for text in texts:
            words = word_hashes(text.as_py())
            counts.append(len(words))
            ends.append(ends[-1])
            for size in sizes or [min(window, max(1, len(words)))]:
                prints, wholes = fingerprints(words, size, gram)
                starts = np.arange(len(prints))
                if known is not None:
                    place = prints % np.uint64(8 * len(known))
                    starts = np.flatnonzero(known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                parts = starts, np.full(len(starts), size), prints[starts].view(np.int64), wholes[starts].view(np.int64)
                for column, part in zip(columns, parts, strict=True):
                    column.append(part)
                ends[-1] += len(starts)
        start, length, *hashes = map(np.concatenate, columns)
        found = pa.StructArray.from_arrays([start, length.astype(np.int32), *hashes], ["start", *KEY])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)], ["n_words", "found"])

    return windows(text)


def fingerprint_bitmap(prints: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap of the column ``print``, as long as ``bits`` however many rows there are."""
    # Neither the remainder of a signed number nor that of an unsigned one depends on its upper bits.
    place = F.col("print").bitwiseAND(F.lit(bits - 1)) + 1
    parts = prints.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    known = np.zeros((max(1, bits >> 15), 4096), np.uint8)
    for part, bitmap in parts.toLocalIterator():
        known[part - 1] = np.frombuffer(bitmap, np.uint8)
    return known.ravel()[: bits >> 3]


def item_windows(items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of all items, and the items behind them.

    Windows that occur in the same items share a ``family``. So the first table
    has one row per window and the second one, (family, item_id), is never longer
    than the benchmark, however many items share a passage.
    """
    cut = items.select("item_id", _windows(utf8("text"), None, window, gram).alias("text")).select("item_id", F.inline("text.found"))
    owned = saved(cut.select("item_id", *KEY).distinct(), "benchmark-windows")
    member = [F.bit_xor(F.xxhash64("item_id", F.lit(salt))) for salt in (1, 2)]
    known = saved(owned.groupBy(*KEY).agg(F.xxhash64(F.count("*"), *member).alias("family")), "window-families")
    one_each = known.groupBy("family").agg(F.min(F.struct(*KEY)).alias("one")).select("family", "one.*")
    return known, owned.join(one_each, KEY).select("family", "item_id")


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document: doc_id, n_words, n_hit and items.

    ``n_hit`` counts the words inside any copied window, each once, and ``items``
    are the sorted item_ids that these windows come from. Items shorter than a
    window are one window of their own length; those without words match nothing.
    Items without an item_id have their words hit but aren't named. Null texts have
    no words. Repeated rows stay repeated, and rows that share an item_id are one
    item. Other columns of either table are not read.
    """
    known, families = item_windows(items, window, gram)
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())  # at most ``window`` numbers
    bitmap = fingerprint_bitmap(known)
    cut = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _windows(utf8("text"), sizes or [window], window, gram, bitmap).alias("text"))
    rows = saved(cut.select("row", "doc_id", "text.*"), "document-windows")
    hits = saved(rows.select("row", F.inline("found")).join(known, KEY).select("row", "start", (F.col("start") + F.col("size")).alias("end"), "family"), "hits")

    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = hits.select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = hits.select("row", "family").distinct().join(families, "family").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    none = F.array().cast(named.schema["items"].dataType)
    return rows.select("row", "doc_id", "n_words").join(words, "row", "left").join(named, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of the ``documents`` table that stand in ``benchmark``, with a checksum of the items' ids."""
    found = contaminated_words(read_table(spark, root, DOCUMENTS), read_table(spark, root, BENCHMARK))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
