"""Pack tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut. The pieces are packed by best fit,
and a local search then exchanges pieces between underfull sequences so that
full ones get fuller, until sequences become empty and can be dropped.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spamdex.llm.byte_bpe import encode_text, read_ranks
from spamdex.llm.common import saved
from spamdex.sources.tables import DOCUMENTS, read_table

SEQUENCE = 1024  # tokens
END_ID = 2  # closes every document
GROUP_PIECES = 10_000  # pieces packed together by one task


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length: longest first, each into the fullest bin with room."""
    bins, count = np.empty(len(lengths), np.int64), 0
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin has r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := some >> size:
            left = size + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        room[left - size].append(chosen)
        some |= 1 << left - size
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins (Martello and Toth).

    Pieces over half a bin never share one. For each k, those longer than
    ``capacity - k`` also leave no room for pieces of k or more, which must fit
    beside the other long ones or take bins of their own.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(1, capacity // 2 + 1)
    beside = number[capacity - k] - number[half]
    room = beside * capacity - (total[capacity - k] - total[half])
    extra = np.ceil((total[half] - total[k - 1] - room) / capacity)
    return int((number[capacity] - number[half] + np.maximum(extra, 0)).max(initial=0))


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by exchanges that raise the sum of squared fills.

    From the emptiest bin on, each gives pieces away: for nothing, for one
    shorter piece or for two that are shorter together. The search ends when the
    lower bound on the number of bins is reached, or when no bin could be
    emptied in a whole round. Bins that hold the same lengths are tried once a round.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    used, bound, before = int((fill > 0).sum()), fewest_bins(lengths, capacity), None
    while used > bound and used != before:
        before, tried = used, set()
        items = np.flatnonzero(fill[bins] < capacity)
        for source in np.unique(bins[items])[np.argsort(fill[np.unique(bins[items])], kind="stable")].tolist():
            while used > bound and 0 < fill[source] < capacity:
                held = tuple(sorted(lengths[items[bins[items] == source]].tolist()))
                if held in tried or not _give_away(source, lengths, bins, fill, items, capacity):
                    tried.add(held)
                    break
            used -= int(fill[source] == 0)
    return np.unique(bins, return_inverse=True)[1]


def _pairs(homes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of pieces in one bin that differ in their lengths, for pieces sorted by bin and length.

    Of pieces with equal lengths, two are enough. So a bin has few pairs, however small its pieces are.
    """
    third = np.zeros(len(homes), bool)
    third[2:] = (homes[2:] == homes[:-2]) & (sizes[2:] == sizes[:-2])
    rows, firsts, seconds = np.flatnonzero(~third), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for apart in range(1, len(rows)):
        same = np.flatnonzero(homes[rows[apart:]] == homes[rows[:-apart]])
        if not len(same):
            break
        firsts.append(rows[same])
        seconds.append(rows[same + apart])
    return np.concatenate(firsts), np.concatenate(seconds)


def _give_away(source: int, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, items: np.ndarray, capacity: int) -> bool:
    """Make the exchange that shrinks ``source`` most; False if there is none."""
    others = items[bins[items] != source]
    others = others[np.lexsort((lengths[others], bins[others]))]
    homes, sizes = bins[others], lengths[others]
    first, second = _pairs(homes, sizes)
    # What a bin can hand back: nothing, one piece, or two.
    options = [
        (homes, np.zeros_like(sizes), []),
        (homes, sizes, [others]),
        (homes[first], sizes[first] + sizes[second], [others[first], others[second]]),
    ]
    best, trade = 0, None
    for piece in items[bins[items] == source].tolist():
        for home, back, given in options:
            gain = lengths[piece] - back
            # The receiving bin must end up fuller than the source is now.
            good = np.flatnonzero((gain > best) & (gain <= capacity - fill[home]) & (fill[home] + gain > fill[source]))
            if len(good):
                at = good[np.argmax(gain[good])]
                best, trade = int(gain[at]), (piece, [int(g[at]) for g in given], int(home[at]))
    if trade is None:
        return False
    piece, given, home = trade
    bins[piece], fill[home], fill[source] = home, fill[home] + best, fill[source] - best
    bins[given] = source
    return True


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length and a checksum of the ids.

    All pieces of a document but the first are full, so at most one needs packing.
    """

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        def cut(text: str | None) -> list[dict]:
            ids = np.append(encode_text(text, ranks, special=True), end_id).astype("<u4")
            ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
            spans = [(max(0, end - capacity), end) for end in ends]
            return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])} for i, (a, b) in enumerate(spans)]

        return pd.Series([cut(t) for t in texts], dtype=object)

    return docs.select("doc_id", F.explode(pieces("text")).alias("cut")).select("doc_id", "cut.*")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a place: sequence_id and offset, without gaps.

    Pieces are dealt evenly into groups of about ``group_pieces`` whatever their
    document, and each group is packed by one task. A group wastes less than a
    sequence or two, so packing them apart costs next to nothing. A sequence is
    numbered after its first piece, so the numbers are unique in any partitioning.
    """

    def packed(rows: pa.Table) -> pa.Table:
        lengths, ids = rows["length"].to_numpy(), rows["sequence_id"].to_numpy()
        bins = np.empty(len(rows), np.int64)
        full = lengths == capacity
        bins[full] = np.arange(full.sum())
        if not full.all():
            rest = lengths[~full]
            bins[~full] = full.sum() + local_search(rest, best_fit(rest, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        ends = np.cumsum(lengths[order])
        starts, sizes = ends - lengths[order], np.diff(firsts, append=len(order))
        places = pa.array(starts - np.repeat(starts[firsts], sizes)), pa.array(np.repeat(ids[order][firsts], sizes))
        return rows.take(order).drop(["sequence_id"]).append_column("sequence_id", places[1]).append_column("offset", places[0])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * group_pieces:  # several groups came in one task
                yield from packed(pa.Table.from_batches(held)).to_batches()
                held = []
        if any(map(len, held)):
            yield from packed(pa.Table.from_batches(held)).to_batches()

    groups = max(1, math.ceil(pieces.count() / group_pieces))
    numbered = pieces.select("doc_id", "piece", "start", "length", "ids_crc32", F.monotonically_increasing_id().alias("sequence_id"))
    kinds = StructType([*numbered.schema, StructField("offset", LongType())])
    return numbered.repartition(groups).mapInArrow(pack, kinds)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Null texts count as empty and still have their end
    mark. Repeated rows are packed each. Other columns of ``docs`` are not read.
    """
    return pack_pieces(saved(token_pieces(docs, ranks, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return pack_documents(read_table(spark, root, DOCUMENTS), read_ranks())
