"""Nearest vectors by collision-counting hashing.

Every vector is projected onto many lines, and each line keeps the projections
sorted. A search opens a window around the query on every line and widens all of
them step by step. Vectors that fall into enough windows are verified with the
exact inner product, until the windows are wide enough to have caught whatever
could still be nearer.

Vectors are dealt into blocks. Each block is shuffled and indexed once, and the
queries then stream past it, so only they are copied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.llm.common import saved
from spamdex.sources.tables import EMBEDDINGS, read_table

LINES = 64
NARROW = 0.4  # half width of the first windows, in units of the longest vector
WIDEN = 2.0  # growth from one step to the next
# A vector exactly as far away as the windows are half wide falls into each with
# probability 0.683. The threshold lies this many standard deviations lower.
MARGIN = 1.0
BLOCK_ROWS = 65_536  # most vectors in one index, on average
LEAST_ROWS = 4_096  # smaller tables aren't dealt out further to occupy more cores
FOUND = "query_id long, vec_id long, score double"


def projection_lines(size: int, lines: int = LINES, seed: int = 11) -> np.ndarray:
    """Random directions, orthogonal in groups as large as the space allows."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-lines // size))]
    return (np.concatenate(turns, axis=1)[:, :lines] * math.sqrt(size)).astype(np.float32)


class CollisionIndex:
    """Sorted projections of a block of vectors, searched for the largest inner products."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.radius = math.sqrt(norms.max())
        # One more coordinate gives all vectors the same length, so that the
        # nearest one is the one with the largest inner product.
        level = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - norms, 0))]) / self.radius
        self.lines = projection_lines(level.shape[1], lines)
        places = (level @ self.lines).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places, self.order, 1)
        self.threshold = max(1, math.floor(lines * 0.683 - MARGIN * math.sqrt(lines * 0.683 * 0.317)))

    def nearest(self, query: np.ndarray, count: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``count`` best found, ``skip`` left out."""
        unit = np.append(query, 0.0) / np.linalg.norm(query)
        centre = unit @ self.lines
        hits, checked = np.zeros(len(self.vectors), np.int64), np.zeros(len(self.vectors), bool)
        if skip >= 0:
            checked[skip] = True
        low = high = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre, strict=True)])
        rows, scores, reach = np.empty(0, np.int64), np.empty(0), NARROW
        slack = 1e-12 * self.radius * np.linalg.norm(query)  # more than rounding can change a product
        while not checked.all():
            new_low = [np.searchsorted(s, c - reach) for s, c in zip(self.sorted, centre, strict=True)]
            new_high = [np.searchsorted(s, c + reach, "right") for s, c in zip(self.sorted, centre, strict=True)]
            edges = zip(self.order, new_low, low, high, new_high, strict=True)
            entered = np.concatenate([part for order, a, b, c, d in edges for part in (order[a:b], order[c:d])])
            hits += np.bincount(entered, minlength=len(hits))
            low, high = new_low, new_high
            often = (hits >= self.threshold) & ~checked
            if len(rows) < count and len(hits) > 4 * count:
                # The vectors with the most collisions tell early how far to look.
                often[np.argpartition(hits, -4 * count)[-4 * count :]] = True
                often &= ~checked
            fresh = np.flatnonzero(often)
            checked[fresh] = True
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            if len(rows) > count:
                best = np.argpartition(-scores, count - 1)
                # Ties with the last place stay until the final order is made.
                best = np.flatnonzero(scores >= scores[best[count - 1]] - slack)
                rows, scores = rows[best], scores[best]
            furthest = math.inf
            if len(rows) >= count:
                cosine = scores.min() / (np.linalg.norm(query) * self.radius)
                furthest = math.sqrt(max(0.0, 2 - 2 * cosine))
                if furthest <= reach:
                    break
            # Windows as wide as the worst place found so far are wide enough.
            reach = furthest if furthest < math.inf else reach * WIDEN
        # Matrix products round by the shape of the matrix. These sums don't, so that
        # equal vectors tie wherever they are stored.
        return rows, (self.vectors[rows] * query).sum(axis=1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(float)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Slices of the batches that hold one kind of rows of one block: (size, block), whether they ask, and the slice."""
    for batch in batches:
        keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(int) for c in ("size", "block", "asks")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                size, block, asks = keys[start].tolist()
                yield (size, block), bool(asks), batch.slice(start, end - start)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` largest inner products of every query with all other vectors.

    Returns query_id, rank (from 1), vec_id and score, ties ordered by vec_id.
    The vectors are dealt into blocks of about ``block_rows`` at most; one task
    indexes a block and answers the queries batch by batch. Vectors that are
    null, zero or not finite take no part, and only vectors of equal length meet.
    A vec_id that comes more than once counts once, with its smallest vector.
    Other columns are not read.
    """
    rows = saved(
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .select("vec_id", "embedding", F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks")),
        "vectors",
    )
    total = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(total / block_rows), min(cores, total // LEAST_ROWS))
    own, every = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stored = rows.select("vec_id", "embedding", "size", own.alias("block"), F.lit(False).alias("asks"))
    asked = rows.where("asks").select("vec_id", "embedding", "size", every.alias("block"), "asks")
    # Within a block, the vectors come before the queries.
    dealt = stored.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("size", "block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_key, index = [], None, None
        for key, asks, part in _runs(batches):
            if not asks:
                if key != held_key:
                    held, held_key, index = [], key, None
                held.append((part["vec_id"].to_numpy(), _matrix(part)))
            elif key == held_key:
                if index is None:
                    ids, index = np.concatenate([i for i, _ in held]), CollisionIndex(np.concatenate([m for _, m in held]))
                    row_of, held = {v: i for i, v in enumerate(ids.tolist())}, []
                found = []
                for query_id, vector in zip(part["vec_id"].to_pylist(), _matrix(part), strict=True):
                    at, scores = index.nearest(vector, count, row_of.get(query_id, -1))
                    best = np.lexsort((ids[at], -scores))[:count]
                    found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 nearest of each vector of ``embeddings`` whose id is divisible by ``every``."""
    return nearest_vectors(read_table(spark, root, EMBEDDINGS), F.col("vec_id") % every == 0)
