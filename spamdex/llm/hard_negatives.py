"""Hard negatives for contrastive training: near vectors of another label.

Vectors are dealt into blocks, and each block is packed into an R-tree. The bounding
box of a node gives an interval for every inner product inside it, coordinate by
coordinate. A search opens the most promising node first and passes over nodes that
lie outside the scores asked for or strictly below the worst place found so far.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.llm.common import saved
from spamdex.sources.tables import EMBEDDINGS, read_table

LEAF = 128  # vectors
FAN = 16  # children of an inner node
BLOCK_VALUES = 1 << 20  # components in one tree
ANCHOR_VALUES = 1 << 22  # components of the anchors that one task searches for
STEP = 1024  # anchors whose intervals are computed at once
FOUND = "anchor_id long, goal long, vec_id long, score long"


def packed_order(values: np.ndarray, slabs: int, leaf: int = LEAF) -> np.ndarray:
    """Rows in the order of their leaves, by sort-tile-recursive packing.

    The rows are sorted by the first column and cut into ``slabs``, each of which
    is sorted by the next one and cut again, until a slab fits into a leaf. All
    leaves but the last are full.
    """

    def tile(rows: np.ndarray, axis: int, slabs: int) -> list[np.ndarray]:
        pages = math.ceil(len(rows) / leaf)
        if pages <= 1:
            return [rows]
        rows = rows[np.argsort(values[rows, axis], kind="stable")]
        left = values.shape[1] - axis - 1
        if not left:
            return [rows]
        size = math.ceil(pages / slabs) * leaf
        parts = [rows[at : at + size] for at in range(0, len(rows), size)]
        return [t for part in parts for t in tile(part, axis + 1, max(2, math.ceil((len(part) / leaf) ** (1 / left))))]

    return np.concatenate(tile(np.arange(len(values)), 0, max(2, slabs)))


class BoxTree:
    """An R-tree over labelled integer vectors, searched for inner products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        # The label is the first coordinate of all boxes and counts nothing in products.
        wide = np.argsort(-points.astype(float).std(axis=0), kind="stable")
        order = packed_order(np.column_stack([labels, points[:, wide]]), len(np.unique(labels)), leaf)
        self.ids, self.labels, self.points, self.leaf = ids[order], labels[order], points[order], leaf
        values = np.column_stack([self.labels, self.points])
        starts = np.arange(0, len(values), leaf)
        lows, highs = [np.minimum.reduceat(values, starts)], [np.maximum.reduceat(values, starts)]
        self.leaves, self.children, first = len(starts), [], 0
        while len(lows[-1]) > 1:
            starts = np.arange(0, len(lows[-1]), FAN)
            self.children += [np.arange(first + s, first + min(s + FAN, len(lows[-1]))) for s in starts.tolist()]
            first += len(lows[-1])
            lows.append(np.minimum.reduceat(lows[-1], starts))
            highs.append(np.maximum.reduceat(highs[-1], starts))
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each anchor that each node allows."""
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        low, high = self.low[:, 1:].T, self.high[:, 1:].T
        return plus @ low + minus @ high, plus @ high + minus @ low

    def search(
        self, anchor: np.ndarray, least: np.ndarray, largest: np.ndarray, wanted: np.ndarray, open_: np.ndarray,
        count: int, floor: float, ceiling: float, scores: dict[int, np.ndarray],
    ) -> list[tuple]:
        """The first ``count`` pairs (-score, id) with a score from ``floor`` to ``ceiling``.

        ``wanted`` marks the rows and ``open_`` the nodes that may be looked at.
        ``scores`` keeps those of the leaves seen, for further searches of this anchor.
        """
        open_ = open_ & (largest >= floor) & (least <= ceiling)
        found: list[tuple] = []
        queue = [(-largest[-1], len(largest) - 1)] if open_[-1] else []
        while queue:
            reach, node = heapq.heappop(queue)
            if len(found) == count and reach > found[-1][0]:
                break
            if node >= self.leaves:
                for child in self.children[node - self.leaves]:
                    if open_[child]:
                        heapq.heappush(queue, (-largest[child], int(child)))
                continue
            rows = slice(node * self.leaf, (node + 1) * self.leaf)
            if node not in scores:
                scores[node] = self.points[rows] @ anchor
            here = scores[node]
            good = wanted[rows] & (here >= (-found[-1][0] if len(found) == count else floor)) & (here <= ceiling)
            if good.any():
                found = sorted([*found, *zip((-here[good]).tolist(), self.ids[rows][good].tolist(), strict=True)])[:count]
        return found


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def _best(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int, percent: int, blocks: int, parts: int) -> DataFrame:
    """Per anchor and goal, the first ``count`` rows with the anchor's own or another label.

    A goal is an id with a score, from ``percent`` of which up to which the rows'
    scores must lie; a null score sets no bounds.
    """

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(block):
            vectors, points = _matrix(asked["vector"]), _matrix(block["vector"])
            # Products that doubles can't hold exactly are taken of Python's integers.
            reach = max(1, points.shape[1]) * np.prod([abs(m.astype(float)).max(initial=0) for m in (vectors, points)])
            kind = float if reach < 2**53 else object
            tree = BoxTree(block["vec_id"].to_numpy(), block["label"].to_numpy(), points.astype(kind))
            vectors = vectors.astype(kind)
            who = list(zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["goals"].to_pylist(), strict=True))
            for at in range(0, len(who), STEP):
                least, largest = tree.intervals(vectors[at : at + STEP])
                for i, (anchor, label, goals) in enumerate(who[at : at + STEP]):
                    own, scores = tree.labels == label, {}
                    if same_label:
                        wanted, open_ = own & (tree.ids != anchor), (tree.low[:, 0] <= label) & (tree.high[:, 0] >= label)
                    else:
                        wanted, open_ = ~own, (tree.low[:, 0] != label) | (tree.high[:, 0] != label)
                    for goal in goals:
                        top = goal["score"]
                        bounds = (-math.inf, math.inf) if top is None else (-(-percent * top // 100), top)
                        found = tree.search(vectors[at + i], least[i], largest[i], wanted, open_, count, *bounds, scores)
                        out += [(anchor, goal["id"], row, max(-(2**63), min(2**63 - 1, -int(score)))) for score, row in found]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "goal", "vec_id", "score"])

    def own(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys, tasks = ["size", "block", "part"], 2 * blocks * parts
    asked = anchors.select("*", own(parts, 2).alias("part")).select("*", every(blocks).alias("block")).repartition(tasks, *keys)
    stored = rows.select("*", own(blocks, 1).alias("block")).select("*", every(parts).alias("part")).repartition(tasks, *keys)
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
    block_values: int = BLOCK_VALUES, anchor_values: int = ANCHOR_VALUES,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    ``vectors`` has vec_id, label and vector (whole numbers). Nearness is the inner
    product with the anchor; ties go to the smaller vec_id. A negative's score lies
    between ``percent`` of the positive's score and that score itself.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Anchors without a positive and positives without a negative
    have no rows. Rows with a null vec_id, label, vector or component take no part,
    and only vectors of equal length meet. A vec_id that comes more than once
    counts once, with its smallest label and vector. Scores that pass 64 bits are
    given as the nearest number that doesn't. Other columns are not read.

    Every block of vectors meets the anchors in parts of ``anchor_values``
    components, so the vectors are copied only where those are many.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    one_each = vectors.where(whole).groupBy("vec_id").agg(F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"))).alias("v"))
    rows = saved(one_each.select("vec_id", "v.*", F.size("v.vector").alias("size"), is_anchor.alias("asks")), "labelled-vectors")
    total, asking = rows.agg(F.sum("size"), F.sum(F.when(F.col("asks"), F.col("size")))).first()
    blocks, parts = max(1, math.ceil((total or 0) / block_values)), max(1, math.ceil((asking or 0) / anchor_values))

    anchors, stored = rows.where("asks").drop("asks"), rows.drop("asks")
    itself = F.array(F.struct(F.col("vec_id").alias("id"), F.lit(None).cast("long").alias("score")))
    near = _best(anchors.withColumn("goals", itself), stored, True, positives, percent, blocks, parts)
    goals = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("goals"))
    asked = saved(anchors.join(goals, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-and-positives")
    hard = _best(asked, stored, False, negatives, percent, blocks, parts).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    pairs = asked.select(F.col("vec_id").alias("anchor_id"), F.inline("goals")).withColumnsRenamed({"id": "goal", "score": "positive_score"})
    return hard.join(pairs, ["anchor_id", "goal"]).select(
        "anchor_id", F.col("goal").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, root: str, every: int = 100, levels: int = 256) -> DataFrame:
    """Hard negatives of each vector of ``embeddings`` whose id is divisible by ``every``.

    Components are rounded down to whole ``levels``-ths. One label in seven is moved
    on by one, which stands for the labelling errors that mining has to live with.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, root, EMBEDDINGS).where(finite).select(
        "vec_id", moved.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * levels)).alias("vector")
    )
    return hard_negatives(vectors, F.col("vec_id") % every == 0)
