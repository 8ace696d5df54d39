"""Hard negatives from the R-tree against a scan of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spamdex.llm.hard_negatives import BoxTree, embedding_hard_negatives, hard_negatives


def plain_version(rows, every, count=5):
    """Each anchor against every row; ``rows`` are (id, label, vector) without faults."""
    out = []
    for anchor, label, vector in rows:
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, of) for i, of, v in rows if i != anchor and len(v) == len(vector))
        if anchor % every:
            continue
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:count]:
            hard = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:count]
            out += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("high", [3, 200, 2**30])
def test_negatives_match_a_scan(spark, high):
    rng = np.random.default_rng(high % 1000)
    points = rng.integers(-high // 2, high, (700, 6))
    points[100:250] = points[100]  # one vector that comes often
    rows = [(i, int(rng.integers(0, 4)), p.tolist()) for i, p in enumerate(points)]
    rows += [(720, 1, [0] * 6), (740, 9, [1] * 6), (760, 1, [1, 2]), (761, 1, [3, 4]), (762, 2, [3, 3]), (780, 3, [])]
    odd = [(800, None, [1] * 6), (820, 1, None), (840, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6), rows[40]]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, label int, vector array<long>, score double")
    found = hard_negatives(table, F.col("vec_id") % 20 == 0, block_values=1500, anchor_values=100)
    assert sorted(tuple(r) for r in found.collect()) == plain_version(rows, 20)


def test_searches_pass_over_boxes():
    # Two far groups: a search for the upper one must leave the leaves of the lower one closed.
    points = np.concatenate([np.full((512, 2), 10.0), np.full((512, 2), 1000.0)])
    tree, seen = BoxTree(np.arange(1024), np.zeros(1024), points), {}
    least, largest = tree.intervals(np.ones((1, 2)))
    every = np.ones(len(largest[0]), bool)
    found = tree.search(np.ones(2), least[0], largest[0], np.ones(1024, bool), every, 3, -np.inf, np.inf, seen)
    assert found == [(-2000, 512), (-2000, 513), (-2000, 514)] and len(seen) == 4
    seen.clear()
    assert tree.search(np.ones(2), least[0], largest[0], np.ones(1024, bool), every, 3, 30, 1000, seen) == [] and not seen


def test_table_of_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [int(np.floor(256 * x)) for x in r.embedding]) for r in table]
    assert sorted(tuple(r) for r in embedding_hard_negatives(spark, small_dir).collect()) == plain_version(rows, 100)
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives(none, F.col("vec_id") % 2 == 0).isEmpty()
