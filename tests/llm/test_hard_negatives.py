"""Hard negatives against comparing every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrivals_mart.llm.hard_negatives import mine_hard_negatives
from arrivals_mart.llm.hyperplane_tree import HyperplaneTree

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score string, positives string, vector string"


def plain(rows):
    rows = [r[:3] for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(v) for _, v, _ in rows)
    vectors = {i: np.floor(256 * np.array([*v, *[0] * (width - len(v))])).astype(int) for i, v, _ in rows}
    expected = []
    for anchor, label in {(i, label) for i, _, label in rows if i % 5 == 0}:
        ranked = sorted((-int(vectors[anchor] @ vectors[i]), i, other) for i, _, other in rows if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -50 * minus <= -100 * r[0] <= -95 * minus][:3]
            expected += [(anchor, positive, k + 1, i, -minus, -m) for k, (m, i, _) in enumerate(fits)]
    return sorted(expected)


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_equals_a_plain_search(spark, block_rows):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 5))
    vectors = centres[draw.integers(0, 6, 200)] + draw.normal(scale=0.2, size=(200, 5))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.astype(np.float32).tolist(), int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(None, [1.0] * 5, 1), (300, None, 1), (305, [1.0] * 5, None), (310, [1.0, None], 1), (315, [float("nan")], 1)]
    rows += [(320, [float("inf")] * 5, 1), (325, [], 2), (330, [2.0, 1.0], 0), (335, [0.5] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_no_rows_and_repeated_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.75], 2), (2, [0.75], 2)]
    table = spark.createDataFrame([(*r, None, None, None, None) for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") == 0).collect()
    one = 256 * 256, 256 * 192
    assert sorted(map(tuple, found)) == sorted([(0, 1, rank, 2, *one) for rank in (1, 2)] * 2)


def test_tree_skips_far_leaves_and_no_near_one():
    draw = np.random.default_rng(5)
    rows = np.repeat(draw.normal(size=(20, 3)) * 100, 50, 0) + draw.normal(size=(1000, 3))
    tree = HyperplaneTree(rows, 60)
    leaf, ranges = tree.deal(rows)
    tree.set_ranges(ranges)
    queries = rows[::100]
    scores = queries @ rows.T
    least, most = scores.max(1)[:, None] - 500, scores.max(1)[:, None] + 1
    reached = {(int(q), found) for found, at in tree.reach(queries, least, most) for q in at}
    needed = {(q, int(leaf[r])) for q, r in zip(*np.nonzero((scores >= least) & (scores <= most)), strict=True)}
    assert needed <= reached and len(reached) < 0.7 * len(queries) * tree.leaves
