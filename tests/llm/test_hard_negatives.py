"""Hard negatives against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwise.llm import hard_negatives as H


def _want(rows, is_anchor):
    found, anchors = set(), {}
    for i, label, x in rows:
        if is_anchor(i):
            anchors[i] = min(anchors.get(i, (label, x)), (label, x))
    for a, (label, x) in anchors.items():
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, r + 1, i, -p, s) for r, (s, i) in enumerate(fits[:3])}
    return found


@pytest.mark.parametrize("spread,block", [(0.2, 4096), (0.8, 90), (5.0, 90)])
def test_equals_all_pairs(spark, spread, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 24))
    rows = [(i, i % 3, (60 * (centres[i % 6] + spread * rng.normal(size=24))).astype(int).tolist()) for i in range(400)]
    # made-up odd rows: repeats, ties, a shared id, zeros, a label of its own
    rows += [rows[7], rows[7], (500, 1, rows[7][2]), (20, 2, rows[9][2]), (501, 0, [0] * 24), (510, 9, rows[3][2])]
    odd = [(None, 1, rows[0][2]), (600, None, rows[0][2]), (610, 1, None), (620, 1, []), (630, 1, [1, 2]), (640, 1, [None] * 24)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, components array<long>, id string")
    got = H.hard_negatives(df, F.col("vec_id") % 10 == 0, block_rows=block)
    assert {tuple(r) for r in got.collect()} == _want(rows, lambda i: i % 10 == 0)


def test_no_pair_above_the_threshold_is_lost():
    rng = np.random.default_rng(2)
    rows, anchors = rng.integers(-99, 99, (500, 40)), rng.integers(-99, 99, (30, 40))
    scores = anchors @ rows.T
    for threshold in (1.0, 20_000.0, 60_000.0):
        pairs = set(zip(*H.pairs_above(anchors, np.full(30, threshold), rows)))
        assert pairs >= set(zip(*np.nonzero(scores >= threshold)))
    assert len(pairs) < 0.2 * scores.size


def test_empty_table_and_components(spark):
    none = spark.createDataFrame([], "vec_id long, label int, components array<long>")
    assert H.hard_negatives(none, F.col("vec_id") > 0).collect() == []
    made = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,), ([float("inf")],)], "embedding array<float>")
    assert [r[0] for r in made.select(H.whole_components()).collect()] == [[128, -1], None, None, None, None]
