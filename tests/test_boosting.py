"""Boosted trees on made-up rows with a planted rule."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwise.operators import boosting as B

NAMES = [["month"], ["noise"], ["colour_red", "colour_blue"]]
CATEGORICAL = [False, False, True]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    made = []
    for i in range(1200):
        month, colour = 1 + i % 12, rng.randrange(3)
        value = 10.0 * month + (50.0 if colour == 2 else 0.0) + rng.random()
        made.append(([float(month), rng.random(), float(colour)], value, int(value > 90), (month - 1) // 3, i % 3 - 1, i))
    return spark.createDataFrame(made, "features array<double>, value double, high int, quarter int, fold int, row long").cache()


def _errors(ensemble, rows):
    scored = rows.select("value", ensemble.score(F.col("features")).alias("p"))
    return scored.agg(F.avg(F.abs(F.col("value") - F.col("p")))).first()[0]


def _label(rows, name):
    return rows.withColumn("label", F.col(name).cast("double"))


def test_regression_learns_the_rule(rows):
    fit = B.Fit(B.BoostParams(60, 3, 0.2), (-1, 0, 1))
    (ensemble,) = B.grow(_label(rows, "value"), NAMES, CATEGORICAL, [fit])
    assert _errors(ensemble, rows) < 2.0
    shares = dict(ensemble.importances())
    assert sum(shares.values()) == pytest.approx(1) and min(shares.values()) >= 0
    assert shares["month"] > shares["noise"] and shares["colour_blue"] > shares["colour_red"]


def test_first_split_is_the_best_of_all(rows):
    fit = B.Fit(B.BoostParams(1, 1, 1.0), (-1, 0, 1))
    (ensemble,) = B.grow(_label(rows, "value"), NAMES, CATEGORICAL, [fit])
    data = rows.toPandas()
    values, y = np.stack(data["features"]), data["value"].to_numpy() - data["value"].mean()
    sides = [values[:, 0] <= m for m in range(1, 12)] + [values[:, 2] == c for c in (1, 2)]
    sides += [values[:, 1] <= e for e in ensemble.features.edges[1]]
    worth = [y[s].sum() ** 2 / (s.sum() + B.L2) + y[~s].sum() ** 2 / ((~s).sum() + B.L2) for s in sides if min(s.sum(), (~s).sum()) >= 20]
    assert ensemble.trees[0][0].gains[0] == pytest.approx(max(worth) - y.sum() ** 2 / (len(y) + B.L2), rel=1e-6)


def test_blocks_and_groups_do_not_change_the_trees(rows, monkeypatch):
    fits = [B.Fit(B.BoostParams(7, 3, 0.3, 0.8, 0.8), (-1, 0)), B.Fit(B.BoostParams(4, 2, 0.1), (0, 1))]
    whole = B.grow(_label(rows, "value"), NAMES, CATEGORICAL, fits)
    monkeypatch.setattr(B, "ROWS_PER_BLOCK", 500)
    split = B.grow(_label(rows, "value").repartition(5), NAMES, CATEGORICAL, fits)
    for a, b in zip(whole, split):
        assert a.base == b.base and len(a.trees) == len(b.trees)
        for s, t in zip(a.trees, b.trees):
            assert all(np.array_equal(getattr(s[0], f), getattr(t[0], f)) for f in ("columns", "low", "span", "leaves"))


def test_few_sums_need_no_shuffle(rows, monkeypatch):
    monkeypatch.setattr(B, "ROWS_PER_BLOCK", 500)
    data, fits = _label(rows, "value"), [B.Fit(B.BoostParams(2, 3, 0.3), (-1, 0, 1))]
    shuffled, add = [], B.RDD.reduceByKey
    monkeypatch.setattr(B.RDD, "reduceByKey", lambda *args: shuffled.append(1) or add(*args))
    (plain,) = B.grow(data, NAMES, CATEGORICAL, fits)
    assert not shuffled
    monkeypatch.setattr(B, "SUMS_COLLECTED", 0)
    (other,) = B.grow(data, NAMES, CATEGORICAL, fits)
    assert len(shuffled) == 6
    assert [t[0].leaves.tolist() for t in plain.trees] == [t[0].leaves.tolist() for t in other.trees]


def test_training_goes_on_from_stored_trees(rows, tmp_path, monkeypatch):
    monkeypatch.setattr(B, "SAVE_EVERY", 2)
    data, path = _label(rows, "value"), str(tmp_path / "progress")
    short, long = (B.Fit(B.BoostParams(n, 3, 0.3), (-1, 0, 1)) for n in (4, 6))
    B.grow(data, NAMES, CATEGORICAL, [short], progress=path)
    (resumed,) = B.grow(data, NAMES, CATEGORICAL, [long], progress=path)
    (anew,) = B.grow(data, NAMES, CATEGORICAL, [long])
    assert [t[0].leaves.tolist() for t in resumed.trees] == [t[0].leaves.tolist() for t in anew.trees]


def test_classes(spark, rows, tmp_path):
    every = (-1, 0, 1)
    (two,) = B.grow(_label(rows, "high"), NAMES, CATEGORICAL, [B.Fit(B.BoostParams(30, 3, 0.3), every)], "logistic")
    scored = rows.select("high", two.score(F.col("features")).alias("p"))
    assert scored.where("p < 0 OR p > 1 OR (p >= 0.5) <> (high = 1)").count() == 0
    (many,) = B.grow(_label(rows, "quarter"), NAMES, CATEGORICAL, [B.Fit(B.BoostParams(12, 2, 0.5), every)], "softmax", 4)
    many.save(spark, str(tmp_path / "model"))
    for ensemble in (many, B.Ensemble.load(spark, str(tmp_path / "model"))):
        chances = rows.select("quarter", ensemble.score(F.col("features")).alias("p")).collect()
        assert all(sum(r.p) == pytest.approx(1) and int(np.argmax(r.p)) == r.quarter for r in chances)


def test_no_rows(rows):
    with pytest.raises(ValueError):
        B.grow(_label(rows.where("row < 0"), "value"), NAMES, CATEGORICAL, [B.Fit(B.BoostParams(1), (0,))])


def test_columns_are_summed_together(monkeypatch):
    """One pass over the rows serves several columns, and gives the sums that each has by itself."""
    rng, widths = np.random.default_rng(5), [64, 12, 7, 2, 5]
    features = B.Features([[f"n{i}"] for i in range(4)] + [["a", "b", "c", "d"]], [list(range(w - 1)) for w in widths[:4]] + [None])
    codes = np.stack([rng.integers(0, w, 9000).astype(np.uint8) for w in widths])
    slopes = rng.integers(-50, 50, (2, 9000)) / 64
    tree = B.Tree.of_depth(2)
    tree.columns[0], tree.span[0] = 1, 5
    passes, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *given: passes.append(1) or count(*given))
    found = B._Job([B.Fit(B.BoostParams(), (0,))], features, "logistic", 1, 1.0, 1).sums(tree, 1, codes, slopes)
    assert len(passes) < 2 * len(widths)
    for c, node, code in [(0, 0, 63), (1, 1, 8), (2, 0, 3), (3, 1, 1), (4, 1, 4), (4, 0, 0)]:
        rows = ((codes[1] > 5) == node) & (codes[c] == code)
        assert found[:, c, node, code].tolist() == slopes[:, rows].sum(axis=1).tolist()


def test_work_is_shared_out_evenly(rows, monkeypatch):
    """All cores get the same number of blocks, and codes are combined once for all ensembles of a block."""
    assert [B._block_count(n, 12) for n in (1, 250_000, 300_000, 2_400_000, 24_000_000)] == [1, 1, 6, 12, 96]
    codes = np.stack([np.arange(6000) % w for w in (7, 5)]).astype(np.uint8)
    features = B.Features([["a"], ["b"]], [list(range(6)), list(range(4))])
    fits = [B.Fit(B.BoostParams(2, 2), folds) for folds in ((0,), (0, 1), (0, 2))]
    job = B._Job(fits, features, "squared", 1, 2.0**-20, 1)
    fold = np.repeat([0, 1, 2], 2000).astype(np.int32)
    label = (codes[0] * codes[1]).astype(float)
    piece = B._Piece(codes, label, fold, np.arange(6000), {i: np.zeros((1, np.isin(fold, f.folds).sum())) for i, f in enumerate(fits)})
    kept, sums = set(), B._Job.sums
    monkeypatch.setattr(B._Job, "sums", lambda self, *given: kept.add(id(given[-1])) or sums(self, *given))
    grown = {i: [B.Tree.of_depth(2)] for i in range(3)}
    for (i, _), found in B._LevelSums(job, grown, 0, 0)([piece]):
        used = np.isin(fold, fits[i].folds)
        assert found[1, 0, 0, 3] == (codes[0, used] == 3).sum() and found[0, 1, 0, 4] == -label[used & (codes[1] == 4)].sum()
    assert len(kept) == 1
    assert B._keep_scores(job, [grown], 2)(piece).margins == {}  # finished ensembles need no scores


def test_scores_held_at_once_are_bounded(rows, monkeypatch):
    """Many ensembles of many classes are dealt over several pieces of a block, to the same trees."""
    monkeypatch.setattr(B, "ROWS_PER_BLOCK", 500)
    fits, data = [B.Fit(B.BoostParams(2, 2, 0.1 * (i + 1)), (-1, 0, 1)) for i in range(6)], _label(rows, "quarter")
    together = B.grow(data, NAMES, CATEGORICAL, fits, "softmax", 4)
    held, keep = rows.sparkSession.sparkContext.accumulator(0), B._keep_scores
    monkeypatch.setattr(B, "SCORES_PER_PIECE", 8 * 4 * 500, raising=False)

    def watched(*given):
        renew = keep(*given)
        return lambda piece: held.add(sum(m.nbytes for m in piece.margins.values()) > 2 * 8 * 4 * 500) or renew(piece)

    monkeypatch.setattr(B, "_keep_scores", watched)
    apart = B.grow(data, NAMES, CATEGORICAL, fits, "softmax", 4)
    assert held.value == 0
    for a, b in zip(together, apart):
        assert [t.leaves.tolist() for trees in a.trees for t in trees] == [t.leaves.tolist() for trees in b.trees for t in trees]
