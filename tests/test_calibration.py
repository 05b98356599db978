"""Rising fits and ROC curves of groups that span many range partitions."""

import numpy as np
import pytest
from tabwise.operators.calibration import pooled, rising_fit


def _fit_by_definition(hits, n):
    """At each step, the greatest over starts of the least mean to any end."""
    mean = lambda a, b: sum(hits[a : b + 1]) / sum(n[a : b + 1])
    return [max(min(mean(a, b) for b in range(i, len(n))) for a in range(i + 1)) for i in range(len(n))]


def test_pooled_blocks():
    assert pooled([0, 1, 0, 1], [1, 1, 1, 1]) == [(0, 1, 1), (1, 2, 2), (1, 1, 1)]
    assert pooled([1, 1, 0], [1, 1, 1]) == [(2, 3, 3)] and pooled([], []) == []


def test_rising_fit_of_a_large_and_a_small_group(spark):
    rng = np.random.default_rng(3)
    groups = {1: 150, 2: 1, 3: 4}
    rows, want = [], {}
    for g, size in groups.items():
        n = rng.integers(1, 6, size).tolist()
        hits = [int(rng.binomial(k, 0.1 + 0.8 * i / size)) for i, k in enumerate(n)]
        rows += [(g, i / 7, k, h) for i, (k, h) in enumerate(zip(n, hits))]
        want |= {(g, i / 7): v for i, v in enumerate(_fit_by_definition(hits, n))}
    steps = spark.createDataFrame(rows, "g int, x double, n bigint, hits bigint")
    got = {(r.g, r.x): r.fitted for r in rising_fit(steps, ["g"], "x", "hits", "n").collect()}
    assert got == pytest.approx(want, rel=1e-12)
    assert rising_fit(steps.where("false"), ["g"], "x", "hits", "n").count() == 0
