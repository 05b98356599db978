"""Approximate statistics checked against exact counts and ranks."""

import os

from tabwise.plans import profiles, readings
from tabwise.sources.readings import MEASUREMENT_COLUMNS, load_readings


def test_approx_identifiers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    exact = {r.column_name: r for r in profiles.detect_identifiers(spark, folder).collect()}
    for r in profiles.approx_identifiers(spark, folder).collect():
        e = exact[r.column_name]
        assert r.n_rows == e.n_rows
        assert abs(r.n_distinct_est - e.n_distinct) <= 0.05 * e.n_distinct
        if abs(e.n_distinct - 0.95 * e.n_rows) > 0.05 * 0.95 * e.n_rows:
            assert r.is_identifier == e.is_identifier


def _rank_ok(values, estimate, p, n, slack):
    smaller = sum(1 for v in values if v < estimate)
    larger = sum(1 for v in values if v > estimate)
    return smaller <= p * n + slack * n and larger <= (1 - p) * n + slack * n


def test_approx_median_and_quartiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    loaded = load_readings(spark, folder)
    cols = {c: [r[0] for r in loaded.select(c).collect() if r[0] is not None] for c in MEASUREMENT_COLUMNS}
    for r in readings.approx_median(spark, folder).collect():
        vals = cols[r.column_name]
        assert r.n == len(vals) and r.median_est in set(vals)
        assert _rank_ok(vals, r.median_est, 0.5, r.n, 0.001)
    for r in readings.approx_box_summary(spark, folder).collect():
        vals = cols[r.column_name]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, q, p, r.n, 0.001)
        iqr = r.q3 - r.q1
        assert r.lower_whisker == min(v for v in vals if v >= r.q1 - 1.5 * iqr)
        assert r.n_outliers == sum(1 for v in vals if v < r.q1 - 1.5 * iqr or v > r.q3 + 1.5 * iqr)
