"""Daily forecasts of made-up stations with a season and slow weather."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tabwise.plans.forecasting import daily_means, forecast_days, with_states


@pytest.fixture(scope="module")
def tables(spark):
    rng, days, weather = random.Random(5), [], 0.0
    for d in range(300):
        weather = 0.9 * weather + rng.gauss(0, 0.5)
        for s in range(12):
            if rng.random() < 0.7:
                days.append((s, dt.date(2024, 1, 1) + dt.timedelta(d), 10 * math.sin(d / 58) + s + weather + rng.gauss(0, 2)))
    stations = [(s, 50.0 + s, 8.0, None if s == 3 else 100.0) for s in range(12)]
    return (
        spark.createDataFrame(days, "station_id long, day date, actual double").cache(),
        spark.createDataFrame(stations, "station_id long, latitude double, longitude double, elevation_m double"),
    )


def test_beats_the_latest_mean_and_looks_at_earlier_days_only(tables):
    days, stations = tables
    forecasts, _ = forecast_days(days, stations)
    got = {(r.station_id, r.day): r for r in forecasts.collect()}
    first = min(day for _, day in got)
    assert len(got) == days.where(F.col("day") >= first).count() and first == dt.date(2024, 1, 1) + dt.timedelta(240)
    latest = {(r.station_id, r.day): r.latest for r in with_states(days).collect()}
    error = lambda guess: sum(abs(r.actual - guess(k, r)) for k, r in got.items())
    assert error(lambda k, r: r.prediction) < 0.9 * error(lambda k, r: latest[k])

    changed_day = first + dt.timedelta(20)
    changed = days.withColumn("actual", F.when(F.col("day") >= changed_day, F.col("actual") * 3 + 40).otherwise(F.col("actual")))
    again = {(r.station_id, r.day): r.prediction for r in forecast_days(changed, stations)[0].collect()}
    assert all(again[k] == pytest.approx(r.prediction, abs=1e-9) for k, r in got.items() if k[1] <= changed_day)
    assert any(abs(again[k] - r.prediction) > 1 for k, r in got.items() if k[1] > changed_day)


def test_daily_means_use_usable_rows(spark):
    time = dt.datetime(2024, 5, 1, 23, 59)
    rows = [(1, time, 4.0, "ok"), (1, time, 6.0, "ok"), (1, time, None, "ok"), (1, time, 90.0, "no_station")]
    got = daily_means(spark.createDataFrame(rows, "station_id long, recorded_ts timestamp_ntz, temperature double, status string"))
    assert [tuple(r) for r in got.collect()] == [(1, dt.date(2024, 5, 1), 5.0)]
