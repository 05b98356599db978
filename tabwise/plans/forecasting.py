"""One-day-ahead forecasts of each station's mean temperature.

What is known of a station at the end of a day is a small state: its latest
daily mean and two means in which older days count less and less. The same is
kept for all stations together. A forecast starts from the station's state and
adds what boosted trees, fitted on the training days, learned to expect for such
a state, place and season. So it rests on earlier days alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators.boosting import BoostParams, Ensemble, Fit, grow
from tabwise.plans.curation import curated_observations
from tabwise.session import data_key, read_table, reliable_checkpoint, workspace
from tabwise.sources.readings import raw_readings

HALF_LIVES = (2, 10)  # days after which a day counts half in each decaying mean
STATE = ("latest", *[f"mean_{days}" for days in HALF_LIVES])
TRAIN_FRACTION = 0.8
PARAMS = BoostParams(n_estimators=150, max_depth=4, learning_rate=0.05)


def daily_means(observations: DataFrame) -> DataFrame:
    """Mean temperature by station and calendar day of the usable observations."""
    usable = observations.where("status = 'ok' AND temperature IS NOT NULL")
    return usable.groupBy("station_id", F.to_date("recorded_ts").alias("day")).agg(F.avg("temperature").alias("actual"))


def _earlier_state(prefix: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def state(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        means, times = days["actual"], pd.to_datetime(days["day"])
        days[f"{prefix}latest"] = means.shift(1)
        for half in HALF_LIVES:
            days[f"{prefix}mean_{half}"] = means.ewm(halflife=pd.Timedelta(days=half), times=times).mean().shift(1)
        return days

    return state


def with_states(days: DataFrame) -> DataFrame:
    """Add what was known of the station, and of all stations, before each day.

    A group has one row for each day of a station, so its size is bounded by the calendar.
    """
    columns = lambda prefix: ", ".join(f"{prefix}{name} double" for name in STATE)
    own = days.groupBy("station_id").applyInPandas(_earlier_state(""), f"station_id long, day date, actual double, {columns('')}")
    every = days.groupBy("day").agg(F.avg("actual").alias("actual")).withColumn("one", F.lit(1))
    shared = every.groupBy("one").applyInPandas(_earlier_state("all_"), f"day date, actual double, one int, {columns('all_')}")
    return own.join(shared.drop("one", "actual"), "day")


def forecast_features(states: DataFrame, stations: DataFrame, fallback: float) -> DataFrame:
    """``start``, the mean that a forecast starts from, and the ``features`` that correct it."""
    placed = states.join(stations.select("station_id", "latitude", "longitude", "elevation_m"), "station_id", "left")
    start = F.coalesce("mean_2", "all_mean_2", F.lit(fallback))
    known = [F.coalesce(c, "start") - F.col("start") for c in ("latest", "mean_10", "all_latest", "all_mean_2", "all_mean_10")]
    angle = F.dayofyear("day") * (2 * 3.141592653589793 / 365.25)
    place = [F.coalesce(c, F.lit(0.0)) for c in ("latitude", "longitude", "elevation_m")]
    return placed.withColumn("start", start).withColumn("features", F.array(F.col("start"), *known, F.sin(angle), F.cos(angle), *place))


NAMES = ["start", "latest", "mean_10", "all_latest", "all_mean_2", "all_mean_10", "season_sine", "season_cosine", "latitude", "longitude", "elevation_m"]


def forecast_days(days: DataFrame, stations: DataFrame) -> tuple[DataFrame, Ensemble]:
    """Forecasts for the latest fifth of the days in ``days``, and the fitted trees."""
    rows = reliable_checkpoint(with_states(days))
    calendar = rows.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))  # one row for each day
    n_days = calendar.count()
    first_test = calendar.where(F.col("place") == int(TRAIN_FRACTION * n_days) + 1).first()
    if first_test is None:
        raise ValueError("there are no days to forecast")
    is_test = F.col("day") >= F.lit(first_test["day"])
    fallback = rows.where(~is_test).agg(F.avg("actual")).first()[0]
    ready = forecast_features(rows, stations, round(fallback or 0.0, 6))
    number = F.col("station_id") * 100_000 + F.unix_date("day")
    training = ready.where(~is_test).select("features", (F.col("actual") - F.col("start")).alias("label"), F.lit(0).alias("fold"), number.alias("row"))
    (trees,) = grow(reliable_checkpoint(training), [[n] for n in NAMES], [False] * len(NAMES), [Fit(PARAMS, (0,))])
    prediction = F.col("start") + trees.score(F.col("features"))
    return ready.where(is_test).select("station_id", "day", "actual", prediction.alias("prediction")), trees


def forecast_station_days(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Forecast the daily mean of each station on the latest fifth of the days; saves the fitted trees."""
    stations = read_table(spark, folder, "stations")
    forecasts, trees = forecast_days(daily_means(curated_observations(raw_readings(spark, folder), stations)), stations)
    trees.save(spark, os.path.join(workspace(spark, folder, output), "models", data_key(spark, folder), "station_days"))
    return forecasts
