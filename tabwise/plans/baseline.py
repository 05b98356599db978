"""A model-free baseline over the readings: how well does a group mean predict?

The readings with a temperature are split by observation time; each test
row is predicted by the mean training temperature of its weather condition
(null conditions form their own group; unseen conditions get the overall
training mean). The report gives MAE, RMSE, R² and the number of test rows.
It is a yardstick any trained model must beat, and a check of the split and
metric code that plain SQL can reproduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators.joins import join_lookup
from tabwise.operators.metrics import regression_metrics
from tabwise.operators.splits import split_ordered
from tabwise.sources.readings import LOADED_READINGS_SQL, load_readings

READINGS_TIME_ORDER = ("recorded_at", "reading_id", "received_at", "temperature")
# Rows equal in the time order but different elsewhere (repeated keys) are
# ordered by their remaining columns, so the order is total and reproducible.
READINGS_TIE_BREAKERS = (
    "station_code", "source", "humidity", "pressure_hpa", "wind_speed_ms", "wind_dir", "precip_mm", "raining",
    "condition", "note",
)
# The same order as a SQL ORDER BY list.
TIME_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in READINGS_TIME_ORDER + READINGS_TIE_BREAKERS)


def time_order(prefix: str = ""):
    """Order of the readings in time: parsed time (nulls first), then the key,
    then the remaining columns (all ascending, nulls first)."""
    return [F.col(prefix + c).asc_nulls_first() for c in READINGS_TIME_ORDER + READINGS_TIE_BREAKERS]


def group_mean_baseline(loaded: DataFrame, group: str = "condition", target: str = "temperature") -> DataFrame:
    rows = loaded.where(F.col(target).isNotNull())
    split, n, n_train = split_ordered(rows, time_order())
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    means = train.groupBy(group).agg(F.avg(target).alias("_group_mean"))
    overall = train.agg(F.avg(target)).first()[0]
    scored = join_lookup(test, means, test[group].eqNullSafe(means[group]), "left").drop(means[group])
    scored = scored.withColumn("predicted", F.coalesce("_group_mean", F.lit(overall).cast("double")))
    m = regression_metrics(
        scored.withColumn("_all", F.lit(1)), ["_all"], actual=target, predicted="predicted"
    )
    return m.select(
        F.explode(
            F.array(
                F.struct(F.lit("MAE").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit("RMSE").alias("metric"), F.col("rmse").alias("value")),
                F.struct(F.lit("R²").alias("metric"), F.col("r2").alias("value")),
                F.struct(F.lit("N_TEST").alias("metric"), F.col("n").cast("double").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def baseline_time_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Group-mean baseline of temperature by condition on a time split of the readings."""
    return group_mean_baseline(load_readings(spark, folder))


# The baseline restated in DuckDB SQL over the readings table, for testing.
BASELINE_TIME_SLICE_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {TIME_ORDER_SQL}) - 1 AS rnk, count(*) OVER () AS n
  FROM loaded WHERE temperature IS NOT NULL),
train AS (SELECT * FROM ranked WHERE rnk < floor(0.8 * n)),
test AS (SELECT * FROM ranked WHERE rnk >= floor(0.8 * n)),
means AS (SELECT condition, avg(temperature) AS m FROM train GROUP BY condition),
overall AS (SELECT avg(temperature) AS o FROM train),
scored AS (
  SELECT t.temperature AS y, coalesce(means.m, (SELECT o FROM overall)) AS p
  FROM test t LEFT JOIN means ON t.condition IS NOT DISTINCT FROM means.condition),
agg AS (
  SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
         sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM scored)
SELECT 'MAE' AS metric, mae AS value FROM agg
UNION ALL SELECT 'RMSE', rmse FROM agg
UNION ALL SELECT 'R²', CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0
  ELSE 0.0 END ELSE 1 - sse / sst END FROM agg
UNION ALL SELECT 'N_TEST', CAST(n AS DOUBLE) FROM agg
"""
