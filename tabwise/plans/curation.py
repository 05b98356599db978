"""From the readings feed to observations fit for modelling, and their drift over time."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions.missing import MISSING_TOKENS, nan_to_null, null_tokens
from tabwise.functions.timestamps import duckdb_timestamp_sql, parse_timestamp_text
from tabwise.operators.joins import join_lookup
from tabwise.operators.quantiles import column_ranges, long_values, order_statistics
from tabwise.plans.baseline import TIME_ORDER_SQL
from tabwise.plans.readings import ordered
from tabwise.session import read_table, workspace
from tabwise.sources.readings import KEY_COLUMNS, LOADED_READINGS_SQL, TIMESTAMP_COLUMN, raw_readings

# A reading's current version is the greatest of its rows, compared in this order.
VERSION_ORDER = (
    "received_at", "temperature", "recorded_at", "station_code", "humidity", "condition", "source",
    "pressure_hpa", "wind_speed_ms", "wind_dir", "precip_mm", "raining", "note",
)
SENSOR_MISSING = -999.0
NUMBER_PATTERN = r"^[+-]?[0-9]+([.,][0-9]+)?"
LEAST_SHARE = 0.0001


def _lower_ascii(text: Column) -> Column:
    """The text without outer spaces, with A-Z (and no other letters) lower-cased."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def curated_observations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The current version of each reading with its station, typed values and a status.

    ``status`` is ``no_station`` where no station has the reading's code (outer
    spaces and case aside), else ``no_time`` where its time does not parse, else
    ``ok``. The greatest row of a reading is found by one aggregation that combines
    before the shuffle, so repeated deliveries change nothing and cost little.
    """
    current = readings.groupBy("reading_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("row")).select("reading_id", "row.*")
    codes = stations.groupBy(_lower_ascii(F.col("station_code")).alias("code")).agg(F.min("station_id").alias("station_id"))
    placed = join_lookup(current.withColumn("code", _lower_ascii(F.col("station_code"))), codes, ["code"])
    pressure = F.trim("pressure_hpa")
    temperature = nan_to_null(F.col("temperature"))
    typed = placed.select(
        "reading_id",
        "station_id",
        parse_timestamp_text(F.col("recorded_at")).alias("recorded_ts"),
        "received_at",
        F.when(temperature != SENSOR_MISSING, temperature).alias("temperature"),
        nan_to_null(F.col("humidity")).alias("humidity"),
        F.when(pressure.rlike(NUMBER_PATTERN + r"\z"), F.translate(pressure, ",", ".").try_cast("double")).alias("pressure_hpa"),
        nan_to_null(F.col("wind_speed_ms")).alias("wind_speed_ms"),
        nan_to_null(F.col("precip_mm")).alias("precip_mm"),
        "raining",
        _lower_ascii(null_tokens(F.col("condition"))).alias("condition"),
    )
    status = F.when(F.col("station_id").isNull(), "no_station").when(F.col("recorded_ts").isNull(), "no_time").otherwise("ok")
    return typed.withColumn("status", status)


def curate_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write usable observations to a curated table and the others to quarantine; return both.

    Each run writes a pair of tables of its own, ``curated`` and ``quarantine``, so
    readers of an earlier pair are never disturbed.
    """
    root = f"{workspace(spark, folder, output)}/observations/{uuid.uuid4().hex}"
    rows = curated_observations(raw_readings(spark, folder), read_table(spark, folder, "stations")).persist()
    try:
        rows.where("status = 'ok'").write.parquet(f"{root}/curated")
        rows.where("status <> 'ok'").write.parquet(f"{root}/quarantine")
    finally:
        rows.unpersist()
    return spark.read.schema(rows.schema).parquet(f"{root}/curated", f"{root}/quarantine")


def column_drift(rows: DataFrame, columns: list[str], is_new: Column, n_old: int, n_new: int) -> DataFrame:
    """Population stability index of each column between ``n_old`` old rows and ``n_new`` new ones.

    Double columns are cut at the old rows' distinct deciles; other columns have a
    bin for each old value and one for all values that only new rows have. Nulls are
    a bin of their own, and no share counts as less than 0.0001.
    """
    rows = rows.withColumn("is_new", is_new)
    doubles = [c for c in columns if isinstance(rows.schema[c].dataType, T.DoubleType)]
    old_values = long_values(rows.where("NOT is_new"), doubles)
    ranges = column_ranges(old_values)
    at = {c: [-(-k * n // 10) - 1 for k in range(1, 10)] for c, (n, _, _) in ranges.items()}
    deciles = order_statistics(old_values, at, ranges)

    def binned(name: str) -> Column:
        if name not in doubles:
            return F.col(name).cast("string")
        cuts = sorted({deciles[name, k] for k in at.get(name, [])})
        above = sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
        return F.when(F.col(name).isNotNull(), above.cast("string"))

    def shift(old: Column, new: Column) -> Column:
        p, q = F.greatest(old / n_old, F.lit(LEAST_SHARE)), F.greatest(new / n_new, F.lit(LEAST_SHARE))
        return (q - p) * F.log(q / p)

    def total(when: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0))

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), binned(c).alias("bin")) for c in columns]))
    old, new, missing = F.col("old"), F.col("new"), F.col("bin").isNull()
    bins = rows.select("is_new", pairs.alias("p")).groupBy("p.column_name", "p.bin").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    unseen = ~missing & (old == 0)
    return bins.groupBy("column_name").agg(
        (total(~unseen, shift(old, new)) + shift(F.lit(0), total(unseen, new))).alias("psi"),
        (total(missing, old) / n_old).alias("missing_train"),
        (total(missing, new) / n_new).alias("missing_test"),
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of the latest fifth of the readings has moved from the training rows.

    There is no result if either side has no rows.
    """
    rows, n, n_train = ordered(spark, folder)
    if not 0 < n_train < n:
        return spark.createDataFrame([], "column_name string, psi double, missing_train double, missing_test double")
    columns = [c for c in raw_readings(spark, folder).columns if c not in (*KEY_COLUMNS, TIMESTAMP_COLUMN)]
    return column_drift(rows, columns, F.col("split") == "test", n_train, n - n_train)


# SQL restatements (DuckDB, over views named after the tables), used to test the jobs.

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _sql_lower(text: str) -> str:
    return f"translate(trim({text}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


CURATE_READINGS_SQL = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY reading_id
    ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in VERSION_ORDER)}) AS version FROM readings),
t AS (SELECT reading_id, (SELECT min(station_id) FROM stations s WHERE {_sql_lower('s.station_code')} = {_sql_lower('r.station_code')}) AS station_id,
  {duckdb_timestamp_sql('recorded_at')} AS recorded_ts, received_at,
  CASE WHEN NOT isnan(temperature) AND temperature <> -999 THEN temperature END AS temperature,
  CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
  CASE WHEN regexp_matches(trim(pressure_hpa), '{NUMBER_PATTERN}$') THEN try_cast(replace(trim(pressure_hpa), ',', '.') AS DOUBLE) END AS pressure_hpa,
  CASE WHEN NOT isnan(wind_speed_ms) THEN wind_speed_ms END AS wind_speed_ms,
  CASE WHEN NOT isnan(precip_mm) THEN precip_mm END AS precip_mm, raining,
  CASE WHEN condition NOT IN ({_TOKENS}) THEN {_sql_lower('condition')} END AS condition
  FROM r WHERE version = 1)
SELECT *, CASE WHEN station_id IS NULL THEN 'no_station' WHEN recorded_ts IS NULL THEN 'no_time' ELSE 'ok' END AS status FROM t"""

_TEXTS = ("station_code", "source", "pressure_hpa", "wind_dir", "raining", "condition", "note")
_DOUBLES = ("humidity", "wind_speed_ms", "precip_mm", "temperature")

FEATURE_DRIFT_SQL = f"""WITH r AS (SELECT *, row_number() OVER (ORDER BY {TIME_ORDER_SQL}) - 1 >= floor(0.8 * count(*) OVER ()) AS is_new
  FROM ({LOADED_READINGS_SQL}) WHERE temperature IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE NOT is_new) AS n_old, count(*) FILTER (WHERE is_new) AS n_new FROM r),
d AS ({' UNION ALL '.join(f"SELECT '{c}' AS c, is_new, {c} AS x FROM r" for c in _DOUBLES)}),
s AS (SELECT c, x, row_number() OVER (PARTITION BY c ORDER BY x) AS i, count(*) OVER (PARTITION BY c) AS m
      FROM d WHERE NOT is_new AND x IS NOT NULL),
cuts AS (SELECT DISTINCT c, x FROM s, range(1, 10) k WHERE i = (k.range * m + 9) // 10),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS c, is_new, {c}::VARCHAR AS bin FROM r" for c in _TEXTS)}
  UNION ALL SELECT c, is_new, CASE WHEN x IS NOT NULL THEN (SELECT count(*) FROM cuts WHERE cuts.c = d.c AND cuts.x < d.x)::VARCHAR END FROM d),
b AS (SELECT c, bin, count(*) FILTER (WHERE NOT is_new) AS o, count(*) FILTER (WHERE is_new) AS w FROM v GROUP BY c, bin),
f AS (SELECT c, bin IS NULL AS missing, CASE WHEN o > 0 THEN bin END AS bin, sum(o) AS o, sum(w) AS w FROM b GROUP BY ALL),
p AS (SELECT c, missing, o / n_old AS old_share, w / n_new AS new_share,
  greatest(o / n_old, {LEAST_SHARE}) AS p, greatest(w / n_new, {LEAST_SHARE}) AS q FROM f, n WHERE n_old > 0 AND n_new > 0)
SELECT c AS column_name, sum((q - p) * ln(q / p)) AS psi, coalesce(sum(old_share) FILTER (WHERE missing), 0) AS missing_train,
  coalesce(sum(new_share) FILTER (WHERE missing), 0) AS missing_test FROM p GROUP BY c"""
