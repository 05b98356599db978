"""The readings feed: raw observations as delivered, and the loaded, typed table.

Loading treats the feed the way an upload is treated: exact repeated rows are
removed (nulls equal nulls, NaN equals NaN), the ``recorded_at`` text is
parsed into a timestamp (bad text becomes null and the row stays), NaN in
double columns becomes null and string values equal to a missing-value token
become null. Nothing else changes: sentinels, case variants and long notes
pass through.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions.missing import nan_to_null, null_tokens, quote
from tabwise.functions.timestamps import parse_timestamp_text
from tabwise.session import read_table

TIMESTAMP_COLUMN = "recorded_at"
TARGET_COLUMN = "temperature"
KEY_COLUMNS = ("reading_id", "received_at")
MEASUREMENT_COLUMNS = ("humidity", "wind_speed_ms", "precip_mm", "temperature")


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table exactly as delivered."""
    return read_table(spark, folder, "readings")


def typed_projection(df: DataFrame, timestamp_column: str | None = TIMESTAMP_COLUMN) -> list:
    """Select list turning NaN and missing tokens into null and parsing the timestamp."""
    cols = []
    for field in df.schema.fields:
        col = F.col(quote(field.name))
        if field.name == timestamp_column and isinstance(field.dataType, T.StringType):
            cols.append(parse_timestamp_text(col).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(col).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(null_tokens(col).alias(field.name))
        else:
            cols.append(col)
    return cols


def load_readings_frame(raw: DataFrame) -> DataFrame:
    """Deduplicate the raw rows, then type them (see module docstring)."""
    deduped = raw.dropDuplicates()
    return deduped.select(*typed_projection(deduped))


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded readings of a data folder, always from the feed itself."""
    return load_readings_frame(raw_readings(spark, folder))


def _duck_tokens(col: str) -> str:
    from tabwise.functions.missing import MISSING_TOKENS

    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IN ({listed}) THEN NULL ELSE {col} END"


def _duck_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def _loaded_readings_sql() -> str:
    from tabwise.functions.timestamps import duckdb_timestamp_sql

    return f"""SELECT reading_id, {_duck_tokens('station_code')} AS station_code,
  {duckdb_timestamp_sql('recorded_at')} AS recorded_at, received_at,
  {_duck_tokens('source')} AS source, {_duck_nan('humidity')} AS humidity,
  {_duck_tokens('pressure_hpa')} AS pressure_hpa, {_duck_nan('wind_speed_ms')} AS wind_speed_ms,
  {_duck_tokens('wind_dir')} AS wind_dir, {_duck_nan('precip_mm')} AS precip_mm, raining,
  {_duck_tokens('condition')} AS condition, {_duck_nan('temperature')} AS temperature,
  {_duck_tokens('note')} AS note
FROM (SELECT DISTINCT * FROM readings)"""


# DuckDB statement of the loaded readings (over a view named readings), used
# as the first common table expression of the SQL restatements of queries.
LOADED_READINGS_SQL = _loaded_readings_sql()
