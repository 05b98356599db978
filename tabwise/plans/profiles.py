"""Profiling jobs over the tables of a data folder: sizes, column kinds, missing
and distinct counts, repeated rows, missing-value tokens and detected roles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions.missing import MISSING_TOKENS, quote
from tabwise.functions.naming import is_timestamp_candidate, kind_of, type_name
from tabwise.operators.profiling import (
    IDENTIFIER_SHARE,
    approx_distinct_counts,
    choose_target,
    choose_timestamp,
    count_rows_and_missing,
    distinct_counts,
    parse_counts,
    problem_for,
    profile,
    profile_frame,
)
from tabwise.session import read_table, workspace
from tabwise.sources.readings import load_readings, raw_readings

# The tables of the weather modelling service, in report order.
SERVICE_TABLES = (
    "stations",
    "readings",
    "uploads",
    "model_runs",
    "value_predictions",
    "class_predictions",
)


def _frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def per_table(spark: SparkSession, folder: str, fn) -> list:
    """``fn(table_name, frame)`` for every service table, the tables' jobs
    submitted concurrently; results come back in table order."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(SERVICE_TABLES)) as pool:
        return list(pool.map(lambda t: fn(t, read_table(spark, folder, t)), SERVICE_TABLES))


def dataset_summary_of(df: DataFrame) -> DataFrame:
    n_rows, missing = count_rows_and_missing(df)
    return _frame(
        df.sparkSession,
        [{"n_rows": n_rows, "n_columns": len(df.columns), "n_missing": sum(missing.values())}],
        "n_rows bigint, n_columns int, n_missing bigint",
    )


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and missing cells (null, or NaN in doubles) of the raw readings."""
    return dataset_summary_of(raw_readings(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: Spark type, kind and missing count."""

    def one(table: str, df: DataFrame) -> list[dict]:
        _, missing = count_rows_and_missing(df)
        return [
            {
                "table_name": table,
                "position": i,
                "column_name": f.name,
                "spark_type": type_name(f.dataType),
                "kind": kind_of(f.dataType),
                "n_missing": missing[f.name],
            }
            for i, f in enumerate(df.schema.fields)
        ]

    rows = [r for part in per_table(spark, folder, one) for r in part]
    return _frame(
        spark,
        rows,
        "table_name string, position int, column_name string, spark_type string, kind string, n_missing bigint",
    )


def identifier_rows(df: DataFrame) -> list[dict]:
    n_rows, _ = count_rows_and_missing(df)
    distinct = distinct_counts(df)
    return [
        {
            "column_name": name,
            "n_rows": n_rows,
            "n_distinct": distinct[name],
            "is_identifier": distinct[name] >= IDENTIFIER_SHARE * n_rows,
        }
        for name in df.columns
    ]


def detect_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier-like columns of the raw readings: distinct values (null as one)
    reaching 95% of the rows."""
    return _frame(
        spark,
        identifier_rows(raw_readings(spark, folder)),
        "column_name string, n_rows bigint, n_distinct bigint, is_identifier boolean",
    )


def approx_identifiers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """As detect_identifiers with HyperLogLog++ estimates (relative error ~``rsd``),
    for tables too wide or too large for exact distinct counts."""
    df = raw_readings(spark, folder)
    n_rows, _ = count_rows_and_missing(df)
    est = approx_distinct_counts(df, rsd)
    rows = [
        {
            "column_name": name,
            "n_rows": n_rows,
            "n_distinct_est": est[name],
            "is_identifier": est[name] >= IDENTIFIER_SHARE * n_rows,
        }
        for name in df.columns
    ]
    return _frame(spark, rows, "column_name string, n_rows bigint, n_distinct_est double, is_identifier boolean")


def timestamp_of(df: DataFrame) -> tuple[str | None, str | None]:
    n_rows, _ = count_rows_and_missing(df)
    cands = [f.name for f in df.schema.fields if is_timestamp_candidate(f.dataType)]
    return choose_timestamp(df.schema, n_rows, parse_counts(df, cands))


def detect_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's timestamp column, by name keywords or else by values, and the rule used."""

    def one(table: str, df: DataFrame) -> dict:
        ts, rule = timestamp_of(df)
        return {"table_name": table, "timestamp_column": ts, "rule": rule}

    return _frame(spark, per_table(spark, folder, one), "table_name string, timestamp_column string, rule string")


def detect_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, identifier, timestamp and target flags of every column of every table."""
    keys = ("table_name", "column_name", "kind", "is_identifier", "is_timestamp", "is_target")

    def one(table: str, df: DataFrame) -> list[dict]:
        return [{k: r[k] for k in keys} for r in profile(df).rows(table)]

    rows = [r for part in per_table(spark, folder, one) for r in part]
    return _frame(
        spark,
        rows,
        "table_name string, column_name string, kind string, is_identifier boolean, "
        "is_timestamp boolean, is_target boolean",
    )


def detect_problem(spark: SparkSession, folder: str) -> DataFrame:
    """Regression or classification for each table's detected target."""

    def one(table: str, df: DataFrame) -> dict:
        ts, _ = timestamp_of(df)
        target = choose_target(df.columns, ts)
        n_values = distinct_counts(df, [target], exclude_null=True)[target] if target else None
        dtype = df.schema[target].dataType if target else None
        return {"table_name": table, "target": target, "n_values": n_values, "problem": problem_for(dtype, n_values or 0)}

    return _frame(spark, per_table(spark, folder, one), "table_name string, target string, n_values bigint, problem string")


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and removable repeats of each table."""

    def one(table: str, df: DataFrame) -> dict:
        counts = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        n_distinct = df.distinct().count()
        return {"table_name": table, "n_rows": counts, "n_distinct": n_distinct, "n_duplicates": counts - n_distinct}

    return _frame(spark, per_table(spark, folder, one), "table_name string, n_rows bigint, n_distinct bigint, n_duplicates bigint")


def missing_token_counts(df: DataFrame) -> DataFrame:
    """Per string column and missing-value token that occurs: how many values equal it."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df.sparkSession.createDataFrame([], "column_name string, token string, n bigint")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(quote(n)).alias("token")) for n in strings])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.token")
        .where(F.col("token").isin(list(MISSING_TOKENS)))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def null_missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value tokens in the text columns of the raw readings, with counts."""
    return missing_token_counts(raw_readings(spark, folder))


def inspect_frame(df: DataFrame) -> DataFrame:
    prof = profile(df)
    return profile_frame(df.sparkSession, prof)


def inspect_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Profile of the loaded readings: type, kind, missing and distinct counts,
    identifier flag and the detected timestamp and target.

    Also writes the dataset summary (rows, columns, missing cells) and the
    five-row preview under ``<workspace>/reports/inspect``.
    """
    from tabwise.plans.readings import preview_of

    from pyspark import StorageLevel

    loaded = load_readings(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = os.path.join(workspace(spark, folder, output), "reports", "inspect")
        dataset_summary_of(loaded).write.mode("overwrite").parquet(os.path.join(out, "summary"))
        preview_of(loaded).write.mode("overwrite").parquet(os.path.join(out, "preview"))
        return inspect_frame(loaded)
    finally:
        loaded.unpersist()


# SQL restatements (DuckDB, over a view named readings), used to test the jobs.
DATASET_SUMMARY_SQL = """SELECT count(*) AS n_rows, 14 AS n_columns, (
  count(*) FILTER (WHERE reading_id IS NULL) + count(*) FILTER (WHERE station_code IS NULL)
  + count(*) FILTER (WHERE recorded_at IS NULL) + count(*) FILTER (WHERE received_at IS NULL)
  + count(*) FILTER (WHERE source IS NULL) + count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity))
  + count(*) FILTER (WHERE pressure_hpa IS NULL) + count(*) FILTER (WHERE wind_speed_ms IS NULL OR isnan(wind_speed_ms))
  + count(*) FILTER (WHERE wind_dir IS NULL) + count(*) FILTER (WHERE precip_mm IS NULL OR isnan(precip_mm))
  + count(*) FILTER (WHERE raining IS NULL) + count(*) FILTER (WHERE condition IS NULL)
  + count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) + count(*) FILTER (WHERE note IS NULL)
)::BIGINT AS n_missing FROM readings"""


def _tokens_sql() -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = [
        f"SELECT '{c}' AS column_name, {c} AS token, count(*) AS n FROM readings WHERE {c} IN ({listed}) GROUP BY {c}"
        for c in ("station_code", "recorded_at", "source", "pressure_hpa", "wind_dir", "condition", "note")
    ]
    return "\nUNION ALL ".join(parts)


NULL_MISSING_TOKENS_SQL = _tokens_sql()

_READINGS_COLUMNS = (
    ("reading_id", False), ("station_code", False), ("recorded_at", False), ("received_at", False),
    ("source", False), ("humidity", True), ("pressure_hpa", False), ("wind_speed_ms", True), ("wind_dir", False),
    ("precip_mm", True), ("raining", False), ("condition", False), ("temperature", True), ("note", False),
)


def _identifiers_sql() -> str:
    parts = []
    for c, floating in _READINGS_COLUMNS:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if floating else c
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
            f"(count(DISTINCT {v}) + max(CASE WHEN {v} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct FROM readings"
        )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT column_name, n_rows, n_distinct, n_distinct >= 0.95 * n_rows AS is_identifier FROM ({body})"


DETECT_IDENTIFIERS_SQL = _identifiers_sql()

DUPLICATE_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t in SERVICE_TABLES
)

# Column lists of the service tables (name, Spark type), used to state the
# per-column profile in SQL.
SERVICE_SCHEMAS = {
    "stations": (
        ("station_id", "bigint"), ("station_code", "string"), ("station_name", "string"), ("region", "string"),
        ("latitude", "double"), ("longitude", "double"), ("elevation_m", "double"), ("opened_on", "date"),
        ("active", "boolean"),
    ),
    "readings": (
        ("reading_id", "bigint"), ("station_code", "string"), ("recorded_at", "string"),
        ("received_at", "timestamp_ntz"), ("source", "string"), ("humidity", "double"), ("pressure_hpa", "string"),
        ("wind_speed_ms", "double"), ("wind_dir", "string"), ("precip_mm", "double"), ("raining", "boolean"),
        ("condition", "string"), ("temperature", "double"), ("note", "string"),
    ),
    "uploads": (
        ("upload_id", "bigint"), ("file_name", "string"), ("uploaded_at", "timestamp_ntz"), ("uploaded_by", "string"),
        ("declared_encoding", "string"), ("n_bytes", "bigint"), ("content", "binary"),
    ),
    "model_runs": (
        ("run_id", "bigint"), ("upload_id", "bigint"), ("target_column", "string"), ("timestamp_column", "string"),
        ("problem_type", "string"), ("random_state", "int"), ("n_candidates", "int"), ("n_folds", "int"),
        ("requested_at", "timestamp_ntz"), ("requested_by", "string"), ("status", "string"),
    ),
    "value_predictions": (
        ("run_id", "bigint"), ("row_key", "bigint"), ("position", "bigint"), ("actual", "double"),
        ("predicted", "double"), ("scored_at", "timestamp_ntz"),
    ),
    "class_predictions": (
        ("run_id", "bigint"), ("row_key", "bigint"), ("position", "bigint"), ("actual_class", "string"),
        ("predicted_class", "string"), ("prob_positive", "double"), ("scored_at", "timestamp_ntz"),
    ),
}

_KIND = {"bigint": "numeric", "int": "numeric", "double": "numeric", "boolean": "boolean", "date": "datetime",
         "timestamp_ntz": "datetime", "string": "categorical", "binary": "other"}


def _column_profile_sql() -> str:
    parts = []
    for table, cols in SERVICE_SCHEMAS.items():
        for i, (c, t) in enumerate(cols):
            missing = f"{c} IS NULL" + (f" OR isnan({c})" if t == "double" else "")
            parts.append(
                f"SELECT '{table}' AS table_name, {i} AS position, '{c}' AS column_name, '{t}' AS spark_type, "
                f"'{_KIND[t]}' AS kind, count(*) FILTER (WHERE {missing}) AS n_missing FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def _candidates_sql() -> str:
    from tabwise.functions.naming import TIMESTAMP_KEYWORDS
    from tabwise.functions.timestamps import duckdb_timestamp_sql

    parts = []
    for table, cols in SERVICE_SCHEMAS.items():
        for i, (c, t) in enumerate(cols):
            if t not in ("string", "date", "timestamp_ntz"):
                continue
            named = any(k in c.lower() for k in TIMESTAMP_KEYWORDS)
            parsed = f"count({duckdb_timestamp_sql(c)})" if t == "string" else f"count({c})"
            parts.append(
                f"SELECT '{table}' AS table_name, {i} AS pos, '{c}' AS column_name, {str(named).upper()} AS named, "
                f"count({c}) AS nn, {parsed} AS ok, count(*) AS n FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


_TIMESTAMP_CHOICE = f"""cand AS ({_candidates_sql()}),
by_name AS (SELECT table_name, arg_min(column_name, pos) AS col FROM cand WHERE named AND ok > 0 GROUP BY table_name),
by_values AS (SELECT table_name, arg_min(column_name, pos) AS col FROM cand
              WHERE nn > 0 AND ok = nn AND nn > 0.9 * n GROUP BY table_name),
tables AS (SELECT * FROM (VALUES {', '.join(f"('{t}')" for t in SERVICE_SCHEMAS)}) v(table_name)),
ts AS (SELECT tables.table_name, coalesce(by_name.col, by_values.col) AS timestamp_column,
       CASE WHEN by_name.col IS NOT NULL THEN 'name' WHEN by_values.col IS NOT NULL THEN 'values' END AS rule
       FROM tables LEFT JOIN by_name USING (table_name) LEFT JOIN by_values USING (table_name))"""

DETECT_TIMESTAMP_SQL = f"WITH {_TIMESTAMP_CHOICE}\nSELECT table_name, timestamp_column, rule FROM ts"


def _problem_sql() -> str:
    from tabwise.functions.naming import TARGET_KEYWORDS

    cols = ", ".join(
        f"('{t}', {i}, '{c}', '{ty}', {str(any(k in c.lower() for k in TARGET_KEYWORDS)).upper()})"
        for t, cs in SERVICE_SCHEMAS.items()
        for i, (c, ty) in enumerate(cs)
    )
    distinct = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT "
        + (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if ty == "double" else c)
        + f") AS n_values FROM {t}"
        for t, cs in SERVICE_SCHEMAS.items()
        for c, ty in cs
    )
    return f"""WITH {_TIMESTAMP_CHOICE},
cols AS (SELECT * FROM (VALUES {cols}) v(table_name, pos, column_name, spark_type, keyword)),
rest AS (SELECT cols.* FROM cols JOIN ts USING (table_name)
         WHERE ts.timestamp_column IS NULL OR cols.column_name <> ts.timestamp_column),
pick AS (SELECT table_name, coalesce(arg_min(column_name, pos) FILTER (WHERE keyword), arg_max(column_name, pos)) AS target
         FROM rest GROUP BY table_name),
nv AS ({distinct})
SELECT pick.table_name, pick.target, nv.n_values::BIGINT AS n_values,
  CASE WHEN cols.spark_type IN ('string', 'boolean') THEN 'classification'
       WHEN cols.spark_type IN ('bigint', 'int', 'double') THEN
         CASE WHEN nv.n_values <= 10 THEN 'classification' ELSE 'regression' END END AS problem
FROM pick JOIN cols ON cols.table_name = pick.table_name AND cols.column_name = pick.target
JOIN nv ON nv.table_name = pick.table_name AND nv.column_name = pick.target"""


DETECT_PROBLEM_SQL = _problem_sql()


def _roles_sql() -> str:
    from tabwise.functions.naming import TARGET_KEYWORDS

    cols = ", ".join(
        f"('{t}', {i}, '{c}', '{_KIND[ty]}', {str(any(k in c.lower() for k in TARGET_KEYWORDS)).upper()})"
        for t, cs in SERVICE_SCHEMAS.items()
        for i, (c, ty) in enumerate(cs)
    )
    distinct = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n, "
        + "(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END)) AS d FROM (SELECT "
        + (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if ty == "double" else c)
        + f" AS v FROM {t})"
        for t, cs in SERVICE_SCHEMAS.items()
        for c, ty in cs
    )
    return f"""WITH {_TIMESTAMP_CHOICE},
cols AS (SELECT * FROM (VALUES {cols}) v(table_name, pos, column_name, kind, keyword)),
rest AS (SELECT cols.* FROM cols JOIN ts USING (table_name)
         WHERE ts.timestamp_column IS NULL OR cols.column_name <> ts.timestamp_column),
pick AS (SELECT table_name, coalesce(arg_min(column_name, pos) FILTER (WHERE keyword), arg_max(column_name, pos)) AS target
         FROM rest GROUP BY table_name),
dc AS ({distinct})
SELECT cols.table_name, cols.column_name, cols.kind, dc.d >= 0.95 * dc.n AS is_identifier,
  coalesce(cols.column_name = ts.timestamp_column, false) AS is_timestamp,
  coalesce(cols.column_name = pick.target, false) AS is_target
FROM cols JOIN dc USING (table_name, column_name) JOIN ts USING (table_name) LEFT JOIN pick USING (table_name)"""


DETECT_ROLES_SQL = _roles_sql()


def _inspect_sql() -> str:
    from tabwise.functions.naming import TARGET_KEYWORDS, TIMESTAMP_KEYWORDS
    from tabwise.sources.readings import LOADED_READINGS_SQL

    loaded = [(c, "timestamp_ntz" if c == "recorded_at" else t) for c, t in SERVICE_SCHEMAS["readings"]]
    parts = []
    for i, (c, t) in enumerate(loaded):
        parts.append(
            f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS spark_type, '{_KIND[t]}' AS kind, "
            f"count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
            f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct, "
            f"{str(any(k in c.lower() for k in TIMESTAMP_KEYWORDS)).upper()} AND '{t}' IN ('string', 'date', 'timestamp_ntz') "
            f"AND count({c}) > 0 AS ts_name, {str(any(k in c.lower() for k in TARGET_KEYWORDS)).upper()} AS tgt_name FROM l"
        )
    body = " UNION ALL ".join(parts)
    return f"""WITH l AS ({LOADED_READINGS_SQL}), p AS ({body}),
ts AS (SELECT coalesce(
         (SELECT arg_min(column_name, position) FROM p WHERE ts_name),
         (SELECT arg_min(column_name, position) FROM p
          WHERE spark_type IN ('date', 'timestamp_ntz') AND n_rows - n_missing > 0.9 * n_rows)) AS col),
tg AS (SELECT coalesce(arg_min(column_name, position) FILTER (WHERE tgt_name), arg_max(column_name, position)) AS col
       FROM p, ts WHERE ts.col IS NULL OR column_name <> ts.col)
SELECT position::INT AS position, column_name, spark_type, kind, n_rows, n_missing, n_distinct,
  n_distinct >= 0.95 * n_rows AS is_identifier, column_name = (SELECT col FROM ts) AS is_timestamp,
  column_name = (SELECT col FROM tg) AS is_target FROM p"""


INSPECT_READINGS_SQL = _inspect_sql()
