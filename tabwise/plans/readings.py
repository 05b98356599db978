"""Jobs over the readings feed: loading, cleaning, feature fitting, splits,
folds, diagnostics and the current-observations table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions.timestamps import duckdb_timestamp_sql as _ts_sql
from tabwise.functions.timestamps import parse_timestamp_text
from tabwise.operators import diagnostics as D
from tabwise.operators import features as FE
from tabwise.operators import splits as S
from tabwise.operators.profiling import distinct_counts
from tabwise.operators.quantiles import approx_quantiles
from tabwise.plans.baseline import TIME_ORDER_SQL, time_order
from tabwise.session import workspace
from tabwise.sources import csv_files
from tabwise.sources.readings import LOADED_READINGS_SQL as _LOADED
from tabwise.sources.readings import (
    MEASUREMENT_COLUMNS,
    TARGET_COLUMN,
    TIMESTAMP_COLUMN,
    load_readings,
    raw_readings,
)

KEYS = ["reading_id", "received_at"]
CANDIDATE_TARGETS = ("temperature", "raining", "condition", "humidity")
SCALED_COLUMNS = ("humidity", "wind_speed_ms", "precip_mm")
CORRELATION_COLUMNS = ("reading_id", "humidity", "wind_speed_ms", "precip_mm", "temperature")


# ---------------------------------------------------------------- loading
def load_readings_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the feed (repeats removed, time parsed, missing markers null), write
    the typed table and a one-row load report, and return the table."""
    from tabwise.sources.readings import load_readings_frame

    out = workspace(spark, folder, output)
    raw = raw_readings(spark, folder)
    path = os.path.join(out, "tables", "readings_loaded")
    load_readings_frame(raw).write.mode("overwrite").parquet(path)
    loaded = spark.read.parquet(path)
    n_read = raw.count()
    n_kept = loaded.count()
    spark.createDataFrame(
        [(n_read, n_kept, n_read - n_kept)], "rows_read bigint, rows_kept bigint, repeats_removed bigint"
    ).write.mode("overwrite").parquet(os.path.join(out, "tables", "readings_load_report"))
    return loaded


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading with its recorded_at text parsed (null when it does not parse)."""
    raw = raw_readings(spark, folder)
    return raw.select("reading_id", "received_at", "recorded_at", parse_timestamp_text(F.col("recorded_at")).alias("recorded_ts"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Year, Month, Day, Hour and DayOfWeek (Monday 0) of each reading's parsed time."""
    parsed = coerce_timestamp(spark, folder)
    names = FE.calendar_names(raw_readings(spark, folder).columns)
    from tabwise.functions.timestamps import calendar_columns

    return parsed.select("reading_id", "received_at", "recorded_ts", *calendar_columns(F.col("recorded_ts"), names))


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct raw reading row."""
    return raw_readings(spark, folder).dropDuplicates()


def drop_null_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped for each candidate target when null targets are removed."""
    loaded = load_readings(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count_if(F.col(c).isNull()).alias(c) for c in CANDIDATE_TARGETS]
    row = loaded.agg(*aggs).first()
    rows = [(c, int(row["n"]), int(row[c]), int(row["n"]) - int(row[c])) for c in CANDIDATE_TARGETS]
    return spark.createDataFrame(rows, "target string, n_rows bigint, n_dropped bigint, n_kept bigint")


# ---------------------------------------------------------------- preparation
def prepared_input(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(spark, folder)


def fitted_on_all(spark: SparkSession, folder: str, parts: frozenset[str] | None = None) -> FE.Preparation:
    """Preparation of the loaded readings fitted on all rows (target temperature,
    timestamp recorded_at), limited to the statistics in ``parts``."""
    loaded = prepared_input(spark, folder)
    if parts is None:
        return FE.fit_preparation(loaded, TARGET_COLUMN, TIMESTAMP_COLUMN, keys=[])
    return FE.fit_preparation(loaded, TARGET_COLUMN, TIMESTAMP_COLUMN, keys=[], parts=parts)


def drop_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier-like columns of the prepared readings and whether each is dropped."""
    loaded = prepared_input(spark, folder)
    with_cal = FE.with_calendar(loaded, TIMESTAMP_COLUMN)
    n = with_cal.count()
    distinct = distinct_counts(with_cal)
    rows = []
    for c in with_cal.columns:
        ident = distinct[c] >= 0.95 * n
        rows.append((c, n, distinct[c], ident, ident and c not in (TARGET_COLUMN, TIMESTAMP_COLUMN)))
    return spark.createDataFrame(
        rows, "column_name string, n_rows bigint, n_distinct bigint, is_identifier boolean, dropped boolean"
    )


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every remaining column of the prepared readings."""
    prep = fitted_roles(spark, folder)
    rows = [(TARGET_COLUMN, "target"), (TIMESTAMP_COLUMN, "timestamp")] + list(prep.roles.items())
    return spark.createDataFrame(rows, "column_name string, role string")


def fitted_roles(spark: SparkSession, folder: str) -> FE.Preparation:
    return fitted_on_all(spark, folder, frozenset())


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and null count of every numeric feature of the prepared readings."""
    prep = fitted_on_all(spark, folder, frozenset({"medians"}))
    rows = [(c, prep.numeric_missing[c], prep.medians.get(c)) for c in prep.numeric()]
    return spark.createDataFrame(rows, "column_name string, n_missing bigint, median double")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Mode, its count and the null count of every text and boolean feature."""
    prep = fitted_on_all(spark, folder, frozenset({"modes"}))
    cols = prep.categorical() + prep.boolean()
    cols = [c for c in prep.roles if c in cols]
    rows = [(c, prep.categorical_missing[c], prep.modes[c], prep.mode_counts[c]) for c in cols]
    return spark.createDataFrame(rows, "column_name string, n_missing bigint, mode string, mode_count bigint")


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Kept categories of each text feature, with rank, count and output column name."""
    prep = fitted_on_all(spark, folder, frozenset({"categories"}))
    rows = []
    for c in prep.categorical():
        for i, (value, name, n) in enumerate(prep.categories.get(c, [])):
            rows.append((c, value, i + 1, n, name))
    return spark.createDataFrame(rows, "column_name string, value string, rank int, n_rows bigint, feature_name string")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of every numeric feature after median fill."""
    prep = fitted_on_all(spark, folder, frozenset({"medians"}))
    numeric = prep.numeric()
    loaded = FE.with_calendar(prepared_input(spark, folder), TIMESTAMP_COLUMN, prep.calendar)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(prep.medians.get(c)).cast("double")) for c in numeric}
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [F.avg(filled[c]).alias(f"m{i}"), F.stddev_pop(filled[c]).alias(f"s{i}")]
    row = loaded.agg(*aggs).first() if aggs else None
    rows = [(c, row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(numeric)]
    return spark.createDataFrame(rows, "column_name string, mean double, std double")


def preprocess_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: target, timestamp, repeats removed, identifier columns removed, strategies."""
    n_raw = raw_readings(spark, folder).count()
    prep = fitted_on_all(spark, folder, frozenset())
    row = (
        TARGET_COLUMN,
        TIMESTAMP_COLUMN,
        n_raw - prep.n_rows,
        len(prep.dropped),
        "median",
        "most_frequent",
        "one_hot",
        "standard",
    )
    return spark.createDataFrame(
        [row],
        "target string, timestamp string, duplicates_removed bigint, identifiers_removed int, "
        "numeric_strategy string, categorical_strategy string, encoding string, scaling string",
    )


def preprocess_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Model-ready feature table of the loaded readings (fitted on all rows).

    The fitted state is saved under the workspace so that the same features
    can be rebuilt for new rows without refitting.
    """
    out = workspace(spark, folder, output)
    loaded = prepared_input(spark, folder)
    prep = FE.fit_preparation(loaded, TARGET_COLUMN, TIMESTAMP_COLUMN, keys=KEYS)
    prep.save(spark, os.path.join(out, "models", "preparation_all_rows"))
    return prep.transform(loaded)


# ---------------------------------------------------------------- splits and folds
def target_rows(spark: SparkSession, folder: str, target: str = TARGET_COLUMN) -> DataFrame:
    return load_readings(spark, folder).where(F.col(target).isNotNull())


def ordered(spark: SparkSession, folder: str, target: str = TARGET_COLUMN):
    rows = target_rows(spark, folder, target)
    return S.split_ordered(rows, time_order())


def split_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest 80% of readings (by parsed time, then key) train, the rest test."""
    split, _, _ = ordered(spark, folder)
    return split.select("rank", "reading_id", "received_at", "split")


def tie_breakers():
    """Order after the shuffle hash and the reading id."""
    return [F.col("received_at"), F.col("temperature").asc_nulls_first()]


def shuffled(spark: SparkSession, folder: str):
    rows = target_rows(spark, folder)
    return S.split_random(rows, "reading_id", tie_breakers(), seed=42)


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded shuffled 80/20 split with exactly ceil(0.2 n) test rows."""
    split, _, _ = shuffled(spark, folder)
    return split.select("rank", "reading_id", "received_at", "h", "split")


def stratified(spark: SparkSession, folder: str):
    rows = target_rows(spark, folder, "raining")
    return S.split_stratified(rows, "raining", "reading_id", tie_breakers(), seed=42)


def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split keeping the share of raining and dry readings."""
    split, _, _ = stratified(spark, folder)
    return split.select("reading_id", "received_at", "raining", "class_rank", "split")


def folds_time_series(spark: SparkSession, folder: str, n_folds: int = 5) -> DataFrame:
    """Expanding-window folds over the time-ordered training readings."""
    split, _, n_train = ordered(spark, folder)
    train = split.where(F.col("split") == "train")
    return S.time_series_folds(train, n_train, n_folds).select("rank", "reading_id", "received_at", "fold")


def folds_kfold(spark: SparkSession, folder: str, n_folds: int = 5) -> DataFrame:
    """Five seeded shuffled folds over the random split's training readings."""
    split, _, n_test = shuffled(spark, folder)
    train = split.where(F.col("split") == "train").withColumn("train_rank", F.col("rank") - n_test)
    return S.kfold_folds(train, n_folds).select("train_rank", "reading_id", "received_at", "fold")


def folds_stratified(spark: SparkSession, folder: str, n_folds: int = 5) -> DataFrame:
    """Five seeded folds over the stratified training readings, classes spread evenly."""
    split, counts, quotas = stratified(spark, folder)
    train = S.stratified_train_ranks(split, "raining", counts, quotas)
    return S.kfold_folds(train, n_folds).select("train_rank", "reading_id", "received_at", "raining", "fold")


def scale_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Median fill and standardisation fitted on the time-ordered training rows,
    applied to the test rows."""
    split, _, _ = ordered(spark, folder)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    from tabwise.operators.quantiles import exact_medians

    medians = exact_medians(train, list(SCALED_COLUMNS))
    filled = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in SCALED_COLUMNS}
    aggs = []
    for c in SCALED_COLUMNS:
        aggs += [F.avg(filled[c]).alias(f"m_{c}"), F.stddev_pop(filled[c]).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    outs = []
    for c in SCALED_COLUMNS:
        mean, std = row[f"m_{c}"], row[f"s_{c}"] or 0.0
        z = F.lit(0.0) if std == 0 else (filled[c] - F.lit(mean)) / F.lit(std)
        outs.append(z.alias(f"{c}_z"))
    return test.select("rank", "reading_id", "received_at", *outs)


# ---------------------------------------------------------------- views and sinks
def preview(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five loaded readings that arrived first."""
    return preview_of(load_readings(spark, folder), k)


def preview_of(loaded: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows that arrived first (by received_at, reading_id, temperature), ranked."""
    order = [F.col("received_at"), F.col("reading_id"), F.col("temperature").asc_nulls_first()]
    top = loaded.orderBy(*order).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *loaded.columns)


def csv_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the raw readings as a folder of CSV files (header per file, no
    index) and return the folder read back with the input schema."""
    raw = raw_readings(spark, folder)
    path = os.path.join(workspace(spark, folder, output), "exports", "readings_csv")
    csv_files.write_csv(raw, path)
    return csv_files.read_csv(spark, path, raw.schema)


def column_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement column of the loaded readings in 30 equal-width bins."""
    loaded = load_readings(spark, folder)
    long = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in MEASUREMENT_COLUMNS])
    )
    values = loaded.select(long.alias("p")).select("p.column_name", "p.v")
    return D.equal_width_histogram(values, ["column_name"], "v")


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each measurement column."""
    return D.box_summary(load_readings(spark, folder), list(MEASUREMENT_COLUMNS))


def approx_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers from approximate quartiles (rank error at most 0.0001 n)."""
    return D.box_summary(load_readings(spark, folder), list(MEASUREMENT_COLUMNS), approximate=True)


def approx_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of each measurement column (rank error at most 0.0001 n)."""
    counts, qs = approx_quantiles(load_readings(spark, folder), list(MEASUREMENT_COLUMNS), [0.5])
    rows = [(c, counts[c], qs[c][0]) for c in MEASUREMENT_COLUMNS if counts.get(c, 0) > 0]
    return spark.createDataFrame(rows, "column_name string, n bigint, median_est double")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric reading columns."""
    return D.correlation_matrix(load_readings(spark, folder), list(CORRELATION_COLUMNS))


# ---------------------------------------------------------------- current observations
CURRENT_COLUMNS = ["reading_id", "station_code", "recorded_at", "received_at", "temperature", "humidity", "condition"]


def current_versions(versions: DataFrame) -> DataFrame:
    """Latest version of each reading from its distinct rows.

    The winner has the latest received_at; ties go to the larger temperature
    (null lowest, NaN highest), then the larger recorded_at text, then the
    larger station code, humidity and condition (null lowest). One max over
    a struct per reading, combined map-side, so a reading with very many
    versions is no hot spot.
    """
    best = F.max(
        F.struct(
            F.col("received_at"),
            F.col("temperature"),
            F.col("recorded_at"),
            *[F.col(c).alias(f"_{c}") for c in CURRENT_COLUMNS],
        )
    ).alias("best")
    grouped = versions.groupBy("reading_id").agg(best, F.count(F.lit(1)).alias("n_versions"))
    return grouped.select(*[F.col(f"best._{c}").alias(c) for c in CURRENT_COLUMNS], "n_versions")


def merge_reading_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Upsert the feed into the current observations table (one row per reading).

    The table lasts: a later run over the same ``output`` merges into what earlier
    runs left, and rows that it has already seen change nothing.
    """
    from tabwise.streaming.readings_stream import CurrentTable

    table = CurrentTable(spark, os.path.join(workspace(spark, folder, output), "tables", "current_readings"))
    table.merge(raw_readings(spark, folder))
    return table.read().select(*CURRENT_COLUMNS, "n_versions")


# SQL restatements (DuckDB, over a view named readings), used to test the jobs.

LOAD_READINGS_SQL = _LOADED

COERCE_TIMESTAMP_SQL = f"SELECT reading_id, received_at, recorded_at, {_ts_sql('recorded_at')} AS recorded_ts FROM readings"

CALENDAR_FEATURES_SQL = f"""SELECT reading_id, received_at, ts AS recorded_ts, year(ts)::INT AS Year, month(ts)::INT AS Month,
  day(ts)::INT AS Day, hour(ts)::INT AS Hour, (isodow(ts) - 1)::INT AS DayOfWeek
FROM (SELECT *, {_ts_sql('recorded_at')} AS ts FROM readings)"""

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM readings"

DROP_NULL_TARGETS_SQL = f"""WITH l AS ({_LOADED})
SELECT 'temperature' AS target, count(*) AS n_rows, count(*) FILTER (WHERE temperature IS NULL) AS n_dropped,
  count(temperature) AS n_kept FROM l
UNION ALL SELECT 'raining', count(*), count(*) FILTER (WHERE raining IS NULL), count(raining) FROM l
UNION ALL SELECT 'condition', count(*), count(*) FILTER (WHERE condition IS NULL), count(condition) FROM l
UNION ALL SELECT 'humidity', count(*), count(*) FILTER (WHERE humidity IS NULL), count(humidity) FROM l"""

SPLIT_ORDERED_SQL = f"""WITH r AS (
  SELECT reading_id, received_at, row_number() OVER (ORDER BY {TIME_ORDER_SQL}) - 1 AS rank, count(*) OVER () AS n
  FROM ({_LOADED}) WHERE temperature IS NOT NULL)
SELECT rank, reading_id, received_at, CASE WHEN rank < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r"""

SPLIT_RANDOM_SQL = f"""WITH h AS (
  SELECT *, ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 15))::BIGINT AS h
  FROM ({_LOADED}) WHERE temperature IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY h, reading_id, received_at, temperature ASC NULLS FIRST) - 1 AS rank,
      count(*) OVER () AS n FROM h)
SELECT rank, reading_id, received_at, h, CASE WHEN rank < ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r"""

PREVIEW_SQL = f"""SELECT row_number() OVER (ORDER BY received_at, reading_id, temperature ASC NULLS FIRST)::INT AS rank, *
FROM ({_LOADED}) ORDER BY received_at, reading_id, temperature ASC NULLS FIRST LIMIT 5"""

MERGE_READING_CORRECTIONS_SQL = """WITH d AS (SELECT DISTINCT * FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC, temperature DESC NULLS LAST,
        recorded_at DESC NULLS LAST, station_code DESC NULLS LAST, humidity DESC NULLS LAST,
        condition DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY reading_id) AS nv FROM d)
SELECT reading_id, station_code, recorded_at, received_at, temperature, humidity, condition, nv::BIGINT AS n_versions
FROM r WHERE rn = 1"""

_MEASURES = f"""l AS ({_LOADED}),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS c, {c} AS x FROM l WHERE {c} IS NOT NULL" for c in MEASUREMENT_COLUMNS)})"""

COLUMN_HISTOGRAM_SQL = f"""WITH {_MEASURES},
s AS (SELECT c, min(x) AS lo, max(x) AS hi FROM v GROUP BY c),
bins AS (SELECT c, lo, hi, b.range AS bin FROM s, range(30) b WHERE hi > lo OR b.range = 0),
e AS (SELECT *, lo + bin * ((hi - lo) / 30) AS lower, lo + (bin + 1) * ((hi - lo) / 30) AS upper FROM bins)
SELECT c AS column_name, bin::INT AS bin, CASE WHEN hi = lo THEN lo ELSE lower END AS lower,
  CASE WHEN hi = lo THEN lo ELSE upper END AS upper,
  (SELECT count(*) FROM v WHERE v.c = e.c AND (e.hi = e.lo OR (v.x >= e.lower AND
    (v.x < e.upper OR (e.bin = 29 AND v.x = e.hi)))))::BIGINT AS n
FROM e"""

BOX_SUMMARY_SQL = f"""WITH {_MEASURES},
q AS (SELECT c, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
      quantile_cont(x, 0.75) AS q3 FROM v GROUP BY c)
SELECT q.c AS column_name, n::BIGINT AS n, q1, med AS median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN v USING (c) GROUP BY q.c, n, q1, med, q3"""


def _corr_sql() -> str:
    cols = list(CORRELATION_COLUMNS)
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            value = (
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
                f"AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN "
                + ("1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})")
                + " END"
            )
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both})::BIGINT AS n, "
                f"{value} AS corr FROM l"
            )
    return f"WITH l AS ({_LOADED})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

_STRATA = f"""h AS (SELECT *, ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 15))::BIGINT AS h
      FROM ({_LOADED}) WHERE raining IS NOT NULL),
c AS (SELECT raining, count(*) AS cnt FROM h GROUP BY raining),
t AS (SELECT sum(cnt) AS n, ceil(0.2 * sum(cnt))::BIGINT AS tq FROM c),
b AS (SELECT raining, cnt, (tq * cnt) // n AS base, (tq * cnt) % n AS rem, tq FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, raining) AS rr, tq - sum(base) OVER () AS lft FROM b),
quota AS (SELECT raining, cnt, base + CASE WHEN rr <= lft THEN 1 ELSE 0 END AS q FROM r),
ranked AS (SELECT h.*, row_number() OVER (PARTITION BY h.raining ORDER BY h, reading_id, received_at,
           temperature ASC NULLS FIRST) - 1 AS class_rank, quota.q, quota.cnt FROM h JOIN quota USING (raining))"""

SPLIT_STRATIFIED_SQL = f"""WITH {_STRATA}
SELECT reading_id, received_at, raining, class_rank, CASE WHEN class_rank < q THEN 'test' ELSE 'train' END AS split
FROM ranked"""

FOLDS_STRATIFIED_SQL = f"""WITH {_STRATA},
tr AS (SELECT * FROM ranked WHERE class_rank >= q)
SELECT (row_number() OVER (ORDER BY raining, h, reading_id, received_at, temperature ASC NULLS FIRST) - 1) AS train_rank,
  reading_id, received_at, raining,
  ((row_number() OVER (ORDER BY raining, h, reading_id, received_at, temperature ASC NULLS FIRST) - 1) % 5)::INT AS fold
FROM tr"""

FOLDS_KFOLD_SQL = f"""WITH s AS ({SPLIT_RANDOM_SQL}), n AS (SELECT count(*) FILTER (WHERE split = 'test') AS nt FROM s)
SELECT rank - nt AS train_rank, reading_id, received_at, ((rank - nt) % 5)::INT AS fold
FROM s, n WHERE split = 'train'"""

FOLDS_TIME_SERIES_SQL = f"""WITH s AS ({SPLIT_ORDERED_SQL}), m AS (SELECT count(*) AS m FROM s WHERE split = 'train'),
p AS (SELECT m, m // 6 AS t, m - 5 * (m // 6) AS b FROM m WHERE m >= 6)
SELECT rank, reading_id, received_at, CASE WHEN rank < b THEN -1 ELSE ((rank - b) // t) END::INT AS fold
FROM s, p WHERE split = 'train'"""

_NUMERIC_FEATURES = ("humidity", "wind_speed_ms", "precip_mm", "Year", "Month", "Day", "Hour", "DayOfWeek")
_WITH_CALENDAR = f"""c AS (SELECT *, year(recorded_at)::INT AS Year, month(recorded_at)::INT AS Month,
  day(recorded_at)::INT AS Day, hour(recorded_at)::INT AS Hour, (isodow(recorded_at) - 1)::INT AS DayOfWeek
  FROM ({_LOADED}))"""

IMPUTE_MEDIAN_SQL = f"WITH {_WITH_CALENDAR}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, median({c})::DOUBLE AS median FROM c"
    for c in _NUMERIC_FEATURES
)

STANDARD_SCALE_SQL = f"WITH {_WITH_CALENDAR}, m AS (SELECT " + ", ".join(
    f"median({c})::DOUBLE AS m_{c}" for c in _NUMERIC_FEATURES
) + " FROM c)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(coalesce({c}, m_{c})) AS mean, stddev_pop(coalesce({c}, m_{c})) AS std FROM c, m"
    for c in _NUMERIC_FEATURES
)

SCALE_TEST_ROWS_SQL = f"""WITH j AS (
  SELECT *, row_number() OVER (ORDER BY {TIME_ORDER_SQL}) - 1 AS rank, count(*) OVER () AS n
  FROM ({_LOADED}) WHERE temperature IS NOT NULL),
k AS (SELECT *, CASE WHEN rank < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM j),
m AS (SELECT median(humidity)::DOUBLE AS mh, median(wind_speed_ms)::DOUBLE AS mw, median(precip_mm)::DOUBLE AS mp
      FROM k WHERE split = 'train'),
f AS (SELECT k.*, coalesce(humidity, mh) AS h, coalesce(wind_speed_ms, mw) AS w, coalesce(precip_mm, mp) AS p FROM k, m),
st AS (SELECT avg(h) AS ah, stddev_pop(h) AS sh, avg(w) AS aw, stddev_pop(w) AS sw, avg(p) AS ap, stddev_pop(p) AS sp
       FROM f WHERE split = 'train')
SELECT rank, reading_id, received_at,
  CASE WHEN sh = 0 THEN 0.0 ELSE (h - ah) / sh END AS humidity_z,
  CASE WHEN sw = 0 THEN 0.0 ELSE (w - aw) / sw END AS wind_speed_ms_z,
  CASE WHEN sp = 0 THEN 0.0 ELSE (p - ap) / sp END AS precip_mm_z
FROM f, st WHERE split = 'test'"""

_CAL_COLUMNS = (
    "reading_id", "station_code", "recorded_at", "received_at", "source", "humidity", "pressure_hpa",
    "wind_speed_ms", "wind_dir", "precip_mm", "raining", "condition", "temperature", "note",
    "Year", "Month", "Day", "Hour", "DayOfWeek",
)

_IDENTIFIER_COUNTS = f"""ids AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, {i} AS pos, count(*) AS n_rows, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct FROM c"
    for i, c in enumerate(_CAL_COLUMNS)
)})"""

DROP_IDENTIFIERS_SQL = f"""WITH {_WITH_CALENDAR}, {_IDENTIFIER_COUNTS}
SELECT column_name, n_rows, n_distinct, n_distinct >= 0.95 * n_rows AS is_identifier,
  n_distinct >= 0.95 * n_rows AND column_name NOT IN ('temperature', 'recorded_at') AS dropped FROM ids"""

_MODE_COLUMNS = ("station_code", "source", "pressure_hpa", "wind_dir", "raining", "condition", "note")

IMPUTE_MODE_SQL = f"WITH {_WITH_CALENDAR}\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM c WHERE {c} IS NULL) AS n_missing, v AS mode, k AS mode_count
FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS k FROM c WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY k DESC, v LIMIT 1)"""
    for c in _MODE_COLUMNS
)

PREPROCESS_SUMMARY_SQL = f"""WITH {_WITH_CALENDAR}, {_IDENTIFIER_COUNTS}
SELECT 'temperature' AS target, 'recorded_at' AS timestamp,
  (SELECT count(*) FROM readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS duplicates_removed,
  (SELECT count(*) FROM ids WHERE n_distinct >= 0.95 * n_rows AND column_name NOT IN ('temperature', 'recorded_at'))::INT
    AS identifiers_removed,
  'median' AS numeric_strategy, 'most_frequent' AS categorical_strategy, 'one_hot' AS encoding, 'standard' AS scaling"""

_CATEGORICAL_FEATURES = ("station_code", "source", "pressure_hpa", "wind_dir", "condition", "note")

ONE_HOT_SQL = f"""WITH {_WITH_CALENDAR},
modes AS (SELECT * FROM ({IMPUTE_MODE_SQL})),
v AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, {i} AS pos, coalesce({c}, (SELECT mode FROM modes WHERE column_name = '{c}')) AS value FROM c"
    for i, c in enumerate(_CATEGORICAL_FEATURES)
)}),
counts AS (SELECT column_name, pos, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS rank FROM counts),
kept AS (SELECT *, column_name || '_' || value AS base FROM ranked WHERE rank <= 100),
named AS (SELECT *, row_number() OVER (PARTITION BY lower(base) ORDER BY pos, rank) AS k FROM kept)
SELECT column_name, value, rank::INT AS rank, n_rows, CASE WHEN k = 1 THEN base ELSE base || '_' || k END AS feature_name
FROM named"""

SELECT_FEATURES_SQL = f"""WITH {_WITH_CALENDAR}, {_IDENTIFIER_COUNTS},
kept AS (SELECT column_name FROM ids WHERE NOT (n_distinct >= 0.95 * n_rows)
         OR column_name IN ('temperature', 'recorded_at'))
SELECT column_name, CASE WHEN column_name = 'temperature' THEN 'target'
  WHEN column_name = 'recorded_at' THEN 'timestamp'
  WHEN column_name = 'raining' THEN 'boolean'
  WHEN column_name IN {tuple(_CATEGORICAL_FEATURES)} THEN 'categorical'
  ELSE 'numeric' END AS role
FROM kept"""
