"""Column profiles and role detection: kinds, missing and distinct counts,
identifiers, timestamp, target and problem type.

Each statistic over all columns is one aggregation job whatever the column
count. Distinct counts unpivot every row into (column, hash of the value) pairs
that are deduplicated map-side before the shuffle, so neither a hot value nor a
long text costs anything extra.
Only one small row per column ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions.missing import missing_flag, nan_to_null, quote
from tabwise.functions.naming import (
    has_target_keyword,
    has_timestamp_keyword,
    is_timestamp_candidate,
    kind_of,
    type_name,
)
from tabwise.functions.timestamps import as_timestamp

IDENTIFIER_SHARE = 0.95
TIMESTAMP_PRESENT_SHARE = 0.90
CLASSIFICATION_MAX_VALUES = 10


def _col(name: str) -> Column:
    return F.col(quote(name))


def value_text(name: str, dtype: T.DataType) -> Column:
    """A column's value as exact text for counting distinct values; NaN as null."""
    col = _col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value; their texts differ.
        return nan_to_null(F.when(col == 0, F.lit(0.0)).otherwise(col)).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def count_rows_and_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column missing count (null, or NaN in floating columns)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(missing_flag(_col(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs).first()
    return int(row["_n"]), {f.name: int(row[f"_m{i}"]) for i, f in enumerate(fields)}


def distinct_counts(df: DataFrame, columns: list[str] | None = None, exclude_null: bool = False) -> dict[str, int]:
    """Exact distinct values per column; null (and NaN) count as one value
    unless ``exclude_null``."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if not fields:
        return {}
    # any width of value travels as 16 bytes; two 64-bit hashes tell values apart
    values = [(F.lit(i), value_text(f.name, f.dataType)) for i, f in enumerate(fields)]
    hashed = [F.struct(i.alias("c"), F.xxhash64(v).alias("a"), F.xxhash64(F.lit(1), v).alias("b"), v.isNull().alias("missing")) for i, v in values]
    long = df.select(F.explode(F.array(*hashed)).alias("p")).select("p.*")
    if exclude_null:
        long = long.where("NOT missing")
    counts = dict(long.distinct().groupBy("c").count().collect())
    return {f.name: int(counts.get(i, 0)) for i, f in enumerate(fields)}


def many_valued(df: DataFrame, n_rows: int) -> list[str]:
    """Columns that may be identifiers: estimated to have distinct values in at least half of the rows.

    The estimate's standard error is 5%, so no column near ``IDENTIFIER_SHARE`` is left out.
    """
    estimates = df.agg(*[F.approx_count_distinct(_col(c), 0.05) for c in df.columns]).first()
    return [c for c, estimate in zip(df.columns, estimates) if 2 * (estimate + 1) >= n_rows]


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> dict[str, float]:
    """HyperLogLog++ distinct estimates per column, null (and NaN) as one value."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        v = value_text(f.name, f.dataType)
        aggs.append(
            (F.approx_count_distinct(v, rsd) + F.max(F.when(v.isNull(), 1).otherwise(0))).alias(f"_d{i}")
        )
    row = df.agg(*aggs).first()
    return {f.name: float(row[f"_d{i}"] or 0) for i, f in enumerate(fields)}


def parse_counts(df: DataFrame, candidates: list[str]) -> dict[str, tuple[int, int]]:
    """Per candidate column: (non-null values, values that parse as timestamps)."""
    if not candidates:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, name in enumerate(candidates):
        aggs.append(F.count(_col(name)).alias(f"_nn{i}"))
        aggs.append(F.count(as_timestamp(_col(name), types[name])).alias(f"_ok{i}"))
    row = df.agg(*aggs).first()
    return {name: (int(row[f"_nn{i}"]), int(row[f"_ok{i}"])) for i, name in enumerate(candidates)}


def choose_timestamp(
    schema: T.StructType, n_rows: int, counts: dict[str, tuple[int, int]]
) -> tuple[str | None, str | None]:
    """The timestamp column and the rule that chose it (name, values or None).

    Name rule: the first candidate (string, date or timestamp) whose lower-cased
    name holds a timestamp keyword and that has a parseable value. Value rule:
    the first candidate whose non-null values all parse and that is over 90%
    non-null.
    """
    cands = [f.name for f in schema.fields if is_timestamp_candidate(f.dataType)]
    for name in cands:
        if has_timestamp_keyword(name) and counts[name][1] > 0:
            return name, "name"
    for name in cands:
        nn, ok = counts[name]
        if nn > 0 and ok == nn and nn > TIMESTAMP_PRESENT_SHARE * n_rows:
            return name, "values"
    return None, None


def choose_target(columns: list[str], timestamp: str | None) -> str | None:
    """First non-timestamp column named like a target, else the last non-timestamp column."""
    rest = [c for c in columns if c != timestamp]
    for name in rest:
        if has_target_keyword(name):
            return name
    return rest[-1] if rest else None


def problem_for(dtype: T.DataType | None, n_values: int) -> str | None:
    """classification for text, booleans and numbers with at most 10 values;
    regression for other numbers; None for other types."""
    if dtype is None:
        return None
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return "classification"
    if isinstance(dtype, T.NumericType):
        return "classification" if n_values <= CLASSIFICATION_MAX_VALUES else "regression"
    return None


@dataclass(frozen=True)
class Profile:
    """Everything detection needs about one table, from a fixed number of jobs."""

    schema: T.StructType
    n_rows: int
    missing: dict[str, int]
    distinct: dict[str, int]
    parse: dict[str, tuple[int, int]]
    timestamp: str | None
    timestamp_rule: str | None
    target: str | None
    target_values: int | None
    problem: str | None
    identifiers: tuple[str, ...] = field(default=())

    def is_identifier(self, name: str) -> bool:
        return self.distinct[name] >= IDENTIFIER_SHARE * self.n_rows

    def rows(self, table_name: str | None = None) -> list[dict]:
        out = []
        for i, f in enumerate(self.schema.fields):
            row = {
                "position": i,
                "column_name": f.name,
                "spark_type": type_name(f.dataType),
                "kind": kind_of(f.dataType),
                "n_rows": self.n_rows,
                "n_missing": self.missing[f.name],
                "n_distinct": self.distinct[f.name],
                "is_identifier": self.is_identifier(f.name),
                "is_timestamp": f.name == self.timestamp,
                "is_target": f.name == self.target,
            }
            if table_name is not None:
                row["table_name"] = table_name
            out.append(row)
        return out


def profile(df: DataFrame, target: str | None = None, timestamp: str | None = None) -> Profile:
    """Profile a table and detect its roles; ``target``/``timestamp`` override detection.

    The input is persisted for the few jobs the profile runs, so an upstream
    shuffle (such as deduplication) runs once.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _profile(cached, target, timestamp)
    finally:
        cached.unpersist()


def _profile(df: DataFrame, target: str | None, timestamp: str | None) -> Profile:
    schema = df.schema
    n_rows, missing = count_rows_and_missing(df)
    distinct = distinct_counts(df)
    cands = [f.name for f in schema.fields if is_timestamp_candidate(f.dataType)]
    parse = parse_counts(df, cands)
    if timestamp is None:
        ts, rule = choose_timestamp(schema, n_rows, parse)
    else:
        ts, rule = timestamp, "given"
    tgt = target if target is not None else choose_target(schema.fieldNames(), ts)
    target_values = None
    problem = None
    if tgt is not None:
        dtype = schema[tgt].dataType
        target_values = distinct_counts(df, [tgt], exclude_null=True)[tgt]
        problem = problem_for(dtype, target_values)
    idents = tuple(f.name for f in schema.fields if distinct[f.name] >= IDENTIFIER_SHARE * n_rows)
    return Profile(schema, n_rows, missing, distinct, parse, ts, rule, tgt, target_values, problem, idents)


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("spark_type", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_missing", T.LongType()),
        T.StructField("n_distinct", T.LongType()),
        T.StructField("is_identifier", T.BooleanType()),
        T.StructField("is_timestamp", T.BooleanType()),
        T.StructField("is_target", T.BooleanType()),
    ]
)


def profile_frame(spark: SparkSession, prof: Profile, table_name: str | None = None) -> DataFrame:
    """The per-column profile rows as a DataFrame (one small row per column)."""
    schema = PROFILE_SCHEMA
    if table_name is not None:
        schema = T.StructType([T.StructField("table_name", T.StringType())] + PROFILE_SCHEMA.fields)
    return spark.createDataFrame(prof.rows(table_name), schema)
