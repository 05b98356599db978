"""Fitted feature preparation: calendar fields, identifier removal, imputation,
one-hot encoding and standardisation.

``fit_preparation`` runs a fixed number of aggregation jobs whatever the
column count (distinct counts, exact medians, modes and category counts,
then moments after imputation) and keeps only small per-column statistics.
``Preparation.transform`` is then a single shuffle-free projection, so it can
be applied to any batch or stream of rows, and the fitted state saves to and
loads from a small JSON document next to the model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions.missing import quote
from tabwise.functions.naming import kind_of, unique_name
from tabwise.functions.timestamps import as_timestamp, calendar_columns
from tabwise.operators.profiling import IDENTIFIER_SHARE, distinct_counts, many_valued
from tabwise.operators.quantiles import exact_medians

MAX_CATEGORIES = 100
CALENDAR_FIELDS = ("Year", "Month", "Day", "Hour", "DayOfWeek")


def _c(name: str) -> Column:
    return F.col(quote(name))


def calendar_names(columns: list[str]) -> dict[str, str]:
    """Output names of the calendar fields, suffixed where they would clash
    (case-insensitively) with an existing column."""
    taken = {c.lower() for c in columns}
    return {f: unique_name(f, taken) for f in CALENDAR_FIELDS}


def with_calendar(df: DataFrame, timestamp: str | None, names: dict[str, str] | None = None) -> DataFrame:
    """Add the five calendar fields of ``timestamp`` (nulls stay null)."""
    if timestamp is None:
        return df
    names = names or calendar_names(df.columns)
    ts = as_timestamp(_c(timestamp), df.schema[timestamp].dataType)
    return df.select("*", *calendar_columns(ts, names))


def role_of(dtype: T.DataType, has_values: bool) -> str:
    kind = kind_of(dtype)
    if not has_values or kind not in ("numeric", "categorical", "boolean"):
        return "excluded"
    return kind


def modes(counts: DataFrame, columns: list[str]) -> dict[str, tuple[str | None, int, int]]:
    """Per column of ``value_counts``: (most frequent non-null value as text, its count, null count).

    Ties go to the smallest value: text by code point, false before true.
    The rank filter runs as a per-partition group limit before the shuffle.
    """
    if not columns:
        return {}
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    top = (
        counts.where(F.col("value").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .collect()
    )
    nulls = {r["column_name"]: int(r["n"]) for r in counts.where(F.col("value").isNull()).collect()}
    out = {c: (None, 0, nulls.get(c, 0)) for c in columns}
    for r in top:
        out[r["column_name"]] = (r["value"], int(r["n"]), nulls.get(r["column_name"], 0))
    return out


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value as text, n) for every value of ``columns``; booleans
    become the text true or false, which sorts false first."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    _c(c).cast("string").alias("value"),
                )
                for c in columns
            ]
        )
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass
class Preparation:
    """Fitted state of the feature preparation (all small, per column)."""

    target: str | None
    timestamp: str | None
    keys: list[str]
    calendar: dict[str, str]
    columns: list[str]
    dropped: list[str]
    roles: dict[str, str]
    n_rows: int
    distinct: dict[str, int]
    medians: dict[str, float | None]
    numeric_missing: dict[str, int]
    modes: dict[str, str | None]
    mode_counts: dict[str, int]
    categorical_missing: dict[str, int]
    categories: dict[str, list[list]] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    scale: bool = True

    # ---- derived views -------------------------------------------------
    def numeric(self) -> list[str]:
        return [c for c, r in self.roles.items() if r == "numeric"]

    def categorical(self) -> list[str]:
        return [c for c, r in self.roles.items() if r == "categorical"]

    def boolean(self) -> list[str]:
        return [c for c, r in self.roles.items() if r == "boolean"]

    def one_hot_names(self) -> list[str]:
        return [name for c in self.categorical() for _, name, _ in self.categories.get(c, [])]

    def feature_names(self) -> list[str]:
        """Names of the prepared feature columns, in output order."""
        return self.numeric() + self.boolean() + self.one_hot_names()

    # ---- application ---------------------------------------------------
    def imputed(self, df: DataFrame, one_hot: bool = True) -> dict[str, Column]:
        """Feature expressions after imputation and encoding, before scaling."""
        exprs: dict[str, Column] = {}
        for c in self.numeric():
            m = self.medians.get(c)
            exprs[c] = F.coalesce(_c(c).cast("double"), F.lit(m).cast("double"))
        for c in self.boolean():
            mode = self.modes.get(c)
            fill = None if mode is None else (mode == "true")
            exprs[c] = F.coalesce(_c(c), F.lit(fill).cast("boolean")).cast("double")
        for c in self.categorical() if one_hot else []:
            filled = F.coalesce(_c(c), F.lit(self.modes.get(c)).cast("string"))
            for value, name, _ in self.categories.get(c, []):
                exprs[name] = F.when(filled == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
        return exprs

    def transform(self, df: DataFrame, carry: list[str] | None = None) -> DataFrame:
        """Project rows to keys, target, timestamp and the prepared features."""
        base = with_calendar(df, self.timestamp, self.calendar) if self.timestamp else df
        exprs = self.imputed(base)
        out = []
        for name, e in exprs.items():
            if self.scale and name in self.means:
                std = self.stds.get(name) or 0.0
                e = F.lit(0.0) if std == 0 else (e - F.lit(self.means[name])) / F.lit(std)
            out.append(e.alias(name))
        keep = [c for c in (carry if carry is not None else self.carry_columns()) if c in base.columns]
        return base.select(*[_c(c) for c in keep], *out)

    def model_frame(self, df: DataFrame, carry: list[str] | None = None) -> DataFrame:
        """As ``transform``, with features under positional names ``f0, f1, ...``
        (category values may hold dots or backticks, which model stages
        cannot take as column names)."""
        prepared = self.transform(df, carry)
        names = self.feature_names()
        keep = [c for c in prepared.columns if c not in set(names)]
        return prepared.select(
            *[_c(c) for c in keep], *[_c(n).alias(f"f{i}") for i, n in enumerate(names)]
        )

    def model_inputs(self) -> list[str]:
        return [f"f{i}" for i in range(len(self.feature_names()))]

    def tree_frame(self, df: DataFrame, carry: list[str]) -> DataFrame:
        """``carry`` and one array column, ``features``, for tree models.

        The array has each number and flag after imputation, unscaled, and for
        each text column the place of its value among the kept categories, or 0.
        """
        base = with_calendar(df, self.timestamp, self.calendar) if self.timestamp else df
        plain = self.imputed(base, one_hot=False)
        for c in self.categorical():
            kept = F.lit([value for value, _, _ in self.categories.get(c, [])]).cast("array<string>")
            plain[c] = F.array_position(kept, F.coalesce(_c(c), F.lit(self.modes.get(c)).cast("string"))).cast("double")
        return base.select(*[_c(c) for c in carry], F.array(*plain.values()).alias("features"))

    def tree_names(self) -> tuple[list[list[str]], list[bool]]:
        """Feature names behind each item of ``tree_frame``'s array, and whether it is a category's place."""
        plain = self.numeric() + self.boolean()
        names = [[c] for c in plain] + [[name for _, name, _ in self.categories.get(c, [])] for c in self.categorical()]
        return names, [False] * len(plain) + [True] * len(self.categorical())

    def carry_columns(self) -> list[str]:
        cols = list(self.keys)
        for c in (self.timestamp, self.target):
            if c and c not in cols:
                cols.append(c)
        return cols

    # ---- persistence ---------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "Preparation":
        return Preparation(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preparation":
        return Preparation.from_json(spark.read.text(path).first()[0])


def fit_preparation(
    df: DataFrame,
    target: str | None,
    timestamp: str | None,
    keys: list[str] | None = None,
    max_categories: int = MAX_CATEGORIES,
    scale: bool = True,
    identifier_rows: DataFrame | None = None,
    parts: frozenset[str] = frozenset({"medians", "modes", "categories", "scaler"}),
    count_all: bool = True,
) -> Preparation:
    """Fit the preparation on ``df`` (already deduplicated and typed).

    ``parts`` limits the fit to some statistics (roles are always fitted):
    ``medians``, ``modes``, ``categories`` (needs modes) and ``scaler``
    (needs all the others). A partial fit is for reporting, not for
    ``transform``.

    Identifiers are measured on ``identifier_rows`` (default ``df``) after the
    calendar fields are added; the target and the timestamp are never
    dropped, and the timestamp is kept for ordering but never a feature.
    Without ``count_all``, ``distinct`` has only the columns that may be
    identifiers; the others are told by a cheap estimate.
    """
    keys = list(keys or [])
    calendar = calendar_names(df.columns) if timestamp else {}
    with_cal = with_calendar(df, timestamp, calendar).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(with_cal, identifier_rows, target, timestamp, keys, calendar, max_categories, scale, parts, count_all)
    finally:
        with_cal.unpersist()


def _fit(with_cal, identifier_rows, target, timestamp, keys, calendar, max_categories, scale, parts, count_all) -> Preparation:
    if "scaler" in parts and scale:
        parts = frozenset(parts | {"medians", "modes", "categories"})
    if "categories" in parts:
        parts = frozenset(parts | {"modes"})
    measured = with_calendar(identifier_rows, timestamp, calendar) if identifier_rows is not None else with_cal
    n_rows = measured.count()
    distinct = distinct_counts(measured, None if count_all else many_valued(measured, n_rows))
    dropped = [
        c
        for c in measured.columns
        if c in distinct and distinct[c] >= IDENTIFIER_SHARE * n_rows and c not in (target, timestamp)
    ]
    candidates = [c for c in with_cal.columns if c not in dropped and c not in (target, timestamp) and c not in keys]
    types = {f.name: f.dataType for f in with_cal.schema.fields}
    non_null = with_cal.agg(*[F.count(_c(c)).alias(f"_{i}") for i, c in enumerate(candidates)]).first()
    roles = {c: role_of(types[c], int(non_null[f"_{i}"]) > 0) for i, c in enumerate(candidates)}
    numeric = [c for c, r in roles.items() if r == "numeric"]
    cat_bool = [c for c, r in roles.items() if r in ("categorical", "boolean")]
    medians = exact_medians(with_cal, numeric) if numeric and "medians" in parts else {}
    missing = with_cal.agg(
        *[F.count_if(_c(c).isNull()).alias(f"_{i}") for i, c in enumerate(numeric)] or [F.lit(0)]
    ).first()
    numeric_missing = {c: int(missing[f"_{i}"]) for i, c in enumerate(numeric)}
    counts = value_counts(with_cal, cat_bool).persist(StorageLevel.MEMORY_AND_DISK) if cat_bool and "modes" in parts else None
    mode_info = modes(counts, cat_bool) if counts is not None else {c: (None, 0, 0) for c in cat_bool}
    prep = Preparation(
        target=target,
        timestamp=timestamp,
        keys=keys,
        calendar=calendar,
        columns=with_cal.columns,
        dropped=dropped,
        roles=roles,
        n_rows=n_rows,
        distinct=distinct,
        medians=medians,
        numeric_missing=numeric_missing,
        modes={c: v[0] for c, v in mode_info.items()},
        mode_counts={c: v[1] for c, v in mode_info.items()},
        categorical_missing={c: v[2] for c, v in mode_info.items()},
        scale=scale,
    )
    if counts is not None:
        prep.categories = fit_categories(counts, prep, max_categories) if "categories" in parts else {}
        counts.unpersist()
    if scale and "scaler" in parts:
        fit_scaler(with_cal, prep)
    return prep


def fit_categories(counts: DataFrame, prep: Preparation, max_categories: int) -> dict[str, list[list]]:
    """Kept categories per text column of ``value_counts`` after the mode fill: the ``max_categories``
    most frequent values (ties by value), with clash-free output names."""
    cats = prep.categorical()
    if not cats:
        return {}
    fills = F.create_map(*[F.lit(x).cast("string") for c in cats for x in (c, prep.modes.get(c))])
    filled = F.coalesce("value", F.element_at(fills, F.col("column_name"))).alias("value")
    counts = counts.where(F.col("column_name").isin(cats)).groupBy("column_name", filled).agg(F.sum("n").alias("n")).where("value IS NOT NULL")
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_categories).collect()
    by_col: dict[str, list] = {}
    for r in top:
        by_col.setdefault(r["column_name"], []).append((int(r["_r"]), r["value"], int(r["n"])))
    taken: set[str] = set()
    out: dict[str, list[list]] = {}
    for c in cats:
        rows = []
        for _, value, n in sorted(by_col.get(c, [])):
            rows.append([value, unique_name(f"{c}_{value}", taken), n])
        out[c] = rows
    return out


def fit_scaler(df: DataFrame, prep: Preparation) -> None:
    """Mean and population standard deviation of every feature after imputation."""
    exprs = prep.imputed(df)
    if not exprs:
        return
    names = list(exprs)
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.avg(exprs[n]).alias(f"m{i}"), F.stddev_pop(exprs[n]).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    prep.means = {n: float(row[f"m{i}"]) for i, n in enumerate(names) if row[f"m{i}"] is not None}
    prep.stds = {n: float(row[f"s{i}"] or 0.0) for i, n in enumerate(names) if row[f"m{i}"] is not None}
