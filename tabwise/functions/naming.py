"""Column-name rules: role keywords, column kinds and clash-free names."""

from __future__ import annotations

from pyspark.sql import types as T

# Lower-case substrings that mark a timestamp column, in the order they are tried.
TIMESTAMP_KEYWORDS: tuple[str, ...] = (
    "time",
    "timestamp",
    "datetime",
    "date",
    "created",
    "recorded",
)

# Lower-case substrings that mark a target column.
TARGET_KEYWORDS: tuple[str, ...] = (
    "target",
    "label",
    "class",
    "output",
    "prediction",
    "temperature",
    "sales",
    "price",
)


def has_timestamp_keyword(name: str) -> bool:
    low = name.lower()
    return any(k in low for k in TIMESTAMP_KEYWORDS)


def has_target_keyword(name: str) -> bool:
    low = name.lower()
    return any(k in low for k in TARGET_KEYWORDS)


def kind_of(dtype: T.DataType) -> str:
    """numeric, boolean, datetime, categorical or other."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "other"


def type_name(dtype: T.DataType) -> str:
    """Spark's simple type name: bigint, int, double, string, timestamp_ntz, ..."""
    return dtype.simpleString()


def is_timestamp_candidate(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType))


def unique_name(wanted: str, taken: set[str]) -> str:
    """``wanted``, or ``wanted_2``, ``wanted_3``... so it clashes with nothing in
    ``taken`` when compared case-insensitively. Adds the result to ``taken``
    (which holds lower-cased names)."""
    name = wanted
    i = 2
    while name.lower() in taken:
        name = f"{wanted}_{i}"
        i += 1
    taken.add(name.lower())
    return name
