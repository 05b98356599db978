"""Missing values: the text tokens read as null, and NaN turned into null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values a CSV loader reads as missing (the pandas default list); matched
# exactly, with case and surrounding spaces significant.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_token(col: Column) -> Column:
    """True when the text equals one of the missing-value tokens."""
    return col.isin(list(MISSING_TOKENS))


def null_tokens(col: Column) -> Column:
    """The text with missing-value tokens replaced by null."""
    return F.when(is_missing_token(col), F.lit(None).cast("string")).otherwise(col)


def nan_to_null(col: Column) -> Column:
    """A floating value with NaN replaced by null."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing_flag(col: Column, dtype: T.DataType) -> Column:
    """True when a value counts as missing: null, or NaN in a floating column."""
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def clean_value(name: str, dtype: T.DataType) -> Column:
    """The column with NaN as null (floating columns) and otherwise unchanged."""
    col = F.col(quote(name))
    if is_floating(dtype):
        return nan_to_null(col).alias(name)
    return col.alias(name)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"
