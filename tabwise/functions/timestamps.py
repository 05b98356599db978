"""Parsing timestamp text into ``timestamp_ntz`` with built-in expressions.

Accepted forms, after trimming surrounding spaces:

* ISO ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm``,
  ``HH:mm:ss`` or ``HH:mm:ss.fraction``, optionally followed by ``Z`` or a
  ``+hh:mm`` / ``-hh:mm`` offset. The offset is ignored: the written clock
  time is kept and no time zone is ever applied.
* Month-first ``M/d/yyyy`` (one or two digits for month and day), optionally
  followed by a space and ``H:mm`` or ``H:mm:ss``.

A date alone means midnight. Impossible dates or times (month 13, 31 February,
hour 24, second 60, year 0) and any other text give null. Everything runs as
JVM expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO date with optional time and ignored zone suffix. ``\z`` is the very end: ``$`` also fits before a last line break.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
# Month-first date with optional time.
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?\z"


# A trailing zone suffix of the ISO form, removed before splitting.
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _bind(value: Column, fn) -> Column:
    """``fn(v)`` with ``value`` evaluated once and bound to ``v``.

    Spark does not share repeated subexpressions inside conditional branches,
    so the parts of a matched text are split once and then read from the
    bound array instead of re-running a regular expression per field.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def _build(parts: Column, order: tuple[int, ...], has_fraction: bool) -> Column:
    def field(i: int | None) -> Column:
        return F.get(parts, i).try_cast("int") if i is not None else F.lit(None).cast("int")

    y, mo, d = field(order[0]), field(order[1]), field(order[2])
    hour = F.coalesce(field(order[3]), F.lit(0))
    minute = F.coalesce(field(order[4]), F.lit(0))
    sec_int = F.coalesce(field(order[5]), F.lit(0))
    if has_fraction:
        frac = F.rpad(F.substring(F.coalesce(F.get(parts, 6), F.lit("")), 1, 6), 6, "0")
    else:
        frac = F.lit("000000")
    seconds = F.concat(sec_int.cast("string"), F.lit("."), frac).cast(T.DecimalType(8, 6))
    valid = (y >= 1) & (hour <= 23) & (minute <= 59) & (sec_int <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, hour, minute, seconds))


def parse_timestamp_text(col: Column) -> Column:
    """Parse timestamp text (see module docstring); null when it does not parse."""
    text = F.trim(col)
    iso_parts = F.split(F.regexp_replace(text, ZONE_SUFFIX, ""), r"[-T :.]")
    us_parts = F.split(text, r"[/ :]")
    iso = _bind(iso_parts, lambda p: _build(p, (0, 1, 2, 3, 4, 5), True))
    us = _bind(us_parts, lambda p: _build(p, (2, 0, 1, 3, 4, 5), False))
    return (
        F.when(text.rlike(ISO_PATTERN), iso)
        .when(text.rlike(US_PATTERN), us)
        .otherwise(F.lit(None).cast(T.TimestampNTZType()))
    )


def as_timestamp(col: Column, dtype: T.DataType) -> Column:
    """Any date, timestamp or text column as ``timestamp_ntz``."""
    if isinstance(dtype, T.StringType):
        return parse_timestamp_text(col)
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return col.cast(T.TimestampNTZType())
    if isinstance(dtype, T.TimestampNTZType):
        return col
    raise TypeError(f"cannot read {dtype.simpleString()} as a timestamp")


def calendar_columns(ts: Column, names: dict[str, str]) -> list[Column]:
    """Year, Month, Day, Hour and DayOfWeek (Monday 0 .. Sunday 6) of a timestamp.

    ``names`` maps each field to its output name (after clash renaming).
    """
    fields = {
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "Hour": F.hour(ts),
        "DayOfWeek": F.weekday(ts),
    }
    return [expr.cast("int").alias(names[field]) for field, expr in fields.items()]


def duckdb_timestamp_sql(expr: str) -> str:
    """The same parsing rule as a DuckDB SQL expression over ``expr``.

    Used by the SQL statements that restate queries for testing.
    """
    t = f"trim({expr})"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    def num(pattern: str, i: int) -> str:
        return f"coalesce(try_cast(nullif({g(pattern, i)}, '') AS INTEGER), 0)"

    def build(y: str, mo: str, d: str, h: str, mi: str, s: str, frac: str) -> str:
        return (
            f"CASE WHEN {y} >= 1 AND {h} <= 23 AND {mi} <= 59 AND {s} <= 59 THEN "
            f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d.%s', {y}, {mo}, {d}, {h}, {mi}, {s}, "
            f"{frac}), '%Y-%m-%d %H:%M:%S.%f') END"
        )

    iso = build(
        num(ISO_PATTERN, 1),
        num(ISO_PATTERN, 2),
        num(ISO_PATTERN, 3),
        num(ISO_PATTERN, 4),
        num(ISO_PATTERN, 5),
        num(ISO_PATTERN, 6),
        f"rpad(substr({g(ISO_PATTERN, 7)}, 1, 6), 6, '0')",
    )
    us = build(
        num(US_PATTERN, 3),
        num(US_PATTERN, 1),
        num(US_PATTERN, 2),
        num(US_PATTERN, 4),
        num(US_PATTERN, 5),
        num(US_PATTERN, 6),
        "'000000'",
    )
    return (
        f"(CASE WHEN regexp_matches({t}, '{ISO_PATTERN}') THEN {iso} "
        f"WHEN regexp_matches({t}, '{US_PATTERN}') THEN {us} END)"
    )
