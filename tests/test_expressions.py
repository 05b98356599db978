"""Column expressions: timestamp text, missing tokens, seeded hash, names."""

import datetime as dt

from pyspark.sql import functions as F
from tabwise.functions.missing import MISSING_TOKENS, null_tokens
from tabwise.functions.naming import unique_name
from tabwise.functions.timestamps import parse_timestamp_text

CASES = [
    ("2025-03-04 13:00:00", dt.datetime(2025, 3, 4, 13, 0)),
    ("2025-03-04T13:00:00", dt.datetime(2025, 3, 4, 13, 0)),
    ("2025-03-04T13:00:00Z", dt.datetime(2025, 3, 4, 13, 0)),
    ("2025-03-04T13:00:00+01:00", dt.datetime(2025, 3, 4, 13, 0)),
    ("2025-03-04 13:00:00.250", dt.datetime(2025, 3, 4, 13, 0, 0, 250000)),
    ("2025-03-04 13:07", dt.datetime(2025, 3, 4, 13, 7)),
    ("  2025-03-04  ", dt.datetime(2025, 3, 4)),
    ("3/4/2025 13:00", dt.datetime(2025, 3, 4, 13, 0)),
    ("12/31/2026 7:05:09", dt.datetime(2026, 12, 31, 7, 5, 9)),
    ("1/2/2024", dt.datetime(2024, 1, 2)),
    ("1970-01-01 00:00:00", dt.datetime(1970, 1, 1)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2025-02-29", None),
    ("2025-13-01 00:00:00", None),
    ("31/02/2025 10:00", None),
    ("0000-01-01", None),
    ("2025-01-01 24:00:00", None),
    ("2025-01-01 10:00:60", None),
    ("12:30", None),
    ("2024", None),
    ("bad", None),
    ("", None),
    (None, None),
]


def test_timestamp_text(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_timestamp_text(F.col("t")).alias("ts")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_missing_tokens_exact(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [(" NA",), ("-",), ("na",), ("value",)]
    df = spark.createDataFrame(rows, "v string")
    out = [r[0] for r in df.select(null_tokens(F.col("v"))).collect()]
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "-", "na", "value"]


def test_unique_name_case_insensitive():
    taken = {"year", "month"}
    assert unique_name("Year", taken) == "Year_2"
    assert unique_name("Year", taken) == "Year_3"
    assert unique_name("Day", taken) == "Day"
