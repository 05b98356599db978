"""Exact and approximate quantiles of many columns at once.

``percentile``/``median`` keep every distinct value of a group in one
buffer, which does not hold for a large continuous column. Exact order
statistics are found here by narrowing value windows instead: each round
counts the values of every open window in equal-width buckets (one
aggregation, at most targets x buckets small rows to the driver), keeps the
bucket holding the wanted rank and repeats until the window holds a single
distinct value. Realistic columns settle in two or three rounds.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
MAX_ROUNDS = 64


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of the non-null values of ``columns``, as doubles."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def column_ranges(long: DataFrame) -> dict[str, tuple[int, float, float]]:
    """Per column: (count, min, max)."""
    rows = long.groupBy("column_name").agg(F.count("value"), F.min("value"), F.max("value")).collect()
    return {r[0]: (int(r[1]), float(r[2]), float(r[3])) for r in rows}


def order_statistics(
    long: DataFrame,
    wanted: dict[str, list[int]],
    ranges: dict[str, tuple[int, float, float]] | None = None,
    buckets: int = BUCKETS,
) -> dict[tuple[str, int], float]:
    """The k-th smallest value (0-based) of each column for every k in ``wanted``."""
    spark = long.sparkSession
    cached = long.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = ranges or column_ranges(cached)
        state: dict[tuple[str, int], list] = {}
        for col, ks in wanted.items():
            if col not in ranges:
                continue
            _, lo, hi = ranges[col]
            for k in set(ks):
                state[(col, k)] = [lo, hi, 0]
        found: dict[tuple[str, int], float] = {}
        for _ in range(MAX_ROUNDS):
            for key, (lo, hi, _) in list(state.items()):
                if key not in found and lo == hi:
                    found[key] = lo
            open_keys = [k for k in state if k not in found]
            if not open_keys:
                break
            windows = {}
            for key in open_keys:
                lo, hi, below = state[key]
                windows.setdefault((key[0], lo, hi, below), []).append(key)
            wins = list(windows)
            tdf = spark.createDataFrame(
                [(i, c, lo, hi) for i, (c, lo, hi, _) in enumerate(wins)],
                "wid int, column_name string, lo double, hi double",
            )
            width = F.col("hi") - F.col("lo")
            bucket = F.least(
                F.floor((F.col("value") - F.col("lo")) / width * buckets).cast("int"), F.lit(buckets - 1)
            )
            rows = (
                cached.join(F.broadcast(tdf), "column_name")
                .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
                .groupBy("wid", bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("mn"), F.max("value").alias("mx"))
                .collect()
            )
            per_win: dict[int, list] = {}
            for r in rows:
                per_win.setdefault(r["wid"], []).append((r["b"], int(r["n"]), float(r["mn"]), float(r["mx"])))
            for wid, (c, lo, hi, below) in enumerate(wins):
                bs = sorted(per_win.get(wid, []))
                for key in windows[(c, lo, hi, below)]:
                    k = key[1]
                    seen = below
                    for _, n, mn, mx in bs:
                        if seen + n > k:
                            state[key] = [mn, mx, seen]
                            break
                        seen += n
        return found
    finally:
        cached.unpersist()


def linear_quantile_positions(n: int, p: float) -> tuple[int, int, float]:
    """Order statistics and weight for the linear quantile p of n values."""
    h = p * (n - 1)
    lo = int(math.floor(h))
    return lo, min(lo + 1, n - 1), h - lo


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float]
) -> tuple[dict[str, int], dict[str, list[float]]]:
    """Per column: value count and the linear quantiles at ``probs`` (nulls and NaN ignored)."""
    long = long_values(df, columns)
    ranges = column_ranges(long)
    wanted: dict[str, list[int]] = {}
    for c, (n, _, _) in ranges.items():
        for p in probs:
            a, b, _ = linear_quantile_positions(n, p)
            wanted.setdefault(c, []).extend([a, b])
    stats = order_statistics(long, wanted, ranges)
    out = {}
    for c, (n, _, _) in ranges.items():
        qs = []
        for p in probs:
            a, b, w = linear_quantile_positions(n, p)
            xa, xb = stats[(c, a)], stats[(c, b)]
            qs.append(xa + w * (xb - xa) if w else xa)
        out[c] = qs
    return {c: v[0] for c, v in ranges.items()}, out


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median per column (mean of the middle pair for an even count)."""
    counts, qs = exact_quantiles(df, columns, [0.5])
    return {c: (qs[c][0] if c in qs else None) for c in columns}


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000
) -> tuple[dict[str, int], dict[str, list[float]]]:
    """Per column: exact count and ``percentile_approx`` values (rank error about n / accuracy)."""
    long = long_values(df, columns)
    rows = (
        long.groupBy("column_name")
        .agg(F.count("value").alias("n"), F.percentile_approx("value", probs, accuracy).alias("q"))
        .collect()
    )
    return {r["column_name"]: int(r["n"]) for r in rows}, {r["column_name"]: list(r["q"]) for r in rows}
