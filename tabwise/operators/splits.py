"""Reproducible train/test splits and validation folds.

Every split is defined by a total order over the rows and exact counts, so
sizes are exact and membership does not depend on partitioning:

* ordered: by time; the first floor(0.8 n) rows train.
* random: by a seeded hash of the row key; the first ceil(0.2 n) rows test.
* stratified: per class by the same hash; each class gets its share of the
  test quota by largest remainder.

Folds follow the same ranks: expanding time-series windows, shuffled k-fold
(rank mod k) and stratified k-fold (rank mod k within class order).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions.hashing import seeded_hash
from tabwise.operators.ranking import group_offsets, with_global_rank


def split_ordered(
    df: DataFrame, order_by: Sequence[Column], train_fraction: float = 0.8
) -> tuple[DataFrame, int, int]:
    """Rank rows in ``order_by`` order; ``split`` is train for rank < floor(f n).

    Returns (frame with rank and split, n, number of train rows).
    """
    ranked, n = with_global_rank(df, order_by)
    n_train = int(math.floor(train_fraction * n))
    out = ranked.withColumn(
        "split", F.when(F.col("rank") < n_train, F.lit("train")).otherwise(F.lit("test"))
    )
    return out, n, n_train


def with_hash(df: DataFrame, key: str, seed: int = 42, name: str = "h") -> DataFrame:
    return df.withColumn(name, seeded_hash(F.col(key), seed))


def split_random(
    df: DataFrame,
    key: str,
    tie_breakers: Sequence[Column],
    seed: int = 42,
    test_fraction: float = 0.2,
) -> tuple[DataFrame, int, int]:
    """Shuffled split: order by (h, key, ties); test when rank < ceil(f n).

    Returns (frame with h, rank and split, n, number of test rows).
    """
    hashed = with_hash(df, key, seed)
    ranked, n = with_global_rank(hashed, [F.col("h"), F.col(key), *tie_breakers])
    n_test = int(math.ceil(round(test_fraction * n, 9)))
    out = ranked.withColumn(
        "split", F.when(F.col("rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    )
    return out, n, n_test


def stratified_quotas(class_counts: dict, n_test: int) -> dict:
    """Largest-remainder test quota per class; ties go to the smaller class value."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    base = {c: (n_test * cnt) // n for c, cnt in class_counts.items()}
    left = n_test - sum(base.values())
    frac = sorted(
        class_counts,
        key=lambda c: (-((n_test * class_counts[c]) % n), _sort_key(c)),
    )
    for c in frac[:left]:
        base[c] += 1
    return base


def _sort_key(value):
    return (value is not None, value)


def split_stratified(
    df: DataFrame,
    label: str,
    key: str,
    tie_breakers: Sequence[Column],
    seed: int = 42,
    test_fraction: float = 0.2,
) -> tuple[DataFrame, dict, dict]:
    """Per-class shuffled split keeping class shares.

    Rows are ranked once in (label, h, key, ties) order; a row's class rank is
    its global rank minus the class's start offset. Returns (frame with h,
    rank, class_rank and split, class counts, class quotas). Raises
    ``ValueError`` when a class has a single row.
    """
    hashed = with_hash(df, key, seed)
    order = [F.col(label).asc_nulls_first(), F.col("h"), F.col(key), *tie_breakers]
    ranked, n = with_global_rank(hashed, order)
    counts = {r[0]: int(r[1]) for r in ranked.groupBy(label).count().collect()}
    small = [c for c, cnt in counts.items() if cnt < 2]
    if small:
        raise ValueError(f"class {small[0]!r} of {label} has a single row")
    n_test = int(math.ceil(round(test_fraction * n, 9)))
    quotas = stratified_quotas(counts, n_test)
    classes = sorted(counts, key=_sort_key)
    starts = group_offsets(counts, classes)
    start_col = _lookup(F.col(label), starts)
    quota_col = _lookup(F.col(label), quotas)
    class_rank = F.col("rank") - start_col
    out = ranked.withColumn("class_rank", class_rank.cast("bigint")).withColumn(
        "split", F.when(F.col("class_rank") < quota_col, F.lit("test")).otherwise(F.lit("train"))
    )
    return out, counts, quotas


def _lookup(col: Column, mapping: dict) -> Column:
    """A literal CASE mapping of a (small, per-class) dict, null keys included."""
    expr = None
    for k, v in mapping.items():
        cond = col.isNull() if k is None else (col == F.lit(k))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr if expr is not None else F.lit(None)


def time_series_folds(train: DataFrame, m: int, n_folds: int = 5, rank: str = "rank") -> DataFrame:
    """Expanding-window folds over train rows ranked 0..m-1 in time order.

    t = m div (k + 1), b = m - k t; fold is -1 for rank < b, else
    (rank - b) div t. Fold i validates on fold = i and trains on fold < i.
    Needs m >= k + 1; returns no rows otherwise.
    """
    if m < n_folds + 1:
        return train.where(F.lit(False)).withColumn("fold", F.lit(-1))
    t = m // (n_folds + 1)
    b = m - n_folds * t
    fold = F.when(F.col(rank) < b, F.lit(-1)).otherwise(((F.col(rank) - b) / t).cast("int"))
    return train.withColumn("fold", fold.cast("int"))


def kfold_folds(train: DataFrame, n_folds: int = 5, train_rank: str = "train_rank") -> DataFrame:
    """Shuffled k-fold: fold = train_rank mod k over hash-ordered train rows."""
    return train.withColumn("fold", (F.col(train_rank) % n_folds).cast("int"))


def stratified_train_ranks(split: DataFrame, label: str, counts: dict, quotas: dict) -> DataFrame:
    """Train rows of a stratified split with ``train_rank``: their 0-based place
    in (label, h, key, ties) order among the train rows only."""
    classes = sorted(counts, key=_sort_key)
    train_counts = {c: counts[c] - quotas.get(c, 0) for c in classes}
    starts = group_offsets(train_counts, classes)
    train_rank = _lookup(F.col(label), starts) + F.col("class_rank") - _lookup(F.col(label), quotas)
    return split.where(F.col("split") == "train").withColumn("train_rank", train_rank.cast("bigint"))
