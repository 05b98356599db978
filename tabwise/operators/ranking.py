"""Global row ranks without funnelling every row through one task.

``Window.orderBy`` with no partition clause moves all rows into a single
task. Instead rows are range-partitioned on the sort key, sorted within each
partition and materialised once to the shared checkpoint folder, so that the
partition a row sits in and its place inside that partition are fixed. Each
partition's row count (one number per partition) gives its running offset, and
a row's rank is its partition's offset plus its place in the partition. This
is one range shuffle plus one write, whatever the data size, and survives lost
executors because later steps read the checkpoint, not a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.operators.joins import join_lookup
from tabwise.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in its low 33 bits


def _buckets(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def with_global_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str = "rank",
    n_buckets: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a 0-based ``rank_col`` following ``order_by`` (a total order).

    Returns the ranked frame and the row count. The frame reads a checkpoint,
    so its ranks are stable across actions.
    """
    parts = _buckets(df, n_buckets)
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    fixed = reliable_checkpoint(ranged)
    position = F.monotonically_increasing_id()
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias("_rank_part"),
        position.bitwiseAND((1 << _ROW_BITS) - 1).alias("_rank_row"),
    )
    counts = dict(tagged.groupBy("_rank_part").count().collect())
    n_parts = fixed.rdd.getNumPartitions()
    offsets: list[int] = []
    running = 0
    for part in range(n_parts):
        offsets.append(running)
        running += int(counts.get(part, 0))
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), F.col("_rank_part") + 1)
    ranked = tagged.withColumn(rank_col, (offset + F.col("_rank_row")).cast("bigint")).drop(
        "_rank_part", "_rank_row"
    )
    return ranked, running


def group_offsets(counts: dict, order: Sequence) -> dict:
    """Running start offset of each group when groups are laid out in ``order``."""
    out = {}
    running = 0
    for key in order:
        out[key] = running
        running += int(counts.get(key, 0))
    return out


def ordered_slices(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n_buckets: int | None = None) -> DataFrame:
    """``df`` dealt by range of (``keys``, ``order_by``) and written once, with each row's ``slice``.

    A slice is what one range partition holds of a group, so a group of any size
    is spread over many tasks. Slices of a group ascend in ``order_by`` order and
    rows that are equal in it share one.
    """
    ranged = df.repartitionByRange(_buckets(df, n_buckets), *[F.col(k) for k in keys], *order_by)
    return reliable_checkpoint(ranged.withColumn("slice", F.spark_partition_id()))


def slice_offsets(totals: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each (``slice``, ``keys``) row of ``totals``, what the group's earlier slices add up to.

    The sums replace ``values``; other columns stay. There is one row for each
    slice, so a group has at most as many as there are range partitions.
    """
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumns({v: F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values})


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    values: Sequence[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """Running totals of ``values`` within each ``keys`` group in ``order_by``
    order (inclusive of the current row), as ``cum_<value>`` columns.

    Totals run within each slice of a group and start from the sum of its
    earlier slices, so no task holds more than one range partition.
    """
    cut = ordered_slices(df, keys, order_by, n_buckets)
    part = ["slice", *keys]
    totals = cut.groupBy(*part).agg(*[F.sum(v).alias(f"before_{v}") for v in values])
    offsets = slice_offsets(totals, keys, [f"before_{v}" for v in values])
    running = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = join_lookup(cut, offsets, part, "left")
    return summed.select(*df.columns, *[(F.col(f"before_{v}") + F.sum(v).over(running)).alias(f"cum_{v}") for v in values])
