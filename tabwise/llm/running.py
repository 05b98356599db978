"""Running totals and positions inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.llm.storage import stored


def totals_before(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Add ``before_<value>``: the total of ``value`` over the rows that precede
    a row in its ``keys`` group, in ``order_by`` order.

    Rows are dealt by ranges of (keys, order), so a group with a third of all
    rows spreads over many tasks, and equal rows may be split as well. Only a
    group that began in an earlier range needs an amount carried over, which is
    at most one group for each range; those amounts are what is broadcast.
    Null keys form a group of their own. Values must not be null.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.withColumn("_tie", F.monotonically_increasing_id())
    ranges = numbered.repartitionByRange(parts, *keys, *order_by, "_tie").withColumn("_range", F.spark_partition_id())
    fixed = stored(ranges)

    earlier = Window.partitionBy("_range", *keys).orderBy(*order_by, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = fixed.groupBy("_range", *keys).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    carried = sums.select(
        F.col("_range").alias("_carry_range"),
        *[F.col(k).alias(f"_carry_{k}") for k in keys],
        *[F.sum(f"_sum_{v}").over(earlier_ranges).alias(f"_carry_sum_{v}") for v in values],
    ).where(F.col(f"_carry_sum_{values[0]}").isNotNull())
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_carry_{k}")) for k in keys], F.col("_range") == F.col("_carry_range"))
    local = fixed.select("*", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_local_{v}") for v in values])
    return local.join(F.broadcast(carried), same, "left").select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.coalesce(f"_carry_sum_{v}", F.lit(0))).alias(f"before_{v}") for v in values],
    )
