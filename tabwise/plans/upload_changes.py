"""Values in uploaded files that no earlier file of the same layout had.

A model that learned from earlier files has never met such values: a number
beyond the range so far, a new category, or a known one spelt differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators.joins import join_lookup
from tabwise.operators.ranking import ordered_slices
from tabwise.plans.uploads import DECIMAL_PATTERN, accepted_cells, accepted_headers, column_types
from tabwise.session import read_table, reliable_checkpoint


def earlier_range(extents: DataFrame, keys: list[str], by: str) -> DataFrame:
    """``extents`` with the least ``low`` and greatest ``high`` of the group's earlier rows.

    They replace the row's own and are null where no earlier row has any. A group
    may be of any size: extremes run within its slices and start from those of
    the slices before.
    """
    cut = ordered_slices(extents, keys, [F.col(by)])
    part = ["slice", *keys]
    slices = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = cut.groupBy(*part).agg(F.min("low").alias("least"), F.max("high").alias("greatest"))
    before = whole.withColumns({"least": F.min("least").over(slices), "greatest": F.max("greatest").over(slices)})
    rows = Window.partitionBy(*part).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    ranges = {"low": F.least("least", F.min("low").over(rows)), "high": F.greatest("greatest", F.max("high").over(rows))}
    return join_lookup(cut, before, part, "inner").withColumns(ranges).select(*extents.columns)


def new_values(cells: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per file and column, how many values its layout's earlier files never had.

    ``cells`` has ``upload_id``, ``column_no``, ``column_name`` and ``value``;
    ``arrivals`` the ``layout`` of each ``upload_id`` and its place ``arrived``
    among the others, in any type that sorts. Numbers are compared as doubles and
    count when they lie outside the range of all earlier ones; with none earlier,
    each does. Other values count when their exact text is new. The first file of
    a layout gives no rows.
    """
    number = F.when(F.col("value").rlike(DECIMAL_PATTERN), F.col("value").cast("double"))
    column = ["layout", "column_no"]
    placed = cells.join(arrivals, "upload_id").withColumn("number", number)
    extents = placed.groupBy(*column, "upload_id", "arrived", "column_name").agg(
        F.count("value").alias("n_values"), F.min("number").alias("low"), F.max("number").alias("high")
    )
    past = earlier_range(extents, column, "arrived")

    numbers = placed.where("number IS NOT NULL").groupBy("upload_id", "column_no", "number").agg(F.count("*").alias("n"))
    beyond = F.col("low").isNull() | (F.col("number") < F.col("low")) | (F.col("number") > F.col("high"))
    outside = join_lookup(numbers, past.select("upload_id", "column_no", "low", "high"), ["upload_id", "column_no"], "inner")
    outside = outside.where(beyond).groupBy("upload_id", "column_no").agg(F.sum("n").alias("n_out_of_range"))

    # a text is new only in the first file that has it
    texts = placed.where("value IS NOT NULL AND number IS NULL").groupBy(*column, "value", "arrived", "upload_id").agg(F.count("*").alias("n"))
    first = texts.groupBy(*column, "value").agg(F.min_by(F.struct("upload_id", "n"), "arrived").alias("first"))
    unseen = first.groupBy("first.upload_id", "column_no").agg(F.sum("first.n").alias("n_unseen"))

    opening = arrivals.groupBy("layout").agg(F.min_by("upload_id", "arrived").alias("upload_id"))
    later = past.join(opening, "upload_id", "left_anti")
    counted = later.join(outside, ["upload_id", "column_no"], "left").join(unseen, ["upload_id", "column_no"], "left")
    return counted.select("upload_id", "column_no", "column_name", "n_values", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_out_of_range", "n_unseen")])


def check_new_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every accepted upload with the earlier ones that have the same header.

    Repeated records of a file count once. The column that holds a file's
    timestamps is left out, since newer ones are to be expected.
    """
    recs, checks, _, _, cells = accepted_cells(spark, folder)
    accepted = accepted_headers(recs, checks).select("upload_id", "header")
    layouts = accepted.groupBy("header").agg(F.min("upload_id").alias("layout"))
    members = join_lookup(accepted, layouts, ["header"], "inner").select("upload_id", "layout")
    arrived = F.struct("uploaded_at", "upload_id").alias("arrived")
    arrivals = reliable_checkpoint(members.join(read_table(spark, folder, "uploads").select("upload_id", arrived), "upload_id"))
    times = column_types(cells).where("inferred_type = 'timestamp'").select("upload_id", "column_no")
    return new_values(cells, arrivals).join(times, ["upload_id", "column_no"], "left_anti")
