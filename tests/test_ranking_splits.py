"""Global ranks, splits and folds: exact sizes, independent of partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwise.operators import splits as S
from tabwise.operators.ranking import prefix_sums, with_global_rank


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1013).alias("k"), F.col("id"))
    for parts in (1, 3, 17):
        ranked, n = with_global_rank(df.repartition(parts), [F.col("k"), F.col("id")])
        assert n == 5000
        want = df.select("id", (F.row_number().over(Window.orderBy("k", "id")) - 1).alias("want"))
        bad = ranked.join(want, "id").where(F.col("rank") != F.col("want")).count()
        assert bad == 0


def test_prefix_sums_with_hot_group(spark):
    # One group holds most rows; running totals must still be exact.
    rows = [(0 if i % 10 else 1, i, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, o int, v int")
    out = prefix_sums(df, ["g"], [F.col("o")], ["v"], n_buckets=7)
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("g", "o", F.row_number().over(w).alias("want"))
    assert out.join(want, ["g", "o"]).where(F.col("cum_v") != F.col("want")).count() == 0


def test_ordered_split_sizes(spark):
    df = spark.range(11).select(F.col("id").alias("k"))
    split, n, n_train = S.split_ordered(df, [F.col("k")])
    assert (n, n_train) == (11, 8)
    assert split.where(F.col("split") == "test").count() == 3


def test_random_split_exact_test_count(spark):
    df = spark.range(11).select(F.col("id").alias("k"))
    split, n, n_test = S.split_random(df, "k", [], seed=42)
    assert n_test == 3
    assert split.where(F.col("split") == "test").count() == 3


def test_stratified_quotas_largest_remainder():
    assert S.stratified_quotas({False: 7, True: 3}, 2) == {False: 1, True: 1}
    assert S.stratified_quotas({"a": 5, "b": 5}, 3) == {"a": 2, "b": 1}


def test_stratified_split_single_row_class_fails(spark):
    df = spark.createDataFrame([(i, i == 0) for i in range(10)], "k int, y boolean")
    try:
        S.split_stratified(df, "y", "k", [])
    except ValueError:
        return
    raise AssertionError("a one-row class must fail")


def test_time_series_folds_blocks(spark):
    df = spark.range(20).select(F.col("id").alias("rank"))
    folds = S.time_series_folds(df, 20, 5).collect()
    starts = sorted({r.fold: r.rank for r in sorted(folds, key=lambda r: -r.rank)}.items())
    assert [s for f, s in starts if f >= 0] == [5, 8, 11, 14, 17]


def test_kfold_sizes(spark):
    df = spark.range(12).select(F.col("id").alias("train_rank"))
    sizes = sorted(r["count"] for r in S.kfold_folds(df, 5).groupBy("fold").count().collect())
    assert sizes == [2, 2, 2, 3, 3]
