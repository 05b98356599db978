"""Evaluation aggregates over any DataFrame of actual and predicted values.

All metrics are computed per group (for example per run) in one or two
aggregations. Rows are combined map-side before any shuffle, so a group that
holds a large share of the rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGRESSION_METRICS = ("MAE", "RMSE", "R²")
CLASSIFICATION_METRICS = ("Accuracy", "Precision", "Recall", "F1")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def r2_expr(n: Column, sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; 1 or 0 for a constant actual (perfect or not); null below 2 rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def regression_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Per group: n, mae, rmse, r2 over rows with a non-null actual.

    Groups whose rows all have a null actual keep a row with n = 0 and null
    metrics.
    """
    y = F.col(actual)
    err = y - F.col(predicted)
    valid = y.isNotNull()
    agg = df.groupBy(*_cols(group_by)).agg(
        F.count(F.when(valid, 1)).alias("n"),
        F.avg(F.when(valid, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(valid, err * err))).alias("rmse"),
        F.sum(F.when(valid, err * err)).alias("_sse"),
        (F.var_pop(F.when(valid, y)) * F.count(F.when(valid, 1))).alias("_sst"),
    )
    return agg.select(
        *_cols(group_by),
        "n",
        "mae",
        "rmse",
        r2_expr(F.col("n"), F.col("_sse"), F.col("_sst")).alias("r2"),
    )


def class_pair_counts(
    df: DataFrame, group_by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Counts of (actual, predicted) pairs per group, rows with null actual left out."""
    return (
        df.where(F.col(actual).isNotNull())
        .groupBy(*_cols(group_by), F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .agg(F.count("*").alias("n"))
    )


def per_class_counts(pairs: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Per group and label in the union of actual and predicted labels:
    support, predicted count and true positives."""
    keys = list(group_by)
    support = pairs.groupBy(*keys, F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    pred = pairs.groupBy(*keys, F.col("predicted").alias("label")).agg(
        F.sum("n").alias("n_predicted")
    )
    tp = (
        pairs.where(F.col("actual") == F.col("predicted"))
        .groupBy(*keys, F.col("actual").alias("label"))
        .agg(F.sum("n").alias("tp"))
    )
    joined = support.join(pred, keys + ["label"], "full").join(tp, keys + ["label"], "left")
    return joined.select(
        *keys,
        "label",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )


def classification_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Per group: n, accuracy and support-weighted precision, recall and f1.

    Labels compare exactly. Per label: precision = tp / predicted (0 when never
    predicted), recall = tp / support, f1 = 2 tp / (support + predicted).
    Groups with no row left have n = 0 and null metrics.
    """
    keys = list(group_by)
    pairs = class_pair_counts(df, keys, actual, predicted)
    per_class = per_class_counts(pairs, keys)
    support = F.col("support").cast("double")
    prec = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    denom = F.col("support") + F.col("n_predicted")
    f1 = F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(0.0)
    scored = per_class.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("_tp"),
        F.sum(prec * support).alias("_wp"),
        F.sum(rec * support).alias("_wr"),
        F.sum(f1 * support).alias("_wf"),
    )
    groups = df.select(*keys).distinct()
    out = groups.join(scored, keys, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    safe = F.when(n > 0, n.cast("double"))
    return out.select(
        *keys,
        n.alias("n"),
        (F.col("_tp") / safe).alias("accuracy"),
        (F.col("_wp") / safe).alias("weighted_precision"),
        (F.col("_wr") / safe).alias("weighted_recall"),
        (F.col("_wf") / safe).alias("weighted_f1"),
    )


def confusion_counts(
    df: DataFrame, group_by: Sequence[str], actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Long-form confusion matrix per group over all ordered pairs of its labels,
    zero counts included."""
    keys = list(group_by)
    pairs = class_pair_counts(df, keys, actual, predicted)
    labels = (
        pairs.select(*keys, F.col("actual").alias("label"))
        .union(pairs.select(*keys, F.col("predicted").alias("label")))
        .distinct()
    )
    grid = labels.alias("a").join(labels.alias("p"), keys).select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        F.col("a.label").alias("actual"),
        F.col("p.label").alias("predicted"),
    )
    return grid.join(pairs, keys + ["actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def metrics_long(wide: DataFrame, group_by: Sequence[str], names: dict[str, str]) -> DataFrame:
    """Unpivot metric columns into (metric, value) rows, ``names`` mapping
    column to metric name in report order; adds the 1-based ordinal."""
    keys = list(group_by)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(label).alias("metric"),
                    F.col(col).cast("double").alias("value"),
                )
                for i, (col, label) in enumerate(names.items())
            ]
        )
    )
    return wide.select(*keys, stack.alias("m")).select(*keys, "m.ordinal", "m.metric", "m.value")


def display_4dp(value: Column) -> Column:
    """Value written with exactly four decimals, rounded half up; null stays null."""
    return F.when(value.isNotNull(), F.format_string("%.4f", F.round(value, 4)))
