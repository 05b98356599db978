"""Evaluation of logged model runs from their scored test rows.

``value_predictions`` holds the scored rows of numeric-target runs and
``class_predictions`` those of class-target runs. Exact repeated rows count
once. Every metric is an aggregation per run; runs may be very unequal in
size, which partial (map-side) aggregation absorbs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators import diagnostics as D
from tabwise.operators import metrics as M
from tabwise.operators.calibration import rising_fit
from tabwise.session import read_table, workspace
from tabwise.sources.csv_files import WRITE_OPTIONS

RUN = ["run_id"]


def value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scored rows of the numeric-target runs."""
    return read_table(spark, folder, "value_predictions").dropDuplicates()


def class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scored rows of the class-target runs."""
    return read_table(spark, folder, "class_predictions").dropDuplicates()


def residual_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "run_id", "row_key", "position", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual")
    )


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, prediction and residual (actual - predicted) per scored regression row."""
    return residual_rows(value_rows(spark, folder))


def regression_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return M.regression_metrics(value_rows(spark, folder), RUN, "actual", "predicted")


def mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error per regression run."""
    return regression_by_run(spark, folder).select("run_id", "n", "mae")


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error per regression run."""
    return regression_by_run(spark, folder).select("run_id", "rmse")


def r2(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination per regression run (1 - SSE/SST; 1 or 0 for a
    constant actual; null below two rows)."""
    return regression_by_run(spark, folder).select("run_id", "n", "r2")


def classification_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return M.classification_metrics(class_rows(spark, folder), RUN, "actual_class", "predicted_class")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of exact class matches per classification run."""
    return classification_by_run(spark, folder).select("run_id", "n", "accuracy")


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision per classification run."""
    return classification_by_run(spark, folder).select("run_id", "weighted_precision")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted recall per classification run (equal to accuracy)."""
    return classification_by_run(spark, folder).select("run_id", "weighted_recall")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 per classification run."""
    return classification_by_run(spark, folder).select("run_id", "weighted_f1")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of actual by predicted class per run over all label pairs, zeros included."""
    m = M.confusion_counts(class_rows(spark, folder), RUN, "actual_class", "predicted_class")
    return m.select(
        "run_id", F.col("actual").alias("actual_class"), F.col("predicted").alias("predicted_class"), "n"
    )


def fit_trendline(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of predicted on actual per regression run."""
    return D.trendline(value_rows(spark, folder), RUN, "actual", "predicted")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Residuals of each regression run in 30 equal-width bins."""
    return D.equal_width_histogram(residual_rows(value_rows(spark, folder)), RUN, "residual")


def prediction_series(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted values of each run against test-set position."""
    return value_rows(spark, folder).select("run_id", "row_key", "position", "actual", "predicted")


def first_rows(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each run with the smallest position (ties by row key).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a large run sends at most ``k`` rows per partition onward.
    """
    w = Window.partitionBy("run_id").orderBy("position", "row_key")
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def prediction_sample(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """First 25 actual and predicted pairs of each regression run in test-set order."""
    return first_rows(prediction_series(spark, folder), k)


def class_prediction_sample(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """First 50 actual and predicted class pairs of each classification run."""
    rows = class_rows(spark, folder).select("run_id", "row_key", "position", "actual_class", "predicted_class")
    return first_rows(rows, k)


def roc_rows(spark: SparkSession, folder: str) -> DataFrame:
    return class_rows(spark, folder).where(F.col("actual_class").isNotNull())


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of prob_positive per two-class run."""
    return D.roc_curve(roc_rows(spark, folder), RUN, "actual_class", "prob_positive")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Trapezoid ROC AUC of prob_positive per run (null unless two classes)."""
    return D.roc_auc(roc_rows(spark, folder), RUN, "actual_class", "prob_positive")


def calibrate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of each two-class run, corrected by how often they came true.

    One row per run and distinct ``prob_positive``. ``calibrated`` is the rising
    least-squares fit of the outcomes, so it keeps the order of the scores.
    """
    scored = roc_rows(spark, folder).withColumn("prob_positive", F.nanvl("prob_positive", F.lit(None).cast("double")))
    steps, _ = D.score_steps(scored, RUN, "actual_class", "prob_positive")
    counted = steps.select(*RUN, F.col("score").alias("prob_positive"), (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("n_positive"))
    return rising_fit(counted, RUN, "prob_positive", "n_positive", "n", "calibrated")


EVALUATION_COLUMNS = (
    "run_id", "problem_type", "n_scored", "mae", "rmse", "r2",
    "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
)


def evaluation_table(spark: SparkSession, folder: str) -> DataFrame:
    reg = regression_by_run(spark, folder).select(
        "run_id",
        F.lit("regression").alias("problem_type"),
        F.col("n").alias("n_scored"),
        "mae",
        "rmse",
        "r2",
        *[F.lit(None).cast("double").alias(c) for c in EVALUATION_COLUMNS[6:]],
    )
    cls = classification_by_run(spark, folder).select(
        "run_id",
        F.lit("classification").alias("problem_type"),
        F.col("n").alias("n_scored"),
        *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "r2")],
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )
    return reg.unionByName(cls)


def evaluate_runs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Metrics of every run with logged predictions.

    Also writes, under the job workspace (or ``output``), the confusion counts
    per classification run, ROC points and AUC per two-class run and the
    residual histograms per regression run, as Parquet tables.
    """
    out = workspace(spark, folder, output)
    confusion_matrix(spark, folder).write.mode("overwrite").parquet(os.path.join(out, "evaluation", "confusion"))
    roc_curve(spark, folder).write.mode("overwrite").parquet(os.path.join(out, "evaluation", "roc_points"))
    roc_auc(spark, folder).write.mode("overwrite").parquet(os.path.join(out, "evaluation", "roc_auc"))
    residual_histogram(spark, folder).write.mode("overwrite").parquet(
        os.path.join(out, "evaluation", "residual_histogram")
    )
    table = evaluation_table(spark, folder)
    path = os.path.join(out, "evaluation", "metrics")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rank_dataset_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the scored runs on the same dataset, target and problem type, best first.

    Regression runs compete by RMSE, classification runs by accuracy; equal scores
    rank by run id. Runs without a dataset or target of their own (null) used the
    readings or the detected target, and compete with each other.
    """
    score = F.when(F.col("problem_type") == "regression", F.col("rmse")).otherwise(F.col("accuracy"))
    scored = evaluation_table(spark, folder).select("run_id", "problem_type", score.alias("score")).where("score IS NOT NULL")
    rivals = Window.partitionBy("upload_id", "target_column", "problem_type")
    worse = F.when(F.col("problem_type") == "regression", F.col("score")).otherwise(-F.col("score"))
    return read_table(spark, folder, "model_runs").select("run_id", "upload_id", "target_column").join(scored, "run_id").select(
        "run_id",
        "upload_id",
        "target_column",
        "problem_type",
        "score",
        F.row_number().over(rivals.orderBy(worse, "run_id")).alias("rank"),
        F.count("*").over(rivals).alias("n_runs"),
    )


def metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    table = evaluation_table(spark, folder)
    reg = M.metrics_long(
        table.where(F.col("problem_type") == "regression"),
        ["run_id", "problem_type"],
        {"mae": "MAE", "rmse": "RMSE", "r2": "R²"},
    )
    cls = M.metrics_long(
        table.where(F.col("problem_type") == "classification"),
        ["run_id", "problem_type"],
        {"accuracy": "Accuracy", "weighted_precision": "Precision", "weighted_recall": "Recall", "weighted_f1": "F1"},
    )
    return reg.unionByName(cls)


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report's metric rows per run, with four-decimal display text."""
    rows = metric_rows(spark, folder)
    return rows.select(
        "run_id", "problem_type", F.col("ordinal").cast("int"), "metric", "value", M.display_4dp(F.col("value")).alias("display")
    )


def predictions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted value of every distinct scored row of either table."""
    vals = value_rows(spark, folder).select(
        "run_id",
        "row_key",
        "position",
        F.col("actual").alias("actual_value"),
        F.col("predicted").alias("predicted_value"),
        F.lit(None).cast("string").alias("actual_class"),
        F.lit(None).cast("string").alias("predicted_class"),
    )
    classes = class_rows(spark, folder).select(
        "run_id",
        "row_key",
        "position",
        F.lit(None).cast("double").alias("actual_value"),
        F.lit(None).cast("double").alias("predicted_value"),
        "actual_class",
        "predicted_class",
    )
    return vals.unionByName(classes)


def export_run_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write each run's predictions and metrics as CSV with a header; return the metric rows.

    Files go to ``<output>/reports/{predictions,metrics}/run_id=<id>/``, one
    folder per run, range-partitioned by position so the part files of a
    run read back in position order. Partition overwrite is dynamic, so a
    rerun replaces the runs it writes and never appends.
    """
    out = workspace(spark, folder, output)
    report = predictions_report(spark, folder)
    preds = report.select(
        "run_id",
        "position",
        F.coalesce(F.col("actual_value").cast("string"), F.col("actual_class")).alias("Actual"),
        F.coalesce(F.col("predicted_value").cast("string"), F.col("predicted_class")).alias("Prediction"),
    )
    (
        preds.repartitionByRange("run_id", "position")
        .sortWithinPartitions("run_id", "position")
        .drop("position")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .options(**WRITE_OPTIONS)
        .csv(os.path.join(out, "reports", "predictions"))
    )
    rows = metric_rows(spark, folder)
    (
        rows.select("run_id", "ordinal", F.col("metric").alias("Metric"), F.col("value").cast("string").alias("Value"))
        .repartition("run_id")
        .sortWithinPartitions("run_id", "ordinal")
        .drop("ordinal")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .options(**WRITE_OPTIONS)
        .csv(os.path.join(out, "reports", "metrics"))
    )
    return rows.select("run_id", "problem_type", "metric", "value")


# SQL restatements of the run evaluations (DuckDB, over views named after the
# tables), used to test the Spark jobs.
_V = "(SELECT DISTINCT * FROM value_predictions)"
_C = "(SELECT DISTINCT * FROM class_predictions)"

RESIDUALS_SQL = f"""SELECT run_id, row_key, position, actual, predicted, actual - predicted AS residual FROM {_V}"""

REGRESSION_BY_RUN_SQL = f"""SELECT run_id, count(actual)::BIGINT AS n, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
  CASE WHEN count(actual) < 2 THEN NULL
       WHEN var_pop(actual) * count(actual) = 0 THEN
         CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(actual)) END AS r2
FROM {_V} GROUP BY run_id"""

MAE_SQL = f"SELECT run_id, n, mae FROM ({REGRESSION_BY_RUN_SQL})"
RMSE_SQL = f"SELECT run_id, rmse FROM ({REGRESSION_BY_RUN_SQL})"
R2_SQL = f"SELECT run_id, n, r2 FROM ({REGRESSION_BY_RUN_SQL})"

_CLASS_LABELS = f"""c AS (SELECT * FROM {_C} WHERE actual_class IS NOT NULL),
runs AS (SELECT DISTINCT run_id FROM class_predictions),
labels AS (SELECT run_id, actual_class AS label FROM c UNION SELECT run_id, predicted_class FROM c)"""

CLASSIFICATION_BY_RUN_SQL = f"""WITH {_CLASS_LABELS},
sup AS (SELECT run_id, actual_class AS label, count(*) AS s FROM c GROUP BY ALL),
prd AS (SELECT run_id, predicted_class AS label, count(*) AS p FROM c GROUP BY ALL),
tp AS (SELECT run_id, actual_class AS label, count(*) AS t FROM c WHERE actual_class = predicted_class GROUP BY ALL),
per AS (SELECT l.run_id, l.label, coalesce(s, 0) AS s, coalesce(p, 0) AS p, coalesce(t, 0) AS t
        FROM labels l LEFT JOIN sup USING (run_id, label) LEFT JOIN prd USING (run_id, label)
        LEFT JOIN tp USING (run_id, label)),
agg AS (SELECT run_id, sum(s) AS n, sum(t) AS tp,
        sum(CASE WHEN p > 0 THEN t / p ELSE 0 END * s) AS wp,
        sum(CASE WHEN s > 0 THEN t / s ELSE 0 END * s) AS wr,
        sum(CASE WHEN s + p > 0 THEN 2.0 * t / (s + p) ELSE 0 END * s) AS wf
        FROM per GROUP BY run_id)
SELECT runs.run_id, coalesce(n, 0)::BIGINT AS n,
  CASE WHEN n > 0 THEN tp / n END AS accuracy, CASE WHEN n > 0 THEN wp / n END AS weighted_precision,
  CASE WHEN n > 0 THEN wr / n END AS weighted_recall, CASE WHEN n > 0 THEN wf / n END AS weighted_f1
FROM runs LEFT JOIN agg USING (run_id)"""

ACCURACY_SQL = f"SELECT run_id, n, accuracy FROM ({CLASSIFICATION_BY_RUN_SQL})"
WEIGHTED_PRECISION_SQL = f"SELECT run_id, weighted_precision FROM ({CLASSIFICATION_BY_RUN_SQL})"
WEIGHTED_RECALL_SQL = f"SELECT run_id, weighted_recall FROM ({CLASSIFICATION_BY_RUN_SQL})"
WEIGHTED_F1_SQL = f"SELECT run_id, weighted_f1 FROM ({CLASSIFICATION_BY_RUN_SQL})"

CONFUSION_MATRIX_SQL = f"""WITH {_CLASS_LABELS},
cnt AS (SELECT run_id, actual_class, predicted_class, count(*) AS n FROM c GROUP BY ALL)
SELECT a.run_id, a.label AS actual_class, p.label AS predicted_class, coalesce(cnt.n, 0)::BIGINT AS n
FROM labels a JOIN labels p ON a.run_id = p.run_id
LEFT JOIN cnt ON cnt.run_id = a.run_id AND cnt.actual_class = a.label AND cnt.predicted_class = p.label"""

FIT_TRENDLINE_SQL = f"""WITH a AS (
  SELECT run_id, count(actual) AS n, covar_pop(actual, predicted) AS cov, var_pop(actual) AS vx,
         var_pop(predicted) FILTER (WHERE actual IS NOT NULL) AS vy, avg(actual) AS mx,
         avg(predicted) FILTER (WHERE actual IS NOT NULL) AS my
  FROM {_V} GROUP BY run_id)
SELECT run_id, n::BIGINT AS n, CASE WHEN n >= 2 AND vx > 0 THEN cov / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - cov / vx * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov * cov / (vx * vy) END AS r_squared FROM a"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH r AS (SELECT run_id, actual - predicted AS res FROM {_V} WHERE actual IS NOT NULL),
s AS (SELECT run_id, min(res) AS lo, max(res) AS hi FROM r GROUP BY run_id),
bins AS (SELECT run_id, lo, hi, b.range AS bin FROM s, range(30) b WHERE hi > lo OR b.range = 0),
e AS (SELECT *, lo + bin * ((hi - lo) / 30) AS lower, lo + (bin + 1) * ((hi - lo) / 30) AS upper FROM bins)
SELECT run_id, bin::INT AS bin, CASE WHEN hi = lo THEN lo ELSE lower END AS lower,
  CASE WHEN hi = lo THEN lo ELSE upper END AS upper,
  (SELECT count(*) FROM r WHERE r.run_id = e.run_id AND (e.hi = e.lo OR (r.res >= e.lower AND
    (r.res < e.upper OR (e.bin = 29 AND r.res = e.hi)))))::BIGINT AS n
FROM e"""

PREDICTION_SERIES_SQL = f"SELECT run_id, row_key, position, actual, predicted FROM {_V}"

PREDICTION_SAMPLE_SQL = f"""SELECT run_id, row_key, position, actual, predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY position, row_key) AS r FROM {_V}) WHERE r <= 25"""

CLASS_PREDICTION_SAMPLE_SQL = f"""SELECT run_id, row_key, position, actual_class, predicted_class FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY position, row_key) AS r FROM {_C}) WHERE r <= 50"""

_ROC_STEPS = f"""r AS (SELECT * FROM {_C} WHERE actual_class IS NOT NULL AND prob_positive IS NOT NULL),
lab AS (SELECT run_id, count(DISTINCT actual_class) AS k, max(actual_class) AS pos_label FROM r GROUP BY run_id),
t AS (SELECT r.run_id, prob_positive AS s, CASE WHEN actual_class = pos_label THEN 1 ELSE 0 END AS y
      FROM r JOIN lab USING (run_id) WHERE k = 2),
steps AS (SELECT run_id, s, sum(y) AS pos, sum(1 - y) AS neg FROM t GROUP BY ALL),
tot AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N FROM steps GROUP BY run_id)"""

ROC_AUC_SQL = f"""WITH {_ROC_STEPS},
cum AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cpos FROM steps),
area AS (SELECT run_id, sum(neg * (cpos - pos / 2.0)) AS a FROM cum GROUP BY run_id)
SELECT lab.run_id, CASE WHEN k = 2 THEN a / (P * N) END AS auc
FROM lab LEFT JOIN area USING (run_id) LEFT JOIN tot USING (run_id)"""

ROC_CURVE_SQL = f"""WITH {_ROC_STEPS},
cum AS (SELECT *, sum(pos) OVER w AS cpos, sum(neg) OVER w AS cneg, row_number() OVER w AS idx,
        count(*) OVER (PARTITION BY run_id) AS m, lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg
        FROM steps WINDOW w AS (PARTITION BY run_id ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
kept AS (SELECT * FROM cum WHERE NOT (idx > 1 AND idx < m AND pos = npos AND neg = nneg))
SELECT run_id, 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM tot
UNION ALL
SELECT kept.run_id, (row_number() OVER (PARTITION BY kept.run_id ORDER BY s DESC))::INT AS point, s AS threshold,
  cneg / N AS fpr, cpos / P AS tpr FROM kept JOIN tot USING (run_id)"""

EVALUATE_RUNS_SQL = f"""SELECT run_id, 'regression' AS problem_type, n AS n_scored, mae, rmse, r2,
  NULL::DOUBLE AS accuracy, NULL::DOUBLE AS weighted_precision, NULL::DOUBLE AS weighted_recall,
  NULL::DOUBLE AS weighted_f1 FROM ({REGRESSION_BY_RUN_SQL})
UNION ALL
SELECT run_id, 'classification', n, NULL, NULL, NULL, accuracy, weighted_precision, weighted_recall,
  weighted_f1 FROM ({CLASSIFICATION_BY_RUN_SQL})"""

RANK_DATASET_RUNS_SQL = f"""WITH e AS (SELECT run_id, problem_type, coalesce(rmse, accuracy) AS score FROM ({EVALUATE_RUNS_SQL}))
SELECT run_id, upload_id, target_column, e.problem_type, score,
  row_number() OVER (PARTITION BY upload_id, target_column, e.problem_type
    ORDER BY CASE e.problem_type WHEN 'regression' THEN score ELSE -score END, run_id)::INT AS rank,
  count(*) OVER (PARTITION BY upload_id, target_column, e.problem_type) AS n_runs
FROM e JOIN model_runs USING (run_id) WHERE score IS NOT NULL"""

_METRIC_ROWS = f"""e AS ({EVALUATE_RUNS_SQL}),
m AS (
  SELECT run_id, problem_type, 1 AS ordinal, 'MAE' AS metric, mae AS value FROM e WHERE problem_type = 'regression'
  UNION ALL SELECT run_id, problem_type, 2, 'RMSE', rmse FROM e WHERE problem_type = 'regression'
  UNION ALL SELECT run_id, problem_type, 3, 'R²', r2 FROM e WHERE problem_type = 'regression'
  UNION ALL SELECT run_id, problem_type, 1, 'Accuracy', accuracy FROM e WHERE problem_type = 'classification'
  UNION ALL SELECT run_id, problem_type, 2, 'Precision', weighted_precision FROM e
            WHERE problem_type = 'classification'
  UNION ALL SELECT run_id, problem_type, 3, 'Recall', weighted_recall FROM e WHERE problem_type = 'classification'
  UNION ALL SELECT run_id, problem_type, 4, 'F1', weighted_f1 FROM e WHERE problem_type = 'classification')"""

METRICS_REPORT_SQL = f"""WITH {_METRIC_ROWS}
SELECT run_id, problem_type, ordinal::INT AS ordinal, metric, value,
  CASE WHEN value IS NOT NULL THEN printf('%.4f', round(value, 4)) END AS display FROM m"""

EXPORT_RUN_REPORTS_SQL = f"""WITH {_METRIC_ROWS} SELECT run_id, problem_type, metric, value FROM m"""

PREDICTIONS_REPORT_SQL = f"""SELECT run_id, row_key, position, actual AS actual_value, predicted AS predicted_value,
  NULL::VARCHAR AS actual_class, NULL::VARCHAR AS predicted_class FROM {_V}
UNION ALL
SELECT run_id, row_key, position, NULL::DOUBLE, NULL::DOUBLE, actual_class, predicted_class FROM {_C}"""

# The fit at a score is the greatest, over all starts up to it, of the least mean
# from that start to any end from the score on.
CALIBRATE_RUNS_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM class_predictions
  WHERE actual_class IS NOT NULL AND prob_positive IS NOT NULL AND NOT isnan(prob_positive)
), two AS (
  SELECT run_id, max(actual_class) AS positive FROM rows GROUP BY run_id HAVING count(DISTINCT actual_class) = 2
), steps AS (
  SELECT run_id, prob_positive, count(*) AS n, count(*) FILTER (actual_class = positive) AS n_positive
  FROM rows JOIN two USING (run_id) GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER w AS i, sum(n) OVER w AS n_to, sum(n_positive) OVER w AS positive_to
  FROM steps WINDOW w AS (PARTITION BY run_id ORDER BY prob_positive)
), least AS (
  SELECT a.run_id, a.i AS first, b.i,
    min((b.positive_to - a.positive_to + a.n_positive) / (b.n_to - a.n_to + a.n)::DOUBLE)
      OVER (PARTITION BY a.run_id, a.i ORDER BY b.i DESC) AS value
  FROM placed a JOIN placed b ON a.run_id = b.run_id AND a.i <= b.i
), fitted AS (
  SELECT run_id, i, max(value) AS calibrated FROM least GROUP BY ALL
)
SELECT run_id, prob_positive, n, n_positive, calibrated FROM placed JOIN fitted USING (run_id, i)
"""
