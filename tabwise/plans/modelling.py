"""Boosted-tree models of the readings, and jobs that reuse the saved ones.

Three models are trained, each on the earliest 80% of the readings: one of the
temperature, whose parameters a search over time-series folds picks, one that
tells whether it rains, and one of the weather condition. Each is saved under
the workspace with its fitted features, the scored test rows and, for the
temperature, the search and the test metrics. Other jobs load a saved model and
never fit it again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators import diagnostics as D
from tabwise.operators import features as FE
from tabwise.operators import splits as S
from tabwise.operators.boosting import BoostParams, Ensemble, Fit, grow
from tabwise.operators.metrics import regression_metrics
from tabwise.operators.search import SEED, draw_candidates, search
from tabwise.plans.baseline import time_order
from tabwise.session import data_key, reliable_checkpoint, workspace
from tabwise.sources.readings import TARGET_COLUMN, TIMESTAMP_COLUMN, load_readings

KEYS = ["reading_id", "received_at"]
FIXED = BoostParams(n_estimators=100, max_depth=5, learning_rate=0.1)


def _model_dir(spark: SparkSession, folder: str, output: str | None, name: str) -> str:
    return os.path.join(workspace(spark, folder, output), "models", data_key(spark, folder), name)


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class SavedModel:
    """A model with its fitted features, as kept in a folder."""

    def __init__(self, preparation: FE.Preparation, ensemble: Ensemble, classes: list[str] | None = None):
        self.preparation, self.ensemble, self.classes = preparation, ensemble, classes

    def save(self, spark: SparkSession, path: str) -> None:
        self.preparation.save(spark, f"{path}/preparation")
        self.ensemble.save(spark, f"{path}/ensemble")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SavedModel":
        return SavedModel(FE.Preparation.load(spark, f"{path}/preparation"), Ensemble.load(spark, f"{path}/ensemble"))

    def score(self, rows: DataFrame, carry: Sequence[str], name: str = "prediction") -> DataFrame:
        """``carry`` and the model's score of each row."""
        frame = self.preparation.tree_frame(rows, list(carry))
        return frame.select(*carry, self.ensemble.score(F.col("features")).alias(name))

    def importances(self, spark: SparkSession, k: int) -> DataFrame:
        """The ``k`` features whose splits gain most; ties go to the smaller name."""
        ranked = sorted(self.ensemble.importances(), key=lambda p: (-p[1], p[0]))[:k]
        rows = [(i + 1, name, value) for i, (name, value) in enumerate(ranked)]
        return spark.createDataFrame(rows, "rank int, feature string, importance double")


def time_split(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, DataFrame, int]:
    """Training and test rows of the loaded readings with a ``target``, ranked
    in time, and the number of training rows."""
    rows = load_readings(spark, folder).where(F.col(target).isNotNull())
    split, _, n_train = S.split_ordered(rows, time_order())
    parts = [split.where(F.col("split") == name).drop("split") for name in ("train", "test")]
    return parts[0], parts[1], n_train


def _prepare(train: DataFrame, target: str) -> FE.Preparation:
    # trees split the same way with and without scaling
    return FE.fit_preparation(train.drop("rank"), target, TIMESTAMP_COLUMN, keys=KEYS, scale=False, count_all=False)


def _training_rows(prep: FE.Preparation, train: DataFrame, label) -> DataFrame:
    """Rows as tree training takes them, in one fold."""
    carried = prep.tree_frame(train.withColumn("_label", label), ["_label", "rank"])
    return carried.select("features", F.col("_label").cast("double").alias("label"), F.lit(0).alias("fold"), F.col("rank").alias("row"))


# ---------------------------------------------------------------- the searched temperature model
SEARCH_SCHEMA = (
    "candidate int, n_estimators int, max_depth int, learning_rate double, subsample double, "
    "colsample_bytree double, mean_score double, is_best boolean"
)


def train_readings_model(
    spark: SparkSession, folder: str, output: str | None = None, n_candidates: int = 10, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Train the temperature model and return its test metrics (MAE, RMSE, R², N_TEST).

    Writes ``preparation``, ``ensemble``, ``search`` (every candidate's mean
    fold score), ``best_params``, ``predictions`` (scored test rows) and
    ``metrics``. A finished run over the same data and code is reused; one that
    was stopped goes on from the last trees it stored.
    """
    out = _temperature_dir(spark, folder, output, n_candidates, n_folds, seed)
    done = _saved(spark, os.path.join(out, "metrics"))
    if done is not None:
        return done
    train, test, n_train = time_split(spark, folder, TARGET_COLUMN)
    prep = _prepare(train, TARGET_COLUMN)
    rows = _training_rows(prep, train, F.col(TARGET_COLUMN)).drop("fold").withColumnRenamed("row", "rank")
    rows = reliable_checkpoint(S.time_series_folds(rows, n_train, n_folds).withColumnRenamed("rank", "row"))
    table, ensemble = search(rows, *prep.tree_names(), draw_candidates(n_candidates, seed), n_folds, seed, progress=os.path.join(out, "progress"))

    model = SavedModel(prep, ensemble)
    model.save(spark, out)
    found = [(r["candidate"], *_values(r["params"]), r["mean_score"], r["is_best"]) for r in table]
    spark.createDataFrame(found, SEARCH_SCHEMA).write.mode("overwrite").parquet(os.path.join(out, "search"))
    best = json.dumps(next(r["params"] for r in table if r["is_best"]).__dict__)
    spark.createDataFrame([(best,)], "value string").write.mode("overwrite").text(os.path.join(out, "best_params"))
    scored = model.score(test, [*KEYS, TARGET_COLUMN]).withColumnRenamed(TARGET_COLUMN, "actual")
    scored.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    _metric_rows(spark.read.parquet(os.path.join(out, "predictions"))).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return spark.read.parquet(os.path.join(out, "metrics"))


def _values(params: BoostParams) -> tuple:
    return (params.n_estimators, params.max_depth, params.learning_rate, params.subsample, params.colsample_bytree)


def _metric_rows(scored: DataFrame) -> DataFrame:
    m = regression_metrics(scored.withColumn("_all", F.lit(1)), ["_all"], "actual", "prediction")
    named = (("MAE", "mae"), ("RMSE", "rmse"), ("R²", "r2"), ("N_TEST", "n"))
    pairs = [F.struct(F.lit(n).alias("metric"), F.col(c).cast("double").alias("value")) for n, c in named]
    return m.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")


def _temperature_dir(spark, folder: str, output: str | None, n_candidates: int = 10, n_folds: int = 5, seed: int = SEED) -> str:
    return _model_dir(spark, folder, output, f"temperature-c{n_candidates}-f{n_folds}-s{seed}")


def ensure_trained(spark: SparkSession, folder: str, output: str | None = None) -> str:
    """Folder of the saved temperature model, which is trained first if absent."""
    train_readings_model(spark, folder, output)
    return _temperature_dir(spark, folder, output)


def random_search(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The search table of the temperature model: ten grid sets and their mean fold scores."""
    return spark.read.parquet(os.path.join(ensure_trained(spark, folder, output), "search"))


def predict(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test rows of the readings, scored by the saved temperature model."""
    model = SavedModel.load(spark, ensure_trained(spark, folder, output))
    _, test, _ = time_split(spark, folder, TARGET_COLUMN)
    return model.score(test, [*KEYS, TARGET_COLUMN]).withColumnRenamed(TARGET_COLUMN, "actual")


def feature_importance(spark: SparkSession, folder: str, output: str | None = None, k: int = 20) -> DataFrame:
    """The 20 most important features of the saved temperature model."""
    return SavedModel.load(spark, ensure_trained(spark, folder, output)).importances(spark, k)


def score_readings_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score every loaded reading with the saved temperature model and write the result."""
    model = SavedModel.load(spark, ensure_trained(spark, folder, output))
    path = os.path.join(workspace(spark, folder, output), "tables", "readings_scored")
    model.score(load_readings(spark, folder), KEYS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def visualise_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Diagnostic views of the trained temperature run.

    Writes the feature importances, the residual histogram and the correlations
    of the measurements, and returns the actual and predicted series of the
    test rows in time order, with residuals.
    """
    out = ensure_trained(spark, folder, output)
    model, views = SavedModel.load(spark, out), os.path.join(out, "views")
    model.importances(spark, 20).write.mode("overwrite").parquet(os.path.join(views, "importance"))
    _, test, _ = time_split(spark, folder, TARGET_COLUMN)
    series = model.score(test, ["rank", *KEYS, TARGET_COLUMN]).withColumnRenamed(TARGET_COLUMN, "actual")
    series = series.withColumn("residual", F.col("actual") - F.col("prediction"))
    series.write.mode("overwrite").parquet(os.path.join(views, "series"))
    series = spark.read.parquet(os.path.join(views, "series"))
    bins = D.equal_width_histogram(series.withColumn("_all", F.lit(1)), ["_all"], "residual").drop("_all")
    bins.write.mode("overwrite").parquet(os.path.join(views, "residual_histogram"))
    measured = D.correlation_matrix(load_readings(spark, folder), ["humidity", "wind_speed_ms", "precip_mm", "temperature"])
    measured.write.mode("overwrite").parquet(os.path.join(views, "correlation"))
    return series


# ---------------------------------------------------------------- fixed parameters
def boost_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of the readings with the temperature that boosted trees of fixed parameters predict."""
    train, test, _ = time_split(spark, folder, TARGET_COLUMN)
    prep = _prepare(train, TARGET_COLUMN)
    rows = reliable_checkpoint(_training_rows(prep, train, F.col(TARGET_COLUMN)))
    (ensemble,) = grow(rows, *prep.tree_names(), [Fit(FIXED, (0,))], "squared")
    return SavedModel(prep, ensemble).score(test, [*KEYS, TARGET_COLUMN]).withColumnRenamed(TARGET_COLUMN, "actual")


def ensure_rain_model(spark: SparkSession, folder: str, output: str | None = None) -> str:
    """Folder of the saved rain model and its scored test rows; trained first if absent."""
    out = _model_dir(spark, folder, output, "raining")
    if _saved(spark, os.path.join(out, "predictions")) is None:
        train, test, _ = time_split(spark, folder, "raining")
        prep = _prepare(train, "raining")
        rows = reliable_checkpoint(_training_rows(prep, train, F.col("raining").cast("int")))
        (ensemble,) = grow(rows, *prep.tree_names(), [Fit(FIXED, (0,))], "logistic")
        model = SavedModel(prep, ensemble)
        model.save(spark, out)
        scored = model.score(test, [*KEYS, "raining"], "probability")
        scored.select(*KEYS, F.col("raining").alias("actual"), "probability").write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    return out


def boost_binary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test rows of the readings with the predicted rain and its probability."""
    scored = spark.read.parquet(os.path.join(ensure_rain_model(spark, folder, output), "predictions"))
    return scored.select(*KEYS, "actual", (F.col("probability") >= 0.5).alias("prediction"), "probability")


def predict_probability(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test rows of the readings with the probability of rain."""
    return boost_binary(spark, folder, output).drop("prediction")


def rain_importance(spark: SparkSession, folder: str, output: str | None = None, k: int = 20) -> DataFrame:
    """The 20 most important features of the saved rain model."""
    return SavedModel.load(spark, ensure_rain_model(spark, folder, output)).importances(spark, k)


def boost_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of the readings with the likeliest weather condition and its probability.

    One ensemble learns all conditions together. They are numbered in sorted
    order; a condition that only test rows have is never predicted.
    """
    train, test, _ = time_split(spark, folder, "condition")
    prep = _prepare(train, "condition")
    classes = sorted(r[0] for r in train.select("condition").distinct().collect())
    number = F.array_position(F.lit(classes).cast("array<string>"), F.col("condition")) - 1
    rows = reliable_checkpoint(_training_rows(prep, train, number))
    (ensemble,) = grow(rows, *prep.tree_names(), [Fit(FIXED, (0,))], "softmax", len(classes))
    scored = SavedModel(prep, ensemble).score(test, [*KEYS, "condition"], "chances")
    top = F.array_max("chances")
    label = F.element_at(F.lit(classes).cast("array<string>"), F.array_position("chances", top).cast("int"))
    return scored.select(*KEYS, F.col("condition").alias("actual"), label.alias("prediction"), top.alias("probability"))
