"""Model jobs over the readings of the small data folder."""

import pytest
from pyspark.sql import functions as F

from tabwise.operators.metrics import regression_metrics
from tabwise.plans import modelling as M
from tabwise.sources.readings import load_readings


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def _keys(df):
    return sorted(map(tuple, df.select(*M.KEYS).collect()))


def test_rain_model(spark, sf_mid, out):
    scored = M.boost_binary(spark, sf_mid, out).cache()
    _, test, _ = M.time_split(spark, sf_mid, "raining")
    assert _keys(scored) == _keys(test)
    assert scored.agg(F.avg((F.col("actual") == F.col("prediction")).cast("double"))).first()[0] >= 0.9
    ranked = scored.select("actual", F.expr("rank() OVER (ORDER BY probability)").alias("r"), F.expr("count(*) OVER (PARTITION BY probability)").alias("ties"))
    place = F.sum(F.when(F.col("actual"), F.col("r") + (F.col("ties") - 1) / 2))
    total, n, rain = ranked.agg(place, F.count("*"), F.count_if("actual")).first()
    assert (total - rain * (rain + 1) / 2) / (rain * (n - rain)) >= 0.9  # area under the ROC curve
    assert M.predict_probability(spark, sf_mid, out).columns == [*M.KEYS, "actual", "probability"]
    names = [r.feature for r in M.rain_importance(spark, sf_mid, out).collect()]
    assert "precip_mm" in names[:3] and "raining" not in names


def test_searched_temperature_model(spark, sf_mid, out):
    metrics = {r.metric: r.value for r in M.train_readings_model(spark, sf_mid, out, n_candidates=3, n_folds=2).collect()}
    train, test, n_train = M.time_split(spark, sf_mid, "temperature")
    model = M.SavedModel.load(spark, M._temperature_dir(spark, sf_mid, out, 3, 2))
    scored = model.score(test, ["temperature"]).withColumn("one", F.lit(1))
    again = regression_metrics(scored, ["one"], "temperature", "prediction").first()
    assert metrics["N_TEST"] == test.count() and metrics["MAE"] == pytest.approx(again["mae"], rel=1e-9)
    mean = train.agg(F.avg("temperature")).first()[0]
    assert metrics["MAE"] <= 0.85 * test.agg(F.avg(F.abs(F.col("temperature") - mean))).first()[0]
    assert "Month" in [r.feature for r in model.importances(spark, 5).collect()]
