"""CSV sinks: exact round trips, one header per file, reruns replace."""

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.plans import readings, runs
from tabwise.sources.readings import raw_readings


def _expected(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(F.isnan(c), None).otherwise(c)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == "", None).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def test_csv_sink_round_trip(spark, odd_dir, tmp_path):
    back = readings.csv_sink(spark, odd_dir, output=str(tmp_path))
    want = _expected(raw_readings(spark, odd_dir))
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    for path in glob.glob(str(tmp_path / "exports" / "readings_csv" / "*.csv")):
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().startswith("reading_id,station_code,recorded_at")


def test_run_reports_replace_on_rerun(spark, sf_small, tmp_path):
    first = runs.export_run_reports(spark, sf_small, output=str(tmp_path)).collect()
    runs.export_run_reports(spark, sf_small, output=str(tmp_path))
    run_id = first[0].run_id
    metric_files = glob.glob(str(tmp_path / "reports" / "metrics" / f"run_id={run_id}" / "*.csv"))
    lines = []
    for path in metric_files:
        with open(path, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    body = [ln for ln in lines if ln != "Metric,Value"]
    assert len(body) == len([r for r in first if r.run_id == run_id])
    preds = spark.read.option("header", True).csv(str(tmp_path / "reports" / "predictions" / f"run_id={run_id}"))
    distinct = runs.predictions_report(spark, sf_small).where(F.col("run_id") == run_id).count()
    assert preds.count() == distinct and preds.columns == ["Actual", "Prediction"]
    assert os.path.isdir(str(tmp_path / "reports" / "predictions"))
