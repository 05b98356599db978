"""Role detection on small made-up tables."""

import datetime as dt

from tabwise.operators.profiling import choose_target, distinct_counts, profile


def test_timestamp_by_name_needs_parseable_value(spark):
    rows = [(f"x{i}", "2024-01-0%d" % (1 + i % 9), float(i), "a") for i in range(20)]
    df = spark.createDataFrame(rows, "created_by string, day string, sentiment double, label string")
    prof = profile(df)
    # 'created_by' has the keyword but no parseable value; 'day' parses fully by values
    assert (prof.timestamp, prof.timestamp_rule) == ("day", "values")
    assert prof.target == "label" and prof.problem == "classification"


def test_timestamp_value_rule_needs_over_90_percent(spark):
    nine = [("2024-01-01",)] * 9 + [(None,)]
    nineteen = [("2024-01-01",)] * 19 + [(None,)]
    assert profile(spark.createDataFrame(nine, "v string")).timestamp is None
    assert profile(spark.createDataFrame(nineteen, "v string")).timestamp == "v"


def test_target_skips_timestamp_and_falls_back_to_last():
    assert choose_target(["sales_date", "x", "y"], "sales_date") == "y"
    assert choose_target(["a", "price", "b"], None) == "price"


def test_identifier_threshold_and_null_as_value(spark):
    df = spark.createDataFrame([(i if i < 19 else 0, "b") for i in range(20)], "k long, c string")
    prof = profile(df)
    assert prof.distinct["k"] == 19 and prof.is_identifier("k")
    df2 = spark.createDataFrame([(v,) for v in ["b", "a", "c", None, None]], "c string")
    assert distinct_counts(df2)["c"] == 4


def test_problem_by_distinct_values(spark):
    ten = spark.createDataFrame([(i % 10, dt.datetime(2024, 1, 1)) for i in range(40)], "y long, t timestamp_ntz")
    eleven = spark.createDataFrame([(i % 11, dt.datetime(2024, 1, 1)) for i in range(44)], "y long, t timestamp_ntz")
    assert profile(ten, target="y").problem == "classification"
    assert profile(eleven, target="y").problem == "regression"
