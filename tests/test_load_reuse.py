"""Jobs follow their data: changed tables are read again, in any storage layout."""

import os

import pytest

from tabwise.plans.readings import load_readings_job
from tabwise.sources.readings import load_readings


def copied(spark, source, target, table, keep):
    """Write the rows of a table that ``keep`` holds for, as a folder of part files."""
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet")).where(keep)
    rows.repartition(3).write.mode("overwrite").parquet(os.path.join(target, f"{table}.parquet"))
    return rows


def test_load_follows_the_feed(spark, sf_small, tmp_path):
    folder = str(tmp_path)
    copied(spark, sf_small, folder, "readings", "reading_id % 2 = 0")
    before = load_readings_job(spark, folder).count()
    rows = copied(spark, sf_small, folder, "readings", "reading_id % 8 = 0")
    assert load_readings(spark, folder).count() == rows.distinct().count() < before
