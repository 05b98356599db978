"""Streaming jobs: results independent of batch boundaries and restarts."""

import os

from pyspark.sql import functions as F

import compare
from tabwise.plans import readings


def _chunks(spark, folder, out, parts=3):
    raw = spark.read.parquet(os.path.join(folder, "readings.parquet"))
    order = raw.withColumn("_part", (F.abs(F.xxhash64("reading_id", "received_at")) % parts))
    for p in range(parts):
        order.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"part{p}"))
    return raw


def _stream(spark, root, schema, files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).option("recursiveFileLookup", "true").parquet(root)


def test_merge_keeps_one_lasting_table(spark, sf_small, tmp_path):
    feed = spark.read.parquet(os.path.join(sf_small, "readings.parquet"))
    early = feed.where("reading_id % 3 <> 0 OR received_at < TIMESTAMP_NTZ '2025-03-01'")
    early.write.parquet(str(tmp_path / "early" / "readings.parquet"))
    out = str(tmp_path / "out")

    def merged(folder):
        return sorted(map(repr, readings.merge_reading_corrections(spark, folder, out).collect()))

    first = merged(str(tmp_path / "early"))
    both = merged(sf_small)
    table = sorted(os.listdir(os.path.join(out, "tables", "current_readings", "current")))
    assert len(first) < len(both)
    assert merged(str(tmp_path / "early")) == both
    assert sorted(os.listdir(os.path.join(out, "tables", "current_readings", "current"))) == table
    want = compare.duck(sf_small)
    compare.assert_same(readings.merge_reading_corrections(spark, sf_small, out), want, readings.MERGE_READING_CORRECTIONS_SQL)


def _feed_in_files(spark, folder, parts):
    """Made-up deliveries of 40 readings in a table of ``parts`` files, with some values missing."""
    rows = spark.range(0, 90, 1, parts).selectExpr(
        "id % 40 AS reading_id",
        "'S1' AS station_code",
        "'2025-01-02 03:04:05' AS recorded_at",
        "timestampadd(HOUR, cast(id AS int), TIMESTAMP_NTZ '2025-01-02 00:00:00') AS received_at",
        "cast(nullif(id % 7, 3) AS double) AS temperature",
        "1.5D AS humidity",
        "'Rain' AS condition",
        *[f"cast(null AS {t}) AS {c}" for c, t in (("source", "string"), ("pressure_hpa", "string"), ("wind_speed_ms", "double"))],
        *[f"cast(null AS {t}) AS {c}" for c, t in (("wind_dir", "string"), ("precip_mm", "double"), ("raining", "boolean"), ("note", "string"))],
    )
    rows.write.parquet(os.path.join(folder, "readings.parquet"))
