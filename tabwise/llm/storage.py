"""Tables kept between the steps of one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabwise.session import reliable_checkpoint

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Once it is written, nothing needs the shuffle files that led to it, so Spark
    drops them at once instead of when the driver next collects its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        # a frame keeps the setting under which it was made, hence a new one
        return reliable_checkpoint(df.select("*"))
    finally:
        conf.set(_DROP_SHUFFLES, before)
