"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.storage import stored


def _hook(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Point each node's neighbours, and with ``keep_own`` the node, at their least one."""
    least = edges.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
    near = edges.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return near.unionByName(least.select("node", F.col("least").alias("to"))) if keep_own else near.where("node > to")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) of every linked node.

    ``links`` has two columns of ids, one row for each link, in any direction.
    Large and small stars alternate: first each node's larger neighbours move to
    its least neighbour, then each node moves with its smaller ones. The number
    of links never grows, and few rounds are needed even for long chains. Each
    round is written to the shared folder, so a lost executor costs no restart.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component")).unionByName(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component"))
            ).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = _hook(both, keep_own=False).distinct()
        edges = stored(_hook(large, keep_own=True).where("node > to").distinct())
