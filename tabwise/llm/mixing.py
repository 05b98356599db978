"""Mix sources to target weights by an even, repeatable schedule.

Slot i of the mix goes to the source whose share of the cumulated weights holds
the fractional part of i times the golden ratio. Such points fill the unit
interval evenly, so every stretch of the mix is close to the target weights.
Each source's documents are shuffled by a hash and cut into equal blocks of
words; the n-th slot of a source takes its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.running import totals_before
from tabwise.llm.storage import stored
from tabwise.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = (math.sqrt(5) - 1) / 2


def capped_shares(sizes: Sequence[int], weights: Sequence[float], most: int) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, with no share above ``most`` times its size.

    What a full share cannot take goes to the others by weight, until none is above.
    """
    shares, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most * sizes[i]}
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left = max(0.0, left - sum(shares[i] for i in full))
        open_ -= full
    return shares


def _schedule(spark: SparkSession, quotas: list[int], block_words: int) -> DataFrame:
    """``slot`` (place in the mix), ``source_no`` and ``turn`` (rank among the source's slots)."""
    total = sum(quotas)
    ends, reached = [], 0
    for quota in quotas[:-1]:
        reached += quota
        ends.append(reached / total if total else 0.0)
    n_slots = -(-total // block_words)
    point = F.col("id") * F.lit(_GOLDEN) - F.floor(F.col("id") * F.lit(_GOLDEN))
    drawn = F.size(F.filter(F.lit(ends).cast("array<double>"), lambda end: end <= point)) if ends else F.lit(0)
    # a source too small for the grid still needs one slot; these close the mix
    extra = spark.createDataFrame([(n_slots + i, i) for i, quota in enumerate(quotas) if quota], "slot long, source_no int")
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), drawn.alias("source_no"), F.lit(1).alias("one")).unionByName(
        extra.withColumn("one", F.lit(1))
    )
    return totals_before(slots, ["source_no"], [F.col("slot")], ["one"]).withColumnRenamed("before_one", "turn").drop("one")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block_words: int = 1 << 14, carry: Sequence[str] = ()) -> DataFrame:
    """Take documents so that each source gets its target number of words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources, by code point
    with null last, weigh ``weights`` in turn and share as many words as there
    are; no target exceeds ``most`` times its source's words. Sources are few
    named collections: one row for each reaches the driver.

    Returns a row for each stretch of a document that a slot takes, and one with
    a null ``slot`` for each document that none takes: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``row`` (the document's place
    in its shuffled source), ``slot``, ``repeat`` (0 for the first pass over the
    source), ``first_word`` and ``end_word``, then the columns of ``docs`` that
    ``carry`` names. Sorted by slot, repeat and row, the stretches are the mix. Null and empty texts have no words and are never taken.
    Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.lit(1).alias("one"),
        *[docs[c].alias(f"carried_{i}") for i, c in enumerate(carry)],
    )
    shuffled = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    placed = stored(totals_before(sized, ["source"], shuffled, ["size", "one"]))

    found = placed.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in found]
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    quotas = [min(round(t), most * n) for t, n in zip(targets, sizes)]
    schedule = stored(_schedule(spark, quotas, block_words))
    slots = {r["source_no"]: r["count"] for r in schedule.groupBy("source_no").count().collect()}
    sources = spark.createDataFrame(
        [
            (r["source"], i, sizes[i], targets[i], quotas[i], max(1, -(-quotas[i] // slots.get(i, 1))))
            for i, r in enumerate(found)
        ],
        "source_name string, source_no int, source_size long, target double, quota long, block long",
    )

    # each pass over the source repeats its words; the quota ends within one of them
    begins = F.col("repeat") * F.col("source_size") + F.col("before_size")
    ends = F.least(begins + F.col("size"), F.col("quota"))
    passes = placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("source_name"))).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("repeat")
    )
    stretches = passes.select(
        "*",
        begins.alias("begins"),
        ends.alias("ends"),
        F.explode_outer(
            F.when(
                ends > begins,
                F.sequence(F.floor(begins / F.col("block")), F.floor((ends - 1) / F.col("block"))),
            )
        ).alias("turn"),
    ).where("turn IS NOT NULL OR repeat = 0")
    taken = F.col("turn").isNotNull()
    first = F.when(taken, F.greatest(F.col("begins"), F.col("turn") * F.col("block")) - F.col("begins"))
    end = F.when(taken, F.least(F.col("ends"), (F.col("turn") + 1) * F.col("block")) - F.col("begins"))
    return stretches.join(schedule, ["source_no", "turn"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.col("before_one").alias("row"),
        "slot", "repeat", first.alias("first_word"), end.alias("end_word"),
        *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)],
    )


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every stored document the mix takes, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return (
        mixed.groupBy("source", "row", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("end_word") - F.col("first_word")), F.lit(0)).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
