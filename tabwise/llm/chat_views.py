"""Chat training samples from each participant's point of view.

A dialogue yields one sample for each of its speakers: that speaker's turns
become the assistant's and are trained on, everybody else's become those of
users who are named in the text, and system turns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.running import totals_before
from tabwise.session import read_table

#: The role whose turns instruct the model; it never becomes a participant.
SYSTEM_ROLE = "system"


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render every dialogue once for each speaker in it.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``speaker``, ``part``, ``text``, ``n_turns`` and ``trained``, an
    array of the character spans (``start``, ``length``) of ``text`` that the
    speaker wrote, with the marker that ends each turn.

    A turn is ``<|role|>`` and a line break, the text, ``<|end|>`` and a line
    break; a user's text begins with the user's name and a colon. ``<|`` in a
    text becomes ``< |``, so no text can pose as a marker. A dialogue of more
    than ``turns_per_part`` turns is cut into parts, whatever its size, and each
    part has a sample for every speaker of the whole dialogue. If the dialogue opens
    with a system turn, so does each later part; ``n_turns`` does not count it again.

    Turns go by ``turn``, ties by role and then text, nulls first. Null texts are
    empty. Turns without a role are shown as an unnamed user's. Turns without a
    ``conv_id`` form one dialogue. A dialogue without speakers yields nothing.
    """
    clean = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"))
    placed = totals_before(clean, ["conv_id"], [F.col("turn"), F.col("role"), F.col("text")], ["one"])
    speakers = (
        clean.where(F.col("role").isNotNull() & (F.col("role") != SYSTEM_ROLE))
        .select(F.col("conv_id").alias("speaker_conv"), F.col("role").alias("speaker"))
        .distinct()
    )
    placed = placed.withColumn("part", F.floor(F.col("before_one") / turns_per_part))
    later = placed.where((F.col("part") > 0) & (F.col("before_one") % turns_per_part == 0)).select(F.col("conv_id").alias("later_conv"), F.col("part").alias("later_part"))
    instructions = placed.where((F.col("before_one") == 0) & (F.col("role") == SYSTEM_ROLE)).join(later, F.col("conv_id").eqNullSafe(F.col("later_conv")))
    # before all other turns of its part
    repeated = instructions.withColumns({"part": F.col("later_part"), "before_one": F.lit(-1).cast("long")}).select(*placed.columns)
    seen = placed.unionByName(repeated).join(speakers, F.col("conv_id").eqNullSafe(F.col("speaker_conv")))

    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    opening = (
        F.when(own, "<|assistant|>\n")
        .when(F.col("role") == SYSTEM_ROLE, "<|system|>\n")
        .when(F.col("role").isNull(), "<|user|>\n")
        .otherwise(F.concat(F.lit("<|user|>\n"), F.replace("role", F.lit("<|"), F.lit("< |")), F.lit(": ")))
    )
    body = F.concat(F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))
    piece = F.struct(F.col("before_one").alias("position"), own.alias("own"), opening.alias("opening"), body.alias("body"))
    parts = (
        seen.groupBy("conv_id", "speaker", "part")
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    )
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["body"])), "")
    # spans end with the marker, not with the line break after it
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state, p):
        begins = state["at"] + F.length(p["opening"])
        span = F.array(F.struct(begins.alias("start"), (F.length(p["body"]) - 1).alias("length")))
        return F.struct(
            (begins + F.length(p["body"])).alias("at"),
            F.when(p["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return parts.select(
        "conv_id",
        "speaker",
        "part",
        text.alias("text"),
        F.size(F.filter("pieces", lambda p: p["position"] >= 0)).alias("n_turns"),
        F.aggregate("pieces", start, add, lambda state: state["spans"]).alias("trained"),
    )


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation, rendered from each participant's point of view."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
