"""A Merkle tree over the rows of a table, with a proof for every row.

Each group of rows (a source, say) has a tree of its own, whose nodes hash runs
of consecutive nodes below. The group roots are hashed the same way into one
root, which vouches for every row. A row's proof is the list of siblings on its
way up.

Proofs come from pointer jumping: a node first knows the siblings on the way to
its parent. Then a self-join appends to each the steps of the node it points to,
which doubles the distance, until the rows point to the root. Nodes between the
distances still needed are dropped, so tables shrink while the steps grow.

Digests are lower-case hexadecimal SHA-256, and inputs of a hash are digests as
text, one after the other. Steps keep them as bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.llm.running import totals_before
from tabwise.llm.storage import stored

STEPS = "array<struct<before binary, after binary>>"
BROADCAST_NODES = 20_000  # with steps of 1 to 2 KB each


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to by ``steps``; the true one only if the record is unchanged."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(_text(s["before"]), node, _text(s["after"])), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings in ``steps``, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: _text(F.concat(s["before"], s["after"]))), ""), 256)


def _climb(nodes: DataFrame, level: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of ``arity`` nodes until every tree has one node.

    ``nodes`` has ``tree``, ``pos``, ``digest`` and ``row``. Returns one table for
    each level from ``level`` on, whose nodes know their parent and the step to it,
    and the tree roots. A tree that has one node already passes it on without a step.
    """
    top, levels, no_row = nodes.agg(F.max("pos")).first()[0] or 0, [], F.lit(None).cast(nodes.schema["row"].dataType)
    while top or not levels:
        in_order = F.array_sort(F.collect_list(F.struct("pos", "digest", "row")), lambda a, b: (a["pos"] - b["pos"]).cast("int"))
        runs = stored(nodes.groupBy("tree", F.floor(F.col("pos") / arity).alias("up_pos")).agg(in_order.alias("run")))
        alone = (F.col("up_pos") == 0) & (F.size("run") == 1)
        joined = lambda part: F.aggregate(part, F.lit(bytearray()), lambda a, m: F.concat(a, m["digest"]))
        each = runs.select("tree", "up_pos", "run", alone.alias("alone"), F.posexplode("run").alias("i", "node"))
        step = F.struct(
            joined(F.slice("run", F.lit(1), F.col("i"))).alias("before"),
            joined(F.slice("run", F.col("i") + 2, F.lit(arity))).alias("after"),
        )
        steps = F.when(F.col("alone"), F.array().cast(STEPS)).otherwise(F.array(step).cast(STEPS))
        place = [F.lit(level + len(levels) + up).alias(name) for up, name in enumerate(("level", "up_level"))]
        levels.append(each.select(*place, "tree", "node.*", F.col("tree").alias("up_tree"), "up_pos", steps.alias("steps")))
        digest = F.when(alone, F.col("run")[0]["digest"]).otherwise(F.unhex(F.sha2(_text(joined(F.col("run"))), 256)))
        nodes = runs.select("tree", F.col("up_pos").alias("pos"), digest.alias("digest"), no_row.alias("row"))
        top //= arity
    return levels, nodes


def _jump(nodes: DataFrame, height: int) -> DataFrame:
    """The level-0 nodes of ``nodes`` with all steps up to ``height``."""
    distance = 1
    while distance < height:
        lower = nodes.where(F.col("level") % (2 * distance) == 0)
        upper = nodes.where(F.col("level") % (2 * distance) == distance)
        upper = upper.select(
            F.col("level").alias("up_level"), F.col("tree").alias("up_tree"), F.col("pos").alias("up_pos"), F.col("steps").alias("more"),
            F.col("subroot").alias("upper_subroot"), F.struct("up_level", "up_tree", "up_pos").alias("next"),
        )
        if upper.count() <= BROADCAST_NODES:  # far up, where many nodes point to the same one
            upper = F.broadcast(upper)
        met = lower.join(upper, ["up_level", "up_tree", "up_pos"], "left")
        onward = [F.coalesce(F.col(f"next.{c}"), F.col(c)).alias(c) for c in ("up_level", "up_tree", "up_pos")]
        steps = F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more"))
        nodes = stored(met.select("level", "tree", "pos", "row", *onward, steps.alias("steps"), F.coalesce("subroot", "upper_subroot").alias("subroot")))
        distance *= 2
    return nodes.where("level = 0")


def merkle_proofs(rows: DataFrame, leaf: str, group: str, order: str, arity: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to rows with a digest in column ``leaf``.

    Leaves of a group ascend by ``order`` and then by digest, nulls first, and
    groups by the bytes of their text; rows without a group form the first one.
    Equal rows are leaves of their own. ``steps`` leads from the leaf to the root: see
    :func:`folded`. An empty table gives no rows. The rows may have any columns
    but those three; all are carried along, so leave out long ones.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    # a group's name is never null, so that names can be joined
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(kept, name, F.col(order).alias("key"), F.unhex(leaf).alias("digest"), F.lit(1).alias("one"))
    placed = totals_before(stored(leaves), ["tree"], [F.col("key").asc_nulls_first(), F.col("digest")], ["one"])
    levels, subroots = _climb(placed.select("tree", F.col("before_one").cast("long").alias("pos"), "digest", "row"), 0, arity)

    named = subroots.select(F.lit("/").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"), F.lit(1).alias("one"))
    placed = totals_before(stored(named), ["tree"], [F.col("row.name")], ["one"])
    upper, top = _climb(placed.select("tree", F.col("before_one").cast("long").alias("pos"), "digest", "row"), len(levels), arity)
    root = top.first()
    if root is None:
        return rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("steps", STEPS))])

    plain = ["level", "tree", "pos", "row", "up_level", "up_tree", "up_pos", "steps"]
    no_row, none = F.lit(None).cast(levels[0].schema["row"].dataType).alias("row"), F.lit(None).cast("binary").alias("subroot")
    nodes = levels[0].select(*plain, none)
    for table in levels[1:] + upper[1:]:
        nodes = nodes.unionByName(table.withColumn("row", no_row).select(*plain, none))
    # a group's root is the last node of its own tree and a leaf of the upper one
    met = upper[0].withColumn("tree", F.col("row.name")).withColumns({"pos": F.lit(0).cast("long"), "row": no_row})
    nodes = nodes.unionByName(met.select(*plain, F.col("digest").alias("subroot")))
    proved = _jump(nodes, len(levels) + len(upper))
    return proved.select("row.*", _text(F.col("subroot")).alias("subroot"), F.lit(root["digest"].hex()).alias("root"), "steps")


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_proofs(docs: DataFrame, claimed: Column) -> DataFrame:
    """Proofs of all documents, tried on the digests that ``claimed`` gives their present state.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` (where the claimed digest leads) and ``verified``.
    """
    leaves = docs.select("doc_id", "source", record_digest(*map(F.col, DOCUMENT_FIELDS)).alias("leaf"), claimed.alias("claimed"))
    end = folded(F.col("claimed"), F.col("steps"))
    proofs = merkle_proofs(leaves, "leaf", "source", "doc_id").withColumn("folded_root", end)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
