"""Join texts whose sets of word shingles are nearly the same.

Shingles have one order for all texts, by how often the corpus has them. Two sets
with a Jaccard similarity of t or more share a shingle among the first
(1 - t) * n + 1 of each. Rare shingles there are indexed one by one. Frequent ones
would gather unrelated texts, so they are indexed in twos: the prefix is extended
until the texts must agree on more frequent shingles than strangers can stand
between, which leaves two that are neighbours in both.

Texts that meet at an index key are first compared with the least of them. Where
that links them all, nothing is left to do, however many they are. Where a few met
and some stay apart, all pairs from different groups are compared.

Where many met, the index is extended. The smallest set among them, of those that
can be similar at all, is their pivot. A set that is not similar to the pivot but to
another set shares shingles with it that the pivot lacks: otherwise it would share as
many with the pivot, which is no larger than the other. So the combination of a pivot
and one of the rarest shingles beyond it is a key at which such pairs meet again,
while texts that have only the pivot's shingles in common do not.

A text's shingles are also counted by hash in a few cells; where two texts' cells
leave no room for enough shared ones, the texts themselves are not fetched.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.components import connected_components
from tabwise.llm.hashing import mix, shingle_hashes
from tabwise.llm.storage import stored
from tabwise.session import read_table

_CELL_BITS = 20  # shingles share counters by the first bits of their hash
_BLOCK = 1 << 14
_OUTLINE = 128  # cells that outline one text
_BROADCAST_IDS = 1_000_000  # 8 MB
_SMALL = 20  # sets up to this size index all of their prefix one by one


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, shingle: int) -> np.ndarray:
    """How many shingles of all texts fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _CELL_BITS, np.int32)
        for batch in batches:
            for at in range(0, len(batch), 512):
                found = [_cells(shingle_hashes(text.as_py(), shingle)) for text in batch.column(0).slice(at, 512)]
                counts += np.bincount(np.concatenate(found), minlength=len(counts)).astype(np.int32)
        blocks = range(0, len(counts), _BLOCK)
        yield pa.record_batch([pa.array(blocks), pa.array([counts[b : b + _BLOCK].tobytes() for b in blocks])], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(_BLOCK, np.int64), 0
        for batch in batches:
            block = batch.column(0)[0].as_py()
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_py(), np.int32)
        yield pa.record_batch([pa.array([block]), pa.array([total.tobytes()])], names=["block", "counts"])

    totals, schema = np.zeros(1 << _CELL_BITS, np.int64), "block long, counts binary"
    for r in docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect():
        totals[r["block"] : r["block"] + _BLOCK] = np.frombuffer(r["counts"], np.int64)
    return totals


def index_keys(hashes: np.ndarray, counts: np.ndarray, frequent: float, percent: int) -> np.ndarray:
    """Keys of a set (sorted distinct hashes) of which similar sets share one at least.

    Shingles whose counter holds ``frequent`` or more are indexed in twos, unless the
    threshold is so low that strangers can stand between all that two sets share.
    """
    n = len(hashes)
    # a set that is similar to a larger one than _SMALL needs pairs to meet it
    paired_from = -(-(_SMALL + 1) * percent // 100)
    in_twos = (2 * percent - 100) * (_SMALL + 1) > 100
    first = n - -(-n * percent // 100) + 1
    found = counts[_cells(hashes)]
    order = np.argsort(found, kind="stable")
    ordered = hashes[order]
    rare = int(np.searchsorted(found[order], frequent))
    keys = [ordered[: first if n <= _SMALL or not in_twos else min(first, rare)]]
    if in_twos and n >= paired_from and first > rare:
        # the other set may be larger by the inverse of the threshold
        extended = first + math.ceil((1 + 100 / percent) * first) + 1
        pairs = ordered[rare : min(n, extended)]
        keys.append(mix(pairs[:-1] * np.uint64(0x9E3779B97F4A7C15) + pairs[1:]))
    return np.concatenate(keys)


def _possible(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` whose outlines leave room for enough shared shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, _OUTLINE).astype(np.int64) for c in batch.columns[2:])
            room = np.minimum(a, b).sum(axis=1)
            enough = 100 * room >= percent * (a.sum(axis=1) + b.sum(axis=1) - room)
            yield batch.select([0, 1]).filter(pa.array(enough))

    sides = [outlines.select(F.col("rep").alias(side), F.col("outline").alias(f"outline_{side}")) for side in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "outline_a", "outline_b")
    return both.mapInArrow(compare, "a long, b long")


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``: ids of texts) with both texts."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    # few ids travel to the texts; with more of them, both sides are shuffled
    wanted = F.broadcast(wanted) if wanted.count() <= _BROADCAST_IDS else wanted
    texts = stored(docs.join(wanted, "doc_id").dropDuplicates(["doc_id"]))
    sides = [texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")


def _compared(batch: pa.RecordBatch, shingle: int, recent: OrderedDict) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Both sets of each row and how many shingles they share."""
    ids_a, ids_b, texts_a, texts_b = batch.columns
    for b, text_a, text_b in zip(ids_b.to_pylist(), texts_a, texts_b):
        if b not in recent:  # rows that share a text come one after the other
            recent[b] = shingle_hashes(text_b.as_py(), shingle)
            if len(recent) > 8:
                recent.popitem(last=False)
        left, right = shingle_hashes(text_a.as_py(), shingle), recent[b]
        yield left, right, len(np.intersect1d(left, right, assume_unique=True))


def _verified(pairs: DataFrame, docs: DataFrame, outlines: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``: ids of texts) that reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()
        for batch in batches:
            linked = [100 * n >= percent * (len(a) + len(b) - n) for a, b, n in _compared(batch, shingle, recent)]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return _with_texts(stored(_possible(pairs, outlines, percent)), docs).mapInArrow(compare, "a long, b long")


def keys_beyond(own: np.ndarray, pivot: np.ndarray, shared: int, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Shingles of a set beyond its pivot's, of which similar sets share one at least.

    The second result says how many of them are enough for sets that are no smaller.

    That holds for pairs of which one set or both are not similar to the pivot. The
    pivot has ``shared`` of the set's shingles and is no larger than either set.
    """
    n, least = len(own), len(pivot)
    beyond = np.setdiff1d(own, pivot, assume_unique=True)
    similar = 100 * shared >= percent * (n + least - shared)

    def enough(other: int) -> int:
        """How many keys suffice for sets of ``other`` shingles or more."""
        common = -(-percent * (n + other) // (100 + percent)) - shared
        if similar:  # then the other set is not similar to the pivot
            common = max(common, percent * (n - least) // (100 + percent) + 1)
        return max(0, len(beyond) - common + 1)

    order = np.argsort(counts[_cells(beyond)], kind="stable")
    return beyond[order[: enough(max(least, -(-n * percent // 100)))]], enough(n)


def _beyond_pivots(pairs: DataFrame, docs: DataFrame, counts: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """For each text ``a`` and pivot ``b``, whether they are ``linked``, the ``keys`` beyond the pivot and how many are ``enough``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                linked, keys, enough = [], [], []
                for a, b, n in _compared(part, shingle, recent):
                    linked.append(100 * n >= percent * (len(a) + len(b) - n))
                    found, first = keys_beyond(a, b, n, counts, percent)
                    keys.append(found.view(np.int64))
                    enough.append(first)
                columns = [part.column(0), part.column(1), pa.array(linked, pa.bool_()), pa.array(keys, pa.list_(pa.int64())), pa.array(enough, pa.int64())]
                yield pa.record_batch(columns, names=["a", "b", "linked", "keys", "enough"])

    return _with_texts(pairs, docs).mapInArrow(compare, "a long, b long, linked boolean, keys array<long>, enough long")


def group_similar(docs: DataFrame, percent: int = 80, shingle: int = 5, few: int = 32) -> DataFrame:
    """Groups of texts that links of at least ``percent`` Jaccard similarity hold together.

    ``docs`` needs ``doc_id`` and ``text``. A text is the set of its distinct runs
    of ``shingle`` words (A-Z lower-cased, split at ASCII white space); a shorter
    text is its whole sequence of words. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` that links reach, for every row. Texts
    without words, null ones included, have an empty set and link with nothing,
    as do rows without an id, whose ``component_id`` is null. Texts with equal sets
    are indexed and compared once. Rows that share an id count as one text. Keys at
    which more than ``few`` texts meet get pivots; this changes the work, not the result.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = shingle_counts(plain, shingle)
    # far more than what chance puts into one counter
    frequent = counts.mean() + 6 * math.sqrt(counts.mean()) + 10

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = set()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                sizes, sets, outlines, keys = [], [], [], []
                for doc_id, text in zip(part.column(0), part.column(1)):
                    hashes = shingle_hashes(text.as_py(), shingle)
                    name = int(mix(np.array([hashes.sum() + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])
                    sizes.append(len(hashes))
                    sets.append(name if len(hashes) else None)
                    outlines.append(np.bincount(hashes.view(np.int64) & (_OUTLINE - 1), minlength=_OUTLINE).clip(0, 65535).astype(np.uint16).tobytes())
                    # a row without an id links with nothing, so it must not stand for its set
                    new = doc_id.is_valid and len(hashes) > 0 and name not in indexed
                    keys.append(index_keys(hashes, counts, frequent, percent).view(np.int64) if new else [])
                    if new:
                        indexed.add(name)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(outlines), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set", "outline", "keys"])

    # a set goes by a hash of its members; copies have it in common
    found = stored(plain.mapInArrow(index, "doc_id long, n_shingles long, set long, outline binary, keys array<long>"))
    members = found.where("set IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "set", "n_shingles", "outline")
    # copies agree in everything but the id
    sets = stored(members.groupBy("set").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("outline")))
    outlines = sets.select("rep", "outline")
    met = (
        found.where("doc_id IS NOT NULL")
        .select("set", F.explode("keys").alias("key"))
        .withColumn("least", F.min("set").over(Window.partitionBy("key")))
        .where("set <> least")
    )
    met = stored(met.distinct())
    name = sets.select("set", "rep")
    tested = stored(
        met.select("set", "least").distinct()
        .join(name, "set").withColumnRenamed("rep", "a")
        .join(name.select(F.col("set").alias("least"), F.col("rep").alias("b")), "least")
        .select("set", "least", "a", "b")
    )
    links = stored(_verified(tested.select("a", "b"), plain, outlines, shingle, percent))
    groups = connected_components(links)

    # keys where a comparison failed: compare whatever is still apart there
    apart = tested.join(links, ["a", "b"], "left_anti").select("set", "least")
    open_keys = met.join(apart, ["set", "least"]).select("key", "least").distinct()
    waiting = (
        met.join(open_keys, ["key", "least"], "left_semi").select("key", "set")
        .unionByName(open_keys.select("key", F.col("least").alias("set")))
        .join(sets.select("set", "rep", "n_shingles"), "set")
        .join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
        .select("key", "rep", "n_shingles", F.coalesce("component", "rep").alias("component"))
    )
    # the shingles of one passage gather the same texts; one key of these gives all pairs
    same = ["members", "n_members"]
    gathered = waiting.groupBy("key").agg(F.bit_xor(F.xxhash64("rep")).alias("members"), F.count("*").alias("n_members"))
    waiting = stored(waiting.join(gathered.groupBy(*same).agg(F.min("key").alias("key")).select("key", "n_members"), "key"))

    def pairs_apart(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        """Pairs that meet ``on`` columns, are in different groups and of similar size."""
        right = right.select(*on, *[F.col(c).alias(f"{c}_b") for c in ("rep", "n_shingles", "component", "linked", "first")])
        alike = F.least("n_shingles", "n_shingles_b") * 100 >= F.greatest("n_shingles", "n_shingles_b") * percent
        once = F.col("linked_b") | (F.col("rep") < F.col("rep_b"))
        # the smaller set, or both of equal size, must have the key among its first
        first = (F.col("first") | (F.col("n_shingles") > F.col("n_shingles_b"))) & (F.col("first_b") | (F.col("n_shingles") < F.col("n_shingles_b")))
        met = left.join(right, on).where(once & (F.col("component") != F.col("component_b")) & alike & first)
        return met.select(F.least("rep", "rep_b").alias("a"), F.greatest("rep", "rep_b").alias("b"))

    small = waiting.where(F.col("n_members") <= few).withColumns({"linked": F.lit(False), "first": F.lit(True)})
    rest = pairs_apart(small, small, ["key"])

    # sizes of similar sets are at most one step apart, so they share one of two ranges
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) * (1 + 1e-9)))
    ranged = waiting.where(F.col("n_members") > few).withColumn("range", F.explode(F.array(step, step + 1)))
    pivots = ranged.groupBy("key", "range").agg(F.min(F.struct("n_shingles", "rep"))["rep"].alias("b"))
    assigned = stored(ranged.join(pivots, ["key", "range"]).where("rep <> b").select(F.col("rep").alias("a"), "b").distinct())
    beyond = stored(_beyond_pivots(assigned, plain, counts, shingle, percent))
    links = links.unionByName(beyond.where("linked").select("a", "b"))
    members = waiting.select("rep", "n_shingles", "component").distinct()
    extended = beyond.withColumnRenamed("a", "rep").join(members, "rep").select("*", F.posexplode("keys").alias("place", "key"))
    extended = extended.withColumn("first", F.col("place") < F.col("enough"))
    rest = stored(rest.unionByName(pairs_apart(extended.where("NOT linked"), extended, ["b", "key"])).distinct())

    known = tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _verified(rest.join(known, ["a", "b"], "left_anti"), plain, outlines, shingle, percent)
    groups = connected_components(stored(links.unionByName(more)))

    placed = sets.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left").select(
        "set", F.coalesce("component", "rep").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.join(placed, "set", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return group_similar(read_table(spark, folder, "documents"))
