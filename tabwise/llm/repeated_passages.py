"""Remove passages that already stand earlier in the corpus.

A passage of ``length`` bytes repeats if an equal one starts in an earlier
document, or earlier in the same one. Every passage has an anchor: of the short
strings in it, the one with the least hash. Equal passages have equal anchors at
the same place, so only anchors are matched across documents, each with a hash
of all bytes that passages around it can reach.

* An anchor whose surroundings stand earlier is a repeat with all of them.
* Anchors with several surroundings lie where repeats begin or end. Their
  surroundings are aligned at the anchor and sorted column by column: each round
  inserts one more byte of every string, read from that column's file, and
  updates the order of the strings and how far back neighbours agree. Strings
  that agree on ``length`` columns are a group, and all but its earliest repeat.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.llm.hashing import _INVERSE, _power_table, mix, running_sums, sorted_distinct, text_bytes
from tabwise.llm.storage import stored
from tabwise.session import read_table

_GRAM = 20
_CHUNK = 1 << 19  # anchors are sought in stretches of so many bytes
_PLACE = np.uint64((1 << 20) - 1)
_OUTSIDE = 0xFF  # never part of UTF-8 text; stands for what lies beyond a document
_STRINGS = 20_000  # strings sorted together, about
_ROW = ["doc_id", "version"]  # the version, a hash of the text, tells rows apart that share an id


def _substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def _anchors(sums: np.ndarray, length: int) -> np.ndarray:
    """Sorted places of the anchors of all passages of a document."""
    size, grams = len(sums) - 1, length - _GRAM + 1
    found = []
    for at in range(0, size - length + 1, _CHUNK):
        end = min(size - _GRAM + 1, at + _CHUNK + grams - 1)
        hashes = mix((sums[at + _GRAM : end + _GRAM] - sums[at:end]) * _power_table(_INVERSE, len(sums))[at:end])
        # the place below the hash makes the leftmost of equal ones the least
        least = (hashes & ~_PLACE) | np.arange(end - at, dtype=np.uint64)
        span = 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < grams:
            least = np.minimum(least[: span - grams], least[grams - span :])
        found.append(sorted_distinct((least & _PLACE).view(np.int64)) + at)
    return sorted_distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``gram``, ``around``, ``doc_id``, ``version`` and ``place`` of every anchor. A whole
    copy of an earlier text gives one row instead, with ``place`` -1. Rows that agree in
    id and text have their anchors in common; a task gives them once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[int, int] = {}  # least id of each text that this task has read
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                columns: list[list[np.ndarray]] = [[], [], [], [], []]
                for doc_id, version, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                    data = text_bytes(text.as_py())
                    if len(data) < length:
                        continue
                    sums = running_sums(data)
                    whole = int(sums[-1]) ^ len(data)
                    earliest = first.get(whole)
                    if earliest == doc_id:
                        continue
                    if earliest is not None and earliest < doc_id:
                        row = [np.zeros(1, np.uint64), np.zeros(1, np.uint64), np.array([doc_id]), np.array([version]), np.array([-1])]
                    else:
                        first[whole] = doc_id
                        places = _anchors(sums, length)
                        low, high = np.maximum(places - (length - _GRAM), 0), np.minimum(places + length, len(data))
                        reach = ((places - low) * (2 * length) + high - places).astype(np.uint64)
                        around = mix(_substring_hashes(sums, low, high) + reach)
                        row = [_substring_hashes(sums, places, places + _GRAM), around, np.full(len(places), doc_id), np.full(len(places), version), places]
                    for column, values in zip(columns, row):
                        column.append(values)
                if columns[0]:
                    arrays = [pa.array(np.concatenate(c).view(np.int64)) for c in columns]
                    yield pa.record_batch([*arrays[:4], arrays[4].cast(pa.int32())], names=["gram", "around", "doc_id", "version", "place"])

    return docs.mapInArrow(find, "gram long, around long, doc_id long, version long, place int")


def repeated_windows(columns: Iterator[np.ndarray], rank: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each column that ends a window, the strings whose window an earlier string has.

    ``columns`` gives one byte of every string at a time; ``rank`` is the strings' order,
    in which equally early ones are equal.
    """
    order, agree_from = np.arange(len(rank)), np.zeros(len(rank), np.int64)
    for end, column in enumerate(columns):
        symbols = column[order]
        new_order, new_from = [], []
        for symbol in np.unique(symbols):
            at = np.flatnonzero(symbols == symbol)
            # two strings agree back to where all strings that stood between them do
            since = np.maximum.reduceat(np.append(agree_from, 0), np.append(0, at + 1))[:-1]
            since[0] = end + 1
            new_order.append(order[at])
            new_from.append(since)
        order, agree_from = np.concatenate(new_order), np.concatenate(new_from)
        if end + 1 >= length:
            heads = np.flatnonzero(agree_from > end + 1 - length)
            earliest = np.minimum.reduceat(rank[order], heads)
            sizes = np.diff(np.append(heads, len(order)))
            yield end, order[rank[order] != np.repeat(earliest, sizes)]


def _edge_repeats(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Repeated byte ranges (``doc_id``, ``version``, ``start``, ``end``) around the anchors in ``edges``."""
    n_edges = edges.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()[0]
    calls, left, width = max(1, n_edges // _STRINGS), length - _GRAM, 2 * length - _GRAM

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()  # equal rows have the same strings
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, version, text, places in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if (doc_id, version) in done:
                        continue
                    done.add((doc_id, version))
                    data = text_bytes(text).tobytes()
                    for place in places:
                        head = data[max(0, place - left) : place].rjust(left, bytes([_OUTSIDE]))
                        tail = data[place : place + length].ljust(length, bytes([_OUTSIDE]))
                        rows.append((tail[:_GRAM], doc_id, version, place, head + tail))
                kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names=["gram", "doc_id", "version", "place", "string"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        files = [tempfile.TemporaryFile() for _ in range(width)]
        for batch in batches:
            strings = np.frombuffer(b"".join(batch.column("string").to_pylist()), np.uint8).reshape(-1, width)
            beyond = strings == _OUTSIDE
            parts.append(np.stack([batch.column("doc_id"), batch.column("version"), batch.column("place"), beyond[:, :left].sum(axis=1), width - beyond[:, left:].sum(axis=1)]))
            for file, column in zip(files, strings.T):
                file.write(column.tobytes())
        doc_ids, versions, places, first, last = np.concatenate(parts, axis=1)
        rank, order = np.empty(len(doc_ids), np.int64), np.lexsort((places, doc_ids))
        later = (np.diff(doc_ids[order]) != 0) | (np.diff(places[order]) != 0)
        rank[order] = np.cumsum(np.append(False, later))

        def columns() -> Iterator[np.ndarray]:
            for file in files:
                file.seek(0)
                yield np.frombuffer(file.read(), np.uint8)
                file.close()

        repeated = np.zeros((width - length + 3, len(rank)), np.int8)  # by the window's start, with an empty row before and after
        for end, strings in repeated_windows(columns(), rank, length):
            begin = end + 1 - length
            inside = strings[(begin >= first[strings]) & (end < last[strings])]
            repeated[begin + 1, inside] = 1
        change = np.diff(repeated, axis=0).T
        (which, opens), (_, shuts) = np.nonzero(change == 1), np.nonzero(change == -1)
        starts = places[which] - left + opens
        ends = places[which] - left + shuts - 1 + length
        yield pa.record_batch([pa.array(doc_ids[which]), pa.array(versions[which]), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["doc_id", "version", "start", "end"])

    return docs.join(edges, _ROW).select(*_ROW, "text", "edges").mapInArrow(cut, "gram binary, doc_id long, version long, place int, string binary").groupBy(
        F.pmod(F.xxhash64("gram"), F.lit(calls)).alias("call")
    ).applyInArrow(sort, "doc_id long, version long, start int, end int")


def remove_repeats(docs: DataFrame, length: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Cut every byte that a repeated passage of ``length`` bytes covers.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes`` (of the
    whole text in UTF-8), ``kept`` (the remaining bytes) and ``removed``, an array
    of the cut runs (``start``, ``length``), then the columns of ``docs`` that
    ``carry`` names. All passages are judged on the texts as
    they come, and never reach across documents; the first of equal ones, by
    ``doc_id`` and then place, stays. Null texts are empty. Texts without an id are
    kept whole. Where rows share an id, passages at the same place are equally early,
    and neither is cut for the other; so a row given twice stays twice.
    """
    carried = [docs[c].alias(f"carried_{i}") for i, c in enumerate(carry)]
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carried)
    whole = whole.withColumn("version", F.xxhash64("text"))
    known = whole.where("doc_id IS NOT NULL").select(*_ROW, "text")
    anchors = _anchor_rows(known, length)
    same = Window.partitionBy("gram", "around").orderBy("doc_id", "place")
    alike = Window.partitionBy("gram")
    matched = (
        anchors.where("place >= 0")
        .repartition("gram")
        .withColumn("repeats", F.rank().over(same) > 1)
        .withColumn("varies", F.min("around").over(alike) < F.max("around").over(alike))
        .where("repeats OR varies")
        .select(*_ROW, "place", "repeats")
    )
    # -1 marks whole copies among the repeats
    per_doc = stored(
        matched.unionByName(anchors.where("place < 0").select(*_ROW, "place", F.lit(True).alias("repeats")))
        .groupBy(*_ROW)
        .agg(F.collect_set(F.when(F.col("repeats"), F.col("place"))).alias("repeats"), F.collect_set(F.when(~F.col("repeats"), F.col("place"))).alias("edges"))
    )
    ranges = stored(_edge_repeats(known, per_doc.where(F.size("edges") > 0).select(*_ROW, "edges"), length))
    edge_ranges = ranges.groupBy(*_ROW).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    marks = per_doc.select(*_ROW, "repeats").join(edge_ranges, _ROW, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                part = batch.slice(at, 256)
                for doc_id, text, repeats, starts, ends in zip(*(c.to_pylist() for c in part.columns[:5])):
                    data = text_bytes(text)
                    opens, shuts = np.array(starts or [], np.int64), np.array(ends or [], np.int64)
                    places = np.array(repeats or [], np.int64)
                    if (places == -1).any():
                        opens, shuts = np.zeros(1, np.int64), np.array([len(data)])
                    elif len(places):
                        opens = np.append(opens, np.maximum(places - (length - _GRAM), 0))
                        shuts = np.append(shuts, places + length)
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, np.minimum(opens, len(data)), 1)
                    np.add.at(depth, np.minimum(shuts, len(data)), -1)
                    covered = np.cumsum(depth)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
                    runs = [{"start": a, "length": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
                    rows.append((doc_id, len(data), data[~covered].tobytes(), runs))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))]
                columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)]
                yield pa.record_batch([*columns, *part.columns[5:]], names=[f.name for f in schema])

    schema = T.StructType.fromDDL("doc_id long, n_bytes long, kept binary, removed array<struct<start:long,length:long>>")
    for i, name in enumerate(carry):
        schema = schema.add(f"carried_{i}", docs.schema[name].dataType)
    marked = whole.join(marks, _ROW, "left")
    return marked.select("doc_id", "text", "repeats", "starts", "ends", *[f"carried_{i}" for i in range(len(carry))]).mapInArrow(cut, schema).toDF(
        "doc_id", "n_bytes", "kept", "removed", *carry
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored document loses to passages that stand earlier, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
