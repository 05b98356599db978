"""Link embeddings that are nearly the same.

Random rotations turn a unit vector into sign bits. Runs of these bits are bands:
vectors that agree on a whole band meet. There, one vector's bits and the
other's exact rotation give an unbiased estimate of their cosine, once divided by
the stored inner product of the first vector with its own code; that factor also
bounds the error. Only pairs that may reach the threshold within the bound are
computed exactly, and a pair counts only in the first band that it agrees on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.llm.components import connected_components
from tabwise.llm.storage import stored
from tabwise.session import read_table

_ERROR_WIDTH = 4.0  # the bound, in standard deviations of an estimate
_PAIRS = 1 << 16  # pairs computed exactly at once


def _rotation(dims: int, number: int) -> np.ndarray:
    turned, upper = np.linalg.qr(np.random.default_rng([dims, number]).normal(size=(dims, dims)))
    return turned * np.sign(np.diag(upper))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def band_layout(rows: int, threshold: float, missed: float = 1e-6) -> tuple[int, int]:
    """Bits in a band and number of bands, for a share of ``missed`` links at the threshold.

    More rows need longer bands, or unrelated vectors would meet too often.
    """
    bits = max(8, math.ceil(math.log2(max(2, rows))) - 4)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def _pairs(groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, where ``groups`` is sorted."""
    for apart in range(1, len(groups)):
        first = np.flatnonzero(groups[apart:] == groups[:-apart])
        if not len(first):
            return
        for at in range(0, len(first), _PAIRS):
            yield first[at : at + _PAIRS], first[at : at + _PAIRS] + apart


def _links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within the groups of one size of vector: each vector's number of
    partners and the least id it reaches."""
    rows = rows.sort_values(["label", "band", "key", "low", "high"], ignore_index=True)
    groups = rows.groupby(["label", "band", "key", "low", "high"], sort=False).ngroup().to_numpy()
    shared = np.append(groups[1:] == groups[:-1], False)
    shared[1:] |= shared[:-1].copy()
    rows, groups = rows[shared], groups[shared]
    if rows.empty:
        return pd.DataFrame({"rep": [], "n_links": [], "least": []}, dtype="int64")
    ids, copies, band = rows["rep"].to_numpy(), rows["copies"].to_numpy(), rows["band"].to_numpy()
    half, crossed = rows["half"].to_numpy(), (rows["low"] < rows["high"]).to_numpy()
    bands, vectors = np.stack(rows["bands"].to_numpy()), _unit(rows["embedding"])
    dims = vectors.shape[1]
    turned = vectors @ _rotation(dims, 0)
    signs = np.where(turned >= 0, 1.0, -1.0) / math.sqrt(dims)
    factor = (signs * turned).sum(axis=1)
    error = _ERROR_WIDTH * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, dims - 1))
    first, second = [np.zeros(0, int)], [np.zeros(0, int)]
    for a, b in _pairs(groups):
        # a group made of two blocks compares across them only
        across = ~crossed[a] | (half[a] != half[b])
        a, b = a[across], b[across]
        estimate = np.einsum("ij,ij->i", signs[a], turned[b]) / factor[a]
        near = estimate + error[a] >= threshold
        a, b = a[near], b[near]
        met = bands[a] == bands[b]
        new = met.argmax(axis=1) == band[a]
        a, b = a[new], b[new]
        exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
        first.append(a[exact])
        second.append(b[exact])
    a, b = np.concatenate(first), np.concatenate(second)
    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    least = ids.copy()
    while True:
        before, low = least.copy(), np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        if (least == before).all():
            break
    linked = n_links > 0
    return pd.DataFrame({"rep": ids[linked], "n_links": n_links[linked].astype("int64"), "least": least[linked]})


def link_vectors(vectors: DataFrame, threshold: float = 0.98, group_rows: int = 2048) -> DataFrame:
    """Links of cosine ``threshold`` or more among vectors of equal ``label``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``,
    ``n_links`` (others linked directly) and ``component_id`` (the least id that
    links reach) for every row. Vectors that are null, empty, zero or not finite,
    and those without a label, link with nothing; neither do vectors of unequal
    length. One link in a million of those exactly at the threshold may be
    missed, far fewer above it; none below it is returned.

    Equal vectors are compared once. Where more than ``group_rows`` vectors agree
    on a band, they are split into blocks, and each pair of blocks is a group.
    """
    ok = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(ok & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select("vec_id", "label", "embedding")
    classes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    n_classes = classes.count()
    bits, n_bands = band_layout(n_classes, threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            embeddings = batch.column("embedding").to_pandas()
            keys = np.zeros((len(batch), n_bands), np.int64)
            lengths = embeddings.map(len).to_numpy()
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                units = _unit(embeddings.iloc[at])
                turns = -(-bits * n_bands // int(dims))
                # rotation 0 is left to the estimates
                signs = np.hstack([units @ _rotation(int(dims), i + 1) >= 0 for i in range(turns)])[:, : bits * n_bands]
                keys[at] = signs.reshape(len(at), n_bands, bits) @ powers
            yield batch.append_column("bands", pa.array(list(keys), pa.list_(pa.int64())))

    schema = T.StructType(list(classes.schema)).add("bands", T.ArrayType(T.LongType()))
    coded = classes.mapInArrow(encode, schema)
    dealt = coded.select("*", F.size("embedding").alias("dims"), F.posexplode("bands").alias("band", "key"))
    keys = ["label", "dims", "band", "key"]
    crowded = dealt.groupBy(*keys).count().where(F.col("count") > group_rows).select(*keys, F.ceil(F.col("count") / group_rows).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = dealt.join(crowded, keys, "left").select(
        "*", F.pmod(F.xxhash64("rep"), blocks).cast("int").alias("half"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    blocked = placed.select(
        *keys, "rep", "copies", "embedding", "bands", "half", F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high")
    )
    # many small groups share a call, so that calls have about the same size
    calls = max(1, n_classes * n_bands // (8 * group_rows))
    call = F.pmod(F.xxhash64(*keys, "low", "high"), F.lit(calls)).alias("call")
    found = stored(
        blocked.groupBy("dims", call).applyInPandas(lambda rows: _links(rows, threshold), "rep long, n_links long, least long")
    )
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("outside"))
    roots = connected_components(found.select("rep", "least")).select(F.col("node").alias("rep"), "component")
    linked = classes.join(counts, "rep", "left").join(roots, "rep", "left").select(
        "label", "embedding", "rep", (F.coalesce("outside", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    members = usable.join(linked, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(ok & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    return members.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the first of each group is kept."""
    linked = link_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
