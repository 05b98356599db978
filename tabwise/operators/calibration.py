"""Rising least-squares fits of shares, for groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.operators.joins import join_lookup
from tabwise.operators.ranking import ordered_slices
from tabwise.session import reliable_checkpoint


def pooled(hits: Iterable[int], n: Iterable[int]) -> list[tuple[int, int, int]]:
    """Neighbouring steps pooled until the share of hits rises from block to block.

    Each block has its hits, its size and its number of steps. Shares are compared
    in whole numbers, so rounding never joins or parts two blocks.
    """
    blocks: list[tuple[int, int, int]] = []
    for h, size in zip(hits, n):
        steps = 1
        while blocks and blocks[-1][0] * size >= h * blocks[-1][1]:
            before = blocks.pop()
            h, size, steps = h + before[0], size + before[1], steps + before[2]
        blocks.append((h, size, steps))
    return blocks


def rising_fit(steps: DataFrame, keys: Sequence[str], by: str, hits: str, n: str, name: str = "fitted") -> DataFrame:
    """``steps`` with the best fit of ``hits`` / ``n`` that never falls as ``by`` rises.

    ``steps`` has one row for each group and value of ``by``. Steps are first
    pooled within each slice of a group. Pooled steps stay together in the whole
    group's fit, so one more pass over the slices' blocks completes it. Shares
    rise strictly between the blocks of a slice, and different fractions need
    growing denominators: N rows leave about N^(2/3) blocks at most, a million
    of a billion rows.
    """
    cut = ordered_slices(steps, keys, [F.col(by)])
    part = ["slice", *keys]
    types = {f.name: f.dataType.simpleString() for f in cut.schema}

    def pool_slice(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(by)
        blocks = pooled(rows[hits].to_pylist(), rows[n].to_pylist())
        number = np.repeat(np.arange(len(blocks)), [b[2] for b in blocks])
        return rows.append_column("block", pa.array(number, pa.int64()))

    def pool_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("slice", "ascending"), ("block", "ascending")])
        blocks = pooled(rows["hits"].to_pylist(), rows["n"].to_pylist())
        fitted = np.repeat([b[0] / b[1] for b in blocks], [b[2] for b in blocks])
        return rows.select([*part, "block"]).append_column(name, pa.array(fitted, pa.float64()))

    columns = ", ".join(f"`{c}` {t}" for c, t in types.items())
    local = reliable_checkpoint(cut.groupBy(*part).applyInArrow(pool_slice, f"{columns}, block bigint"))
    blocks = local.groupBy(*part, "block").agg(F.sum(hits).alias("hits"), F.sum(n).alias("n"))
    named = ", ".join(f"`{c}` {types[c]}" for c in part)
    fits = blocks.groupBy(*keys).applyInArrow(pool_group, f"{named}, block bigint, `{name}` double")
    return join_lookup(local, fits, [*part, "block"], "inner").select(*steps.columns, name)
