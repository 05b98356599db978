"""Pack tokenised documents into training sequences of one length.

Only the histogram of piece lengths reaches the driver, so planning costs the
same for any corpus. The plan places lengths from the longest down, each into
the emptiest open pack that has room, and keeps counts of equal packs instead
of single ones. Pieces then find their place in it by their rank among the
pieces of their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.running import totals_before
from tabwise.llm.storage import stored
from tabwise.session import read_table

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The marker that stands for one id of its own wherever it occurs in a text.
END_OF_TEXT = "<|endoftext|>"
#: The id that closes every document.
SEPARATOR_ID = 0
_LONG = 100_000
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG)


@lru_cache(maxsize=2)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_text(encoding, text: str) -> np.ndarray:
    """The ids of a text, with one id for each marker.

    The splitter gives up on very long white space, so such a run is cut out as it
    would do it: whole at the end of a text, else without its last character.
    """
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= _LONG else ():
        stop = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"), encoding._encode_single_piece(text[run.start() : stop])]
        at = stop
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype("<u4")


def token_pieces(docs: DataFrame, ranks_path: str, window: int, keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``window`` ids: ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` and ``doc_tokens``; ``keep_ids`` adds the ids as little-endian
    32-bit ``token_ids``. A null text is empty and leaves the closing id alone.
    """
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64()}
    if keep_ids:
        kinds["token_ids"] = pa.binary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode_text(encoding, text.as_py() or ""), SEPARATOR_ID).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", token_ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def shortest_pack_first(histogram: dict[int, int], window: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs as (how many, the lengths in each) for ``histogram`` (length to count)."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(histogram, reverse=True):
        waiting = histogram[length]
        while waiting:
            used = min(open_packs, default=window)
            if used + length > window:
                open_packs.setdefault(length, []).append((waiting, (length,)))
                break
            packs, lengths = open_packs[used].pop()
            taken = min(packs, waiting)
            if packs > taken:
                open_packs[used].append((packs - taken, lengths))
            if not open_packs[used]:
                del open_packs[used]
            open_packs.setdefault(used + length, []).append((taken, (*lengths, length)))
            waiting -= taken
    return [pack for used in sorted(open_packs) for pack in open_packs[used]]


def _places(packs: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern: length, the ranks it takes (from, to), its first sequence and its offset."""
    out, ranked, sequence = [], Counter(), 0
    for count, lengths in packs:
        offset = 0
        for length in lengths:
            out.append((length, ranked[length], ranked[length] + count, sequence, offset))
            ranked[length] += count
            offset += length
        sequence += count
    return out


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``window``.

    Pieces of one length are ranked by ``doc_id`` and ``start``. The plan has at
    most a few places for each possible length, however many pieces there are,
    so it is broadcast.
    """
    spark = pieces.sparkSession
    ranked = totals_before(pieces.withColumn("one", F.lit(1)), ["length"], [F.col("doc_id"), F.col("start")], ["one"])
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        _places(shortest_pack_first(histogram, window)),
        "place_length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    fits = (F.col("length") == F.col("place_length")) & (F.col("before_one") >= F.col("first_rank")) & (F.col("before_one") < F.col("end_rank"))
    return ranked.join(F.broadcast(places), fits).select(
        *pieces.columns, (F.col("first_sequence") + F.col("before_one") - F.col("first_rank")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, ranks_path: str, window: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences of ``window`` ids.

    A document's ids end with the separator and are cut every ``window`` ids.
    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps. Empty
    and null texts give one id; repeated rows and null ids are packed like any.
    """
    # read twice below: for the histogram and for the ranks
    pieces = stored(token_pieces(docs, ranks_path, window, keep_ids))
    return pack_pieces(pieces, window)


def training_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every stored document packed into sequences of 1024 ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), ranks, 1024)
