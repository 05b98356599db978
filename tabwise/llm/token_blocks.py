"""Token ids of a corpus in compressed blocks that decode independently.

Documents follow each other by id, and their token ids are coded by a static
range asymmetric numeral system: one table of frequencies, counted over the
whole corpus, serves all blocks. A block is coded by many interleaved states,
which numpy moves together. Every few tens of thousands of ids it keeps its
states and its place in the coded words, with a checksum of the ids up to the
next such checkpoint, so a reader can start there and can tell a damaged part.

The files are Parquet tables: ``blocks``, one row for each block with the
documents it touches, ``symbols``, the frequencies, and ``ranges``, the first
id of each range of documents. Spark writes them whole or not at all.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.storage import stored
from tabwise.session import checkpoint_dir, read_table

BLOCK_TOKENS = 1 << 18
LANES = 512
CHECKPOINT_STEPS = 128  # ids between checkpoints: this many for each lane
_LOWEST = np.uint64(1 << 31)  # states stay at or above it
_WORD = np.uint64(32)

BLOCKS = (
    "part int, start long, n_tokens int, lanes int, states binary, word_offsets array<int>, checksums array<long>, "
    "words binary, doc_ids array<long>, doc_starts array<long>, doc_tokens array<long>"
)


# ------------------------------------------------------------------ coding of one block
@dataclass(frozen=True)
class Frequencies:
    """Shares of the symbols in ``2**bits``, in ascending order of symbols."""

    symbols: np.ndarray
    shares: np.ndarray
    bits: int

    @staticmethod
    def of_counts(symbols: np.ndarray, counts: np.ndarray) -> "Frequencies":
        """Every symbol that occurs gets a share of at least 1."""
        bits = max(12, len(symbols).bit_length() + 4)
        shares = 1 + (counts / counts.sum() * ((1 << bits) - len(symbols))).astype(np.int64)
        shares[np.argmax(shares)] += (1 << bits) - shares.sum()
        return Frequencies(symbols, shares, bits)

    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.shares) - self.shares

    def slots(self) -> np.ndarray:
        """The place of the symbol that each slot belongs to."""
        return np.repeat(np.arange(len(self.shares)), self.shares)


@dataclass(frozen=True)
class Coded:
    """``states`` and ``word_offsets`` have one row or item for each checkpoint."""

    n_tokens: int
    states: np.ndarray
    word_offsets: np.ndarray
    checksums: list[int]
    words: np.ndarray


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode(ids: np.ndarray, table: Frequencies) -> Coded:
    """Code ``ids`` backwards, so that they come out forwards."""
    lanes, every = min(LANES, len(ids)), CHECKPOINT_STEPS
    place = np.searchsorted(table.symbols, ids)
    share, first = table.shares[place].astype(np.uint64), table.first_slots()[place].astype(np.uint64)
    full = share << np.uint64(63 - table.bits)  # a state from here on must give up a word first
    states, bits = np.full(lanes, _LOWEST), np.uint64(table.bits)
    words, kept = [], []
    for step in range((len(ids) - 1) // lanes, -1, -1):
        at = slice(step * lanes, min((step + 1) * lanes, len(ids)))
        now = states[: at.stop - at.start]
        over = now >= full[at]
        words.append(now[over].astype(np.uint32))
        now = np.where(over, now >> _WORD, now)
        turns, rest = np.divmod(now, share[at])
        states[: len(now)] = (turns << bits) + rest + first[at]
        if step % every == 0:
            kept.append((states.copy(), len(words)))
    total = sum(len(w) for w in words)
    ends = np.cumsum([0, *map(len, words)])
    checks = [_checksum(ids[i : i + every * lanes]) for i in range(0, len(ids), every * lanes)]
    offsets = np.array([total - ends[n] for _, n in reversed(kept)])
    return Coded(len(ids), np.stack([s for s, _ in reversed(kept)]), offsets, checks, np.concatenate(words[::-1]))


def decode(coded: Coded, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids between two checkpoints; all of them by default.

    Raises ``ValueError`` where a part differs from its checksum.
    """
    lanes, slots, first_slots = coded.states.shape[1], _slots(table), table.first_slots().astype(np.uint64)
    shares, bits, mask = table.shares.astype(np.uint64), np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    span, parts = CHECKPOINT_STEPS * lanes, []
    for number in range(first, len(coded.states) if last is None else last):
        states, word = coded.states[number].copy(), int(coded.word_offsets[number])
        out = np.empty(min(span, coded.n_tokens - number * span), np.int64)
        for start in range(0, len(out), lanes):
            now = states[: min(lanes, len(out) - start)]
            slot = now & mask
            place = slots[slot]
            out[start : start + len(now)] = place
            now = shares[place] * (now >> bits) + slot - first_slots[place]
            low = np.flatnonzero(now < _LOWEST)
            read = coded.words[word : word + len(low)]
            if len(read) < len(low):
                raise ValueError(f"part {number} of a token block ends early")
            now[low] = (now[low] << _WORD) | read
            word += len(low)
            states[: len(now)] = now
        ids = table.symbols[out]
        if _checksum(ids) != coded.checksums[number]:
            raise ValueError(f"part {number} of a token block differs from its checksum")
        parts.append(ids)
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


_last_slots: list = [None, None]


def _slots(table: Frequencies) -> np.ndarray:
    if _last_slots[0] is not table:
        _last_slots[:] = table, table.slots()
    return _last_slots[1]


# ------------------------------------------------------------------ checksums of joined pieces
def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo that of CRC-32, lowest powers in the highest bits."""
    out = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            out ^= b
        b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
    return out


@lru_cache(maxsize=4096)
def _shift(n_bytes: int) -> int:
    power, out = 1 << 23, 1 << 31  # x**8 and 1
    while n_bytes:
        if n_bytes & 1:
            out = _times(out, power)
        power, n_bytes = _times(power, power), n_bytes >> 1
    return out


def crc32_before(crc: int, n_bytes: int) -> int:
    """What a piece with this CRC-32 adds (by exclusive or) to that of a text in which ``n_bytes`` follow it."""
    return _times(_shift(n_bytes), crc) if n_bytes else crc


# ------------------------------------------------------------------ tables
@dataclass(frozen=True)
class _Pieces:
    """Ids of several strings, one after the other."""

    ids: np.ndarray
    lengths: np.ndarray

    def take(self, index: np.ndarray) -> "_Pieces":
        """The strings at the places ``index``."""
        lengths = self.lengths[index]
        starts = (np.cumsum(self.lengths) - self.lengths)[index]
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        at += np.arange(len(at))
        return _Pieces(self.ids[at], lengths)


class WordTokenizer:
    """Ids of whole texts from a vocabulary whose tokens never reach across white space.

    The ids of a text are then those of its words in turn, and each distinct word of
    the given texts goes through the tokenizer once. Most words are Latin letters with
    or without punctuation behind them. The vocabulary keeps the two apart and ignores
    case, so all forms of such a word share the ids of its letters, which need neither
    normalising nor splitting.
    """

    TEXTS_AT_ONCE = 1 << 24  # bytes of texts that share their distinct words
    WORDS_AT_ONCE = 1 << 18  # words whose ids are put together at once
    # Latin letters that have one lower-case letter and are the same in every normal form
    LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
    WORD = f"^(?P<letters>[{LETTERS}]+)(?P<rest>[!-/:-@\\[-`{{-~]*)$"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import AddedToken, Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.tokenizer.model)
        by_line = pre_tokenizers.CharDelimiterSplit("\n")
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([by_line, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # between words, which never hold a line break, it marks where the next one starts
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.marker = self.tokenizer.token_to_id("\n")

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for null."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // self.TEXTS_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(bounds, bounds[1:]) for ids in self._encode_together(texts.slice(a, b - a))]

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known, index = self._distinct_words(words.dictionary), words.indices.to_numpy()
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        group = ends // self.WORDS_AT_ONCE
        first = 0
        for part in np.split(ends, np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                found = known.take(index[first : part[-1]])
                stops = 4 * np.append(0, np.cumsum(found.lengths))[np.append(first, part) - first]
                data, first = found.ids.tobytes(), part[-1]
                yield from (data[a:b] for a, b in zip(stops.tolist(), stops[1:].tolist()))

    def _distinct_words(self, words: pa.Array) -> _Pieces:
        """The ids of each word: those of its letters, if it starts with these only, and of the rest."""
        letters, rest = pc.extract_regex(words, self.WORD).flatten()
        letters = pc.utf8_lower(letters).dictionary_encode()
        rest = pc.coalesce(rest, words).dictionary_encode()
        pieces = [_Pieces(np.zeros(0, "<u4"), np.zeros(1, np.int64)), self._letter_ids(letters.dictionary), self._any_ids(rest.dictionary)]
        both = _Pieces(*[np.concatenate(c) for c in zip(*[(p.ids, p.lengths) for p in pieces])])
        first = pc.fill_null(letters.indices, -1).to_numpy() + 1
        pairs = both.take(np.stack([first, rest.indices.to_numpy() + len(letters.dictionary) + 1], axis=1).ravel())
        return _Pieces(pairs.ids, pairs.lengths.reshape(-1, 2).sum(axis=1))

    def _letter_ids(self, words: pa.Array) -> _Pieces:
        """The ids of ``words`` of lower-case Latin letters."""
        ids = np.array(self.letters.encode_batch_fast(["\n".join(words.to_pylist())], add_special_tokens=False)[0].ids, "<u4")
        return _Pieces(ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))

    def _any_ids(self, words: pa.Array) -> _Pieces:
        if not len(words):
            return _Pieces(np.zeros(0, "<u4"), np.zeros(0, np.int64))
        ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(words.to_pylist())], add_special_tokens=False)[0].ids, "<u4")
        marked = ids == self.marker
        return _Pieces(ids[~marked], np.diff(np.flatnonzero(np.append(marked, True)), prepend=-1) - 1)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def document_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of each document's whole text and ``end_id``.

    Ids are little-endian numbers of ``width`` bytes: 2 where all of a document's fit, else 4.
    """

    def narrow(ids: bytes) -> tuple[bytes, int]:
        wide = np.frombuffer(ids, "<u4")
        return (wide.astype("<u2").tobytes(), 2) if wide.max() < 1 << 16 else (ids, 4)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            if batch.num_rows:
                ids, widths = zip(*[narrow(i + end) for i in tokenizer.encode(batch.column(1))])
                yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(widths, pa.int32())], names=["doc_id", "ids", "width"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenise, "doc_id long, ids binary, width int")


def _count_ids(tokens: DataFrame) -> DataFrame:
    """``id`` and ``n`` of every id that occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            for width in (2, 4):
                ids = np.frombuffer(b"".join([i for i, w in rows if w == width]), f"<u{width}")
                found = np.bincount(ids, minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        ids = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(ids), pa.array(totals[ids])], names=["id", "n"])

    return tokens.select("ids", "width").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_blocks(tokens: DataFrame, path: str) -> None:
    """Write ``tokens``, as :func:`document_tokens` gives them, as coded blocks.

    Documents are ordered by id, null ids first; rows that share an id follow
    each other in the order of their ids. Ranges of documents are coded in
    parallel, also where one id has very many rows. Only the counts of the
    vocabulary's ids reach the driver.
    """
    spark = tokens.sparkSession
    fixed = stored(tokens.withColumn("tie", F.xxhash64("ids")))
    counts = _count_ids(fixed).orderBy("id").toPandas()
    table = Frequencies.of_counts(counts["id"].to_numpy(), counts["n"].to_numpy()) if len(counts) else None
    shares = zip(table.symbols.tolist(), table.shares.tolist()) if table else []
    spark.createDataFrame(list(shares), "id long, share long").coalesce(1).write.parquet(f"{path}/symbols")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = None, 0, 0  # the open block's first id in its range, and how many it has
        pieces, docs = [], []
        for batch in batches:
            for part, doc_id, ids, width in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(ids, f"<u{width}")
                doc = (doc_id, start + held, len(ids))
                for piece in np.split(ids, range(BLOCK_TOKENS - held, len(ids), BLOCK_TOKENS)):
                    pieces.append(piece)
                    docs.append(doc)
                    held += len(piece)
                    if held == BLOCK_TOKENS:
                        yield _block_row(part, start, np.concatenate(pieces), docs, table)
                        start, held, pieces, docs = start + held, 0, [], []
        if held:
            yield _block_row(part, start, np.concatenate(pieces), docs, table)

    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie"), F.col("ids")]
    ranged = fixed.repartitionByRange(n_parts, *order[:2]).sortWithinPartitions(*order)
    ranged.select(F.spark_partition_id().alias("part"), "doc_id", "ids", "width").mapInArrow(code, BLOCKS).write.parquet(f"{path}/blocks")

    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_token")).write.parquet(f"{path}/ranges")


def _block_row(part: int, start: int, ids: np.ndarray, docs: list[tuple], table: Frequencies) -> pa.RecordBatch:
    coded = encode(ids, table)
    row = {
        "part": (part, pa.int32()),
        "start": (start, pa.int64()),
        "n_tokens": (len(ids), pa.int32()),
        "lanes": (coded.states.shape[1], pa.int32()),
        "states": (coded.states.astype("<u8").tobytes(), pa.binary()),
        "word_offsets": (coded.word_offsets.tolist(), pa.list_(pa.int32())),
        "checksums": (coded.checksums, pa.list_(pa.int64())),
        "words": (coded.words.astype("<u4").tobytes(), pa.binary()),
    }
    row |= {name: (list(values), pa.list_(pa.int64())) for name, values in zip(("doc_ids", "doc_starts", "doc_tokens"), zip(*docs))}
    return pa.record_batch([pa.array([value], kind) for value, kind in row.values()], names=list(row))


def _coded(row: dict) -> Coded:
    states = np.frombuffer(row["states"], "<u8").reshape(-1, row["lanes"])
    words = np.frombuffer(row["words"], "<u4").astype(np.uint64)
    return Coded(row["n_tokens"], states, np.array(row["word_offsets"]), row["checksums"], words)


def _read_frequencies(spark: SparkSession, path: str) -> Frequencies | None:
    rows = spark.read.parquet(f"{path}/symbols").orderBy("id").collect()  # at most one for each id of the vocabulary
    shares = np.array([r["share"] for r in rows], np.int64)
    return Frequencies(np.array([r["id"] for r in rows]), shares, int(shares.sum()).bit_length() - 1) if rows else None


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode all blocks under ``path`` and describe the documents in them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``. A document that spans blocks is put together from the
    checksums of its pieces, so no task needs all of its ids.
    """
    table = _read_frequencies(spark, path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            data = decode(_coded(row), table).astype("<u4").tobytes()
            begin, stop, out = row["start"], row["start"] + row["n_tokens"], []
            for doc_id, start, n in zip(row["doc_ids"], row["doc_starts"], row["doc_tokens"]):
                end = min(start + n, stop)
                crc = zlib.crc32(memoryview(data)[4 * (max(start, begin) - begin) : 4 * (end - begin)])
                out.append((row["part"], doc_id, start, n, crc32_before(crc, 4 * (start + n - end))))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["part", "doc_id", "first", "n_tokens", "crc"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    pieces = blocks.mapInArrow(describe, "part int, doc_id long, first long, n_tokens long, crc long")
    docs = pieces.groupBy("part", "first", "doc_id", "n_tokens").agg(F.bit_xor("crc").alias("ids_crc32"))
    ranges = spark.read.schema("part int, first_token long").parquet(f"{path}/ranges")
    return docs.join(F.broadcast(ranges), "part").select("doc_id", (F.col("first") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, start: int, n_tokens: int) -> DataFrame:
    """The ids from ``start`` on, as rows of ``first`` (place of the row's first id) and ``ids``.

    Only the blocks that hold them are read, and only from the checkpoint before ``start``.
    """
    table, stop = _read_frequencies(spark, path), start + n_tokens
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    ranges = spark.read.schema("part int, first_token long").parquet(f"{path}/ranges")
    first = F.col("start") + F.col("first_token")
    asked = blocks.join(F.broadcast(ranges), "part").withColumn("first", first).where((first < stop) & (first + F.col("n_tokens") > start))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            span = CHECKPOINT_STEPS * row["lanes"]
            skipped = max(0, start - row["first"]) // span
            ids = decode(_coded(row), table, skipped, -(-min(stop - row["first"], row["n_tokens"]) // span))
            begin = row["first"] + skipped * span
            ids = ids[max(0, start - begin) : stop - begin]
            yield pa.record_batch([pa.array([max(start, begin)]), pa.array([ids.tolist()], pa.list_(pa.int64()))], names=["first", "ids"])

    return asked.drop("doc_ids", "doc_starts", "doc_tokens").mapInArrow(cut, "first long, ids array<long>")


def document_token_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Encode every stored document, write the blocks and describe the documents as read back.

    Without a ``path`` the blocks go to a new folder beside the session's checkpoints.
    """
    path = path or f"{checkpoint_dir(spark)}/token-blocks-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(document_tokens(read_table(spark, folder, "documents"), tokenizer, end_id=2), path)
    return read_documents(spark, path)
