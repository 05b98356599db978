"""Vectorised hashes of the words and byte strings of one text.

All of them come from running sums of a random number for each byte, scaled by
the powers of an odd multiplier, modulo 2**64: a substring's hash is the
difference of two sums, moved to power 0 by the multiplier's inverse.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD_CASE = np.arange(256, dtype=np.uint8)
_FOLD_CASE[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=64)  # lengths are powers of two, so all tables take twice the longest's memory
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power_table(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(12, (n - 1).bit_length()))[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; several times faster here than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_bytes(text: str | bytes | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for null."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return np.frombuffer(data, np.uint8)


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _FOLD_CASE[data]


def running_sums(data: np.ndarray) -> np.ndarray:
    """One sum more than there are bytes; see the module's note."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position that has so many."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    sums = running_sums(data)
    return mix((sums[length:] - sums[:-length]) * _power_table(_INVERSE, len(data) - length + 1))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each word, a run of bytes other than ASCII white space."""
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = running_sums(data)
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(text: str | bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, case folded.

    A shorter text has its whole sequence of words as its only run; one without
    words has none.
    """
    words = word_hashes(fold_case(text_bytes(text)))
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        total = total * np.uint64(_MULTIPLIER) + words[i : i + runs]
    return sorted_distinct(mix(total))
