"""Vectorised text handling for Arrow tasks: word boundaries and 64-bit rolling hashes over a batch's UTF-8 buffer.

A column of texts is one byte buffer with offsets, so words, word hashes and n-gram hashes of
a whole batch come from a few NumPy passes instead of a Python loop per word. Hashes are
polynomials over a random byte table modulo 2**64, finished with an avalanche step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_GAP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: White space of the word patterns: the space and the characters tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_LOWER_CODES = _BYTE_CODES[LOWER]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False


class Words(NamedTuple):
    """Words of a batch in reading order; words ``first[i]`` to ``first[i + 1]`` belong to row ``i``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_KEPT_POWERS = (1 << 20) + (1 << 16)
_POWERS = {_MULTIPLIER: _powers(_MULTIPLIER, 1), _INVERSE: _powers(_INVERSE, 1)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64; a usual batch's are kept between calls, longer ones aren't."""
    if n > _KEPT_POWERS:
        return _powers(base, n)
    if len(_POWERS[base]) < n:
        _POWERS[base] = _powers(base, _KEPT_POWERS)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the row offsets into them; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, so that working arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + 1, max_bytes), side="left"))
        cuts = np.unique(np.concatenate([[0], cuts[cuts < batch.num_rows], [batch.num_rows]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, ...]:
    """First word of each row, and each word's start and end byte; a word never spans two rows."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(is_word, data, out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    here, before = inside[1:], inside[:-1]
    start = np.flatnonzero(here & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~here))
    return np.searchsorted(start, offsets), start, end


def prefix_hashes(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running polynomial sums of the bytes, A-Z counted as a-z if ``fold_case``; see :func:`span_hashes`."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = _LOWER_CODES if fold_case else _BYTE_CODES
    np.cumsum(codes[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def gram_buckets(sums: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hash bucket (``bits`` wide) of the ``size`` bytes from each position on."""
    n = len(sums) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = sums[size:] - sums[:n]
    out *= powers(_INVERSE, n)
    return out >> np.uint64(64 - bits)


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, equal for equal (lower-cased) bytes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def hashed_words(column: pa.Array) -> Words:
    """Words (runs without white space, A-Z lower-cased) of a text column with their hashes."""
    data, offsets = text_bytes(column)
    first, start, end = find_words(data, offsets)
    return Words(first, start, end, span_hashes(prefix_hashes(data), start, end))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (order matters)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _GAP
        out += hashes[k : k + n]
    return mix(out)


def rows_of(first: np.ndarray) -> np.ndarray:
    """Row index of every item, from the rows' first items."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
