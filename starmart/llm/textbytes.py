"""Vectorised word splitting and hashing over the UTF-8 bytes of an Arrow string column.

Texts are handled in blocks of about a megabyte, so memory does not depend on
how many documents a batch holds; a longer document forms a block of its own.
Hashes are 64-bit and the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)

# Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def row_key(id_column: str, text_column: str) -> Column:
    """Identifies a row by its id and text: a row given twice is the same document given twice."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets of the rows in the bytes); null counts as ''."""
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each row's words begin in those arrays (one entry more than rows)."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[offsets < len(data)]
    begins[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    ends[edge] = inside[edge]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def split_words(text: str | None) -> list[str]:
    """Words between white space (ASCII only), as :func:`words` finds them."""
    return [w.decode() for w in (text or "").encode().split()]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, step, np.uint64)]))
                     for step in (_STEP, _STEP_INVERSE))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span, from one running sum."""
    size = 1 << max(20, int(len(codes)).bit_length())
    powers, inverse = _powers(size)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=running[1:])
    return mixed((running[ends] - running[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTE_CODES[data], starts, ends)


def shingle_hashes(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a row, and where each row's runs begin.

    A row with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(first_word)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first_run = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], runs)
    ends = starts + np.repeat(np.minimum(counts, width), runs)
    return span_hashes(hashes, starts, ends), first_run
