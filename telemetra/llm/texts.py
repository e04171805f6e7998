"""Hashes of words and word sequences for whole Arrow columns of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All words of a batch are hashed at once: prefix sums
of a polynomial over the bytes give the hash of any span as one difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII bytes other than letters and digits: what lies between terms.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_BYTE_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """``base ** 0 ... base ** (count - 1)`` modulo 2 ** 64."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=total[1:])
    spans = (total[ends] - total[starts]) * _power(_INVERSE, len(codes) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


class Words(NamedTuple):
    """The words of a text column: bytes ``data[starts[k]:ends[k]]`` for word ``k``.

    Row ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; its text is
    ``data[rows[i]:rows[i + 1]]``.  A null text has no bytes.
    """

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(column: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """Locate all words of a text column at once; ``gaps`` marks the bytes between words."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~gaps[data]
    row_edge = np.zeros(len(data) + 1, bool)
    row_edge[offsets] = True
    open_before = np.concatenate([[False], inside])[:-1] & ~row_edge[:-1]
    open_after = np.concatenate([inside, [False]])[1:] & ~row_edge[1:]
    starts = np.flatnonzero(inside & ~open_before)
    ends = np.flatnonzero(inside & ~open_after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """One hash for each word; ``lower`` treats A-Z as a-z."""
    return _span_hashes((_LOWER_CODES if lower else _BYTE_CODES)[words.data], words.starts, words.ends)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each row's words begin and end."""
    words = find_words(column)
    return hash_words(words, lower), words.bounds


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``words[i:i + width]`` for every ``i`` where that many words are left."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - width + 1)
    return _span_hashes(words, starts, starts + width)
