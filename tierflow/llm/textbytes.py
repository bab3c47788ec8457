"""Vectorised work on Arrow columns of text: many documents at a time, as one run of UTF-8 bytes.

Arrow keeps a string column as one buffer of bytes with the offsets of its
rows. The functions here find and hash the words of all rows of a batch with
a few numpy passes over that buffer instead of a Python loop over words.
Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = np.array([0x20, *range(0x09, 0x0E)])
_UPPER = np.arange(0x41, 0x5B)


def _constants(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**64 - 1, n, dtype=np.uint64, endpoint=True) | np.uint64(1)


BYTE_CODES = _constants(256, 7)
RADIX = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """RADIX ** 0 .. n-1, modulo 2**64."""
    out = np.full(n, RADIX)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a finaliser of multiplies and shifts)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and the n + 1 offsets of its rows in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``max_bytes`` of text each; a longer text is a slice of its own."""
    for batch in batches:
        _, offs = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offs, offs[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@dataclass
class WordRule:
    """Which bytes make words. Bytes of non-ASCII characters always do; A-Z count as a-z."""

    codes: np.ndarray

    @classmethod
    def without(cls, separators: np.ndarray) -> WordRule:
        codes = BYTE_CODES.copy()
        codes[_UPPER] = codes[_UPPER + 32]
        codes[separators] = 0
        return cls(codes)


#: Words are what white space separates.
SPACED = WordRule.without(SPACE_BYTES)
#: Words are runs of letters and digits.
ALPHANUMERIC = WordRule.without(np.array([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    hashes: np.ndarray  # one per word, over all rows
    starts: np.ndarray  # byte position of each word in the buffer
    first: np.ndarray  # n + 1 positions: the words of row i are first[i]:first[i + 1]


def words(data: np.ndarray, offs: np.ndarray, rule: WordRule) -> Words:
    """Hash every word of every row; words never cross rows."""
    codes = rule.codes[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offs[:-1][offs[:-1] < offs[1:]]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offs)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, first)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        head = starts[0]
        place = np.concatenate([np.zeros(head, np.int64), np.arange(head, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    # Rows without words between two words are separators too, so each sum ends with its own word.
    codes *= powers(int(place.max()) + 1)[place]
    return Words(mix(np.add.reduceat(codes, starts)), starts, first)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of a row, and the row of each.

    A row of fewer words, but not none, has its whole sequence as its one run.
    """
    n_words = np.diff(first)
    n = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(np.int64))
    row = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[:-1][row]
    end = first[1:][row]
    out = np.zeros(len(row), np.uint64)
    for k in range(size):
        word = at + k
        there = word < end
        out = mix(out * RADIX + np.where(there, hashes[np.minimum(word, len(hashes) - 1)] if len(hashes) else 0, np.uint64(k + 1)))
    return out, row


def in_blocks(column: pa.Array, work: Callable[[pa.Array], pa.Array], max_bytes: int = 4 << 20) -> pa.Array:
    """Apply ``work`` to slices of a text column that hold about ``max_bytes`` each, so memory doesn't follow the batch."""
    batch = pa.record_batch([column], names=["text"])
    parts = [work(b.column("text")) for b in blocks(iter([batch]), "text", max_bytes)] or [work(column)]
    return pa.concat_arrays([p.combine_chunks() if isinstance(p, pa.ChunkedArray) else p for p in parts])
