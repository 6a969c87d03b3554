"""Vectorised hashing of words and byte windows in batches of texts.

Texts stay UTF-8 bytes in one buffer, so a whole batch is hashed with a few
array operations instead of a loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a single longer text is hashed as a whole.
SLICE_BYTES = 1 << 18
#: Odd, so that its powers modulo 2**64 have inverses.
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = tuple(b"\t\n\x0b\x0c\r ")


@dataclass
class Texts:
    """Consecutive texts of a batch: rows ``first`` on, text i at bytes offsets[i]:offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of texts of about ``limit`` bytes; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield Texts(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``length`` positions."""
    return _powers(max(SLICE_BYTES * 2, 1 << max(length, 1).bit_length()))


@lru_cache(4)
def byte_values(lower: bool) -> np.ndarray:
    """A fixed random number for every byte; with ``lower``, A-Z count as a-z."""
    values = np.random.RandomState(20).randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2)
    values += np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of the bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(lower)[data] * powers(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of bytes starts[i]:ends[i], equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(texts: Texts, separators: tuple[int, ...] = WHITE_SPACE,
          lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and the number of words before each text (and in all)."""
    is_space = np.zeros(256, bool)
    is_space[list(separators)] = True
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(is_space[texts.data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    # A text's end also ends its last word, even where the next text goes on with a letter.
    cuts = texts.offsets[1:-1]
    touching = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    starts, ends = (np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1]))
    if len(touching):
        starts, ends = np.sort(np.concatenate([starts, touching])), np.sort(np.concatenate([ends, touching]))
    hashes = span_hashes(prefix_sums(texts.data, lower), starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, texts.offsets)
