"""Whole texts as byte arrays: what the numpy operators share.

Arrow batches arrive in executors as columns. ``text_blocks`` cuts a batch into blocks of
whole texts whose UTF-8 bytes lie in one array, so that temporary arrays stay small whatever
the batch holds. Only a single text longer than the limit makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Base of the polynomial hash (odd, so that it has an inverse modulo 2**64).
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes with ASCII capitals as small letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: The ASCII white space that parts words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


@dataclass
class Block:
    """Whole texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text ``i``, which is row
    ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int = 10_000) -> Iterator[Block]:
    """Blocks of at most ``rows`` texts over a string column; a null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + rows, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``h`` such that ``(h[b] - h[a]) * inverse[a]`` depends only on the bytes from a to b."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def words(block: Block, parts: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word, a longest run of bytes not marked in ``parts``."""
    inside = ~parts[block.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[block.offsets] = True
    opens, ends = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(block.offsets, start, side="right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sums = prefix_hashes(data)
    return mix((sums[end] - sums[start]) * powers(len(data) + 1)[1][start])


def shingles(hashes: np.ndarray, text: np.ndarray, size: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and hashes of the distinct shingles of ``size`` words of each text.

    A text with fewer words has one shingle, its whole sequence of words; one without words
    has none. Text ``i`` owns ``values[bounds[i]:bounds[i + 1]]``, in ascending order.
    """
    edges = np.searchsorted(text, np.arange(texts + 1))
    counts = np.diff(edges)
    rolled = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += hashes[k : k + len(rolled)] * _ORDER[k]
    rolled = mix(rolled)
    sets = []
    for first, n in zip(edges[:-1].tolist(), counts.tolist(), strict=True):
        if n >= size:
            own = np.sort(rolled[first : first + n - size + 1])
            keep = np.ones(len(own), dtype=bool)
            keep[1:] = own[1:] != own[:-1]
            sets.append(own[keep])
        elif n:
            whole = (hashes[first : first + n] * _ORDER[:n]).sum(dtype=np.uint64) + _ORDER[size + n]
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    bounds = np.zeros(texts + 1, dtype=np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return bounds, np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
