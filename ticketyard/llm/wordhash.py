"""Words of Arrow text columns as 64-bit hashes, computed in numpy over the
UTF-8 bytes without making Python strings.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z
count as a-z. Null texts count as empty. Equal words always get equal hashes;
different words collide with a probability of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text hashed at a time; the arrays for it take about 50 times as much memory.
SLICE_BYTES = 1 << 18
#: Text of a batch that a map over batches takes and returns at a time.
PORTION_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


#: A random number for each byte, and the same with A-Z as a-z.
EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its values; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `limit` bytes; a longer text comes alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in batches of about PORTION_BYTES of `text`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        for first, last in slices(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), PORTION_BYTES):
            yield batch.slice(first, last - first)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text the number of words
    before it (with the total at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    power, inverse = powers(1 << max(SLICE_BYTES.bit_length() - 1, n.bit_length()))
    space = _SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    inside = ~space
    begins = np.flatnonzero(inside & (cut[:-1] | np.concatenate(([True], space[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | np.concatenate((space[1:], [True])))) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_FOLDED[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
    return hashes, np.searchsorted(begins, offsets)
