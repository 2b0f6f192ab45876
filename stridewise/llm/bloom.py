"""A pair of Bloom filters that together remember what was seen once and what was seen again.

Filters of separate tasks merge without losing a repeat: what both tasks saw
once has all its bits in both filters, and so in what the two have in common.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 16


class Bloom:
    """Two bits for each 64-bit hash in ``2 ** log_bits`` (at most 32)."""

    def __init__(self, log_bits: int, data: np.ndarray | None = None):
        self.mask = np.uint64((1 << log_bits) - 1)
        self.data = np.zeros(1 << max(0, log_bits - 3), np.uint8) if data is None else data

    def _bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.concatenate([hashes & self.mask, (hashes >> np.uint64(32)) & self.mask]).astype(np.int64)
        return places >> 3, np.uint8(1) << (places & 7).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        place, bit = self._bits(hashes)
        np.bitwise_or.at(self.data, place, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place, bit = self._bits(hashes)
        return ((self.data[place] & bit) > 0).reshape(2, -1).all(axis=0)


class SeenTwice:
    """The filters ``once`` and ``twice`` of the hashes added so far."""

    def __init__(self, log_bits: int):
        self.once, self.twice = Bloom(log_bits), Bloom(log_bits)

    def add(self, hashes: np.ndarray) -> None:
        hashes = np.sort(hashes)
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        distinct = hashes[new]
        self.twice.add(hashes[~new])
        self.twice.add(distinct[self.once.has(distinct)])
        self.once.add(distinct)


def first_longs(digests: pa.Array) -> np.ndarray:
    """The first 64 of the 128 bits of each digest."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::2]


def seen_twice(digests: DataFrame, log_bits: int) -> bytes:
    """Bits of the filter of all values that occur at least twice in the one column of 128-bit ``digests``.

    Tasks send their filters in compressed slices, which are merged slice by
    slice.  The driver gets ``2 ** log_bits`` bits, whatever the table's size;
    a filter that is too small for the table reports more values as repeated,
    never fewer.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(log_bits)
        for batch in batches:
            seen.add(first_longs(batch.column(0)))
        for k in range(0, len(seen.once.data), SLICE_BYTES):
            once, twice = seen.once.data[k : k + SLICE_BYTES], seen.twice.data[k : k + SLICE_BYTES]
            if once.any():
                yield pa.RecordBatch.from_pylist([{"start": k, "once": zlib.compress(once, 1), "twice": zlib.compress(twice, 1)}])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = np.uint8(0)
        for batch in batches:
            for part in batch.to_pylist():
                more, again = (np.frombuffer(zlib.decompress(part[k]), np.uint8) for k in ("once", "twice"))
                once, twice = once | more, twice | again | (once & more)
        yield pa.RecordBatch.from_pylist([{"start": key[0].as_py(), "twice": zlib.compress(twice.tobytes(), 1)}])

    parts = digests.mapInArrow(slices, "start long, once binary, twice binary").groupBy("start").applyInArrow(merge, "start long, twice binary")
    data = np.zeros(1 << max(0, log_bits - 3), np.uint8)
    for start, twice in parts.collect():
        part = np.frombuffer(zlib.decompress(twice), np.uint8)
        data[start : start + len(part)] = part
    return data.tobytes()
