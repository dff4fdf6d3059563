"""Array helpers for text: chunks of concatenated bytes and hashes of any of their slices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes; a longer text stands alone."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > limit:
            yield first, i
            first, held = i, 0
        held += len(t)
    if first < len(texts):
        yield first, len(texts)


class Slices:
    """Hashes of arbitrary slices of one byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        self.back = np.full(len(data) + 1, INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def plain(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unmixed hashes: good for short slices, and only in their high bits."""
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.plain(starts, ends))

    def grams(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes at each position that has so many."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[:-width])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]
