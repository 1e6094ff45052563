"""Word shingle sets and MinHash keys of texts, with numpy."""

from __future__ import annotations

import math

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER[65:91] += np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of a run of texts, and where each text's words begin and end.

    Words are separated by ASCII white space; A to Z count as a to z. The hash is a polynomial
    of the word's bytes, taken from running sums over the whole run.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    powers = np.full(len(data), BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LOWER[data] * powers[::-1], out=total[1:])
    # Dividing by the power at the word's end makes the hash independent of its place.
    inverse = np.uint64(pow(int(BASE), -1, 2 ** 64))
    undo = np.full(len(data), inverse, np.uint64)
    undo[0] = 1
    np.multiply.accumulate(undo, out=undo)
    hashes = (total[ends] - total[starts]) * undo[len(data) - ends]
    return mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``k``-word shingles.

    A text with fewer words is one shingle; without words its set is empty.
    """
    words, at = word_hashes(data, offsets)
    factors = mixed(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for i, factor in enumerate(factors):
        rolled += words[i:i + len(rolled)] * factor
    rolled = mixed(rolled)
    sets = []
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= k:
            sets.append(np.unique(rolled[start:end - k + 1]))
        else:
            short = words[start:end]
            sets.append(mixed(np.array([(short * factors[:len(short)]).sum() + np.uint64(len(short))], np.uint64))
                        if len(short) else short)
    return sets


class Forest:
    """MinHash values of a set: one region key per tree, and a short sketch.

    A tree's key is that of its first ``depth`` values. Depth and number of trees follow from
    ``percent``: the deepest trees of which ``VALUES`` hold enough that two sets with that overlap
    share no key in at most ``LOSS`` of all cases. The sketch has four bits of each value; the
    share of equal fours estimates the overlap.
    """

    VALUES = 256
    LOSS = 2e-7

    def __init__(self, percent: int):
        self.depth, self.trees = 1, self.VALUES
        for depth in range(1, 17):
            alike = (percent / 100) ** depth
            trees = math.ceil(math.log(self.LOSS) / math.log1p(-alike)) if alike < 1 else 1
            if trees * depth <= self.VALUES:
                self.depth, self.trees = depth, trees
        draws = mixed(np.arange(2 * self.VALUES, dtype=np.uint64) + np.uint64(12345)).astype(np.uint32)
        self.flip, self.factor = draws[::2, None], draws[1::2, None] | np.uint32(1)

    def values(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.flip), 2 ** 32 - 1, np.uint32)
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(small), 1024):
            least = np.minimum(least, ((small[i:i + 1024] ^ self.flip) * self.factor).min(axis=1))
        return least.astype(np.uint64)

    def keys(self, values: np.ndarray) -> np.ndarray:
        """One key for every tree."""
        values = values[:self.trees * self.depth].reshape(self.trees, self.depth)
        key = mixed(np.arange(1, self.trees + 1, dtype=np.uint64))
        for level in range(self.depth):
            key = mixed(key * BASE + values[:, level])
        return key.view(np.int64)

    def sketch(self, values: np.ndarray) -> np.ndarray:
        """Four bits of each value, in 64-bit words of 16 values."""
        bits = mixed(values) & np.uint64(15)
        shifts = np.arange(0, 64, 4, dtype=np.uint64)
        return np.bitwise_or.reduce(bits.reshape(-1, 16) << shifts, axis=1).view(np.int64)
