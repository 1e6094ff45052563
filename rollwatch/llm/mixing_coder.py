"""A range coder for token ids whose probabilities adapt by context mixing.

Three predictions are mixed for every id: how often it has come up (order 0), and the ids that
last followed the previous one (order 1) and the previous two (order 2). How much the two
followers count is itself learnt, from how often followers as reliable as these were right. All
arithmetic is on integers, so that reading repeats exactly what writing did.

A block is cut into lanes of equal length which share one model and are coded side by side, one
id of every lane per step, so that each step is a few numpy operations. Every lane has its own
range coder: 64-bit low and range, with 32-bit words moved out whenever the range falls below
2**32. Blocks start from an empty model and carry a CRC-32 of their ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
LANE_IDS = 64  # at least so many ids in a lane, or its own first and last word weigh too much
SCALE = 20  # order-0 frequencies sum to 2**SCALE
TOTAL = 26  # all frequencies sum to 2**TOTAL
HASH = 17
REFRESH = 16
TRUST = np.array([0, 0, 1, 2, 1, 2, 3, 3])  # the next reliability after a miss, and after a hit
HEADER = struct.Struct("<4sIIIII")
MAGIC = b"MXR1"
WORD = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


class Model:
    """The shared state of a block's lanes."""

    def __init__(self, size: int, lanes: int):
        self.counts = np.ones(size, np.int64)
        self.recent: list[np.ndarray] = []
        self.step = 0
        self.last = np.zeros((2, lanes), np.int64)
        # For each context the id expected next times four, plus how reliable it has been (0 to 3).
        self.next = [np.zeros(size, np.int64), np.zeros(1 << HASH, np.int64)]
        self.right = np.ones((2, 32), np.int64)
        self.seen = np.full(32, 4, np.int64)
        self._spread()

    def _spread(self) -> None:
        total = np.concatenate(([0], np.cumsum(self.counts)))
        room = (1 << SCALE) - len(self.counts)
        self.cumulative = np.arange(len(total)) + total * room // total[-1]
        self.owner = None

    def predict(self) -> None:
        """Set the expected ids and the three shares of the next step."""
        older, newer = self.last
        self.at = [newer, ((older * 0x9E3779B1 + newer) * 0x85EBCA6B & 0xFFFFFFFF) >> (32 - HASH)]
        expected = [self.next[0][self.at[0]], self.next[1][self.at[1]]]
        self.first, self.second = expected[0] >> 2, expected[1] >> 2
        self.sure = [expected[0] & 3, expected[1] & 3]
        self.bucket = self.sure[1] * 8 + self.sure[0] * 2 + (self.first == self.second)
        room = (1 << TOTAL) - (1 << (SCALE + 1))
        shares = room * self.right // self.seen
        self.share1, self.share2 = shares[0][self.bucket], shares[1][self.bucket]
        self.share0 = (1 << TOTAL) - self.share1 - self.share2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the frequencies of all smaller ids, and the ids' own frequencies."""
        self.hits = self.first == ids, self.second == ids
        base = self.cumulative[ids] * self.share0 >> SCALE
        own = (self.cumulative[ids + 1] * self.share0 >> SCALE) - base
        return (base + self.share1 * (self.first < ids) + self.share2 * (self.second < ids),
                own + self.share1 * self.hits[0] + self.share2 * self.hits[1])

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose frequency interval holds ``target``."""
        if self.owner is None:  # the id at every place of the order-0 frequencies
            self.owner = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.cumulative))
        swap = self.first < self.second
        low, high = np.where(swap, self.first, self.second), np.where(swap, self.second, self.first)
        at_low, at_high = np.where(swap, self.share1, self.share2), np.where(swap, self.share2, self.share1)
        base = lambda ids: self.cumulative[ids] * self.share0 >> SCALE
        past_low, past_high = target >= base(low + 1) + at_low, target - at_low >= base(high + 1) + at_high
        rest = target - np.where(past_low, at_low, 0) - np.where(past_low & past_high, at_high, 0)
        place = (((rest + 1) << SCALE) - 1) // self.share0
        found = self.owner[np.minimum(place, len(self.owner) - 1)].astype(np.int64)
        found = np.where(past_low & ~past_high & (target - at_low >= base(high)), high, found)
        return np.where(~past_low & (target >= base(low)), low, found)

    def update(self, ids: np.ndarray) -> None:
        """Learn from the ids whose intervals were taken last."""
        came = np.bincount(self.bucket * 4 + self.hits[0] * 2 + self.hits[1], minlength=128).reshape(32, 4)
        self.right[0] += came[:, 2]
        self.right[1] += came[:, 1] + came[:, 3]
        self.seen += came.sum(axis=1)
        for order, expected in enumerate((self.first, self.second)):
            hit, sure = self.hits[order], self.sure[order]
            kept = np.where(sure > 0, expected, ids)  # after a hit both are the same
            self.next[order][self.at[order]] = kept * 4 + TRUST[hit * 4 + sure]
        self.last = self.last[1], ids
        self.recent.append(ids)
        self.step += 1
        if self.step % REFRESH == 0 or self.step & (self.step - 1) == 0 and self.step < REFRESH:
            self.counts += 16 * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            self._spread()


def _narrow(low, width, below, own):
    """The lanes' new low and range for a frequency interval."""
    unit = width >> np.uint64(TOTAL)
    return low + unit * below.astype(np.uint64), unit * own.astype(np.uint64)


def _shift(low, width):
    """Lanes whose range is used up, and the state after they have moved one word out.

    When the range crosses a word's border it is cut there, which costs a fraction of a bit.
    """
    full = width <= WORD
    crosses = full & ((low ^ (low + width - np.uint64(1))) > WORD)
    width = np.where(crosses, (~low + np.uint64(1)) & WORD, width)
    return full, np.where(full, low << HALF, low), np.where(full, width << HALF, width)


def encode(ids: np.ndarray) -> bytes:
    """One block from a sequence of ids below 2**19."""
    ids = np.ascontiguousarray(ids, np.int64)
    size = int(ids.max(initial=0)) + 1
    if size > 1 << (SCALE - 1) or (len(ids) and ids.min() < 0):
        raise ValueError("ids must lie between 0 and 2**19")
    lanes = max(1, min(LANES, len(ids) // LANE_IDS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = Model(size, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    words, moved = np.zeros((steps + 1, lanes), "<u4"), np.ones((steps + 1, lanes), bool)
    for step, now in enumerate(grid):
        model.predict()
        low, width = _narrow(low, width, *model.interval(now))
        words[step] = low >> HALF
        moved[step], low, width = _shift(low, width)
        model.update(now)
    # The first multiple of 2**32 from low on lies inside the last range.
    words[steps] = (low + WORD) >> HALF
    head = HEADER.pack(MAGIC, len(ids), size, lanes, steps, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + moved.sum(axis=0).astype("<u4").tobytes() + words.T[moved.T].tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError when it is damaged."""
    magic, count, size, lanes, steps, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    lengths = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=HEADER.size + 4 * lanes), [0]).astype(np.uint64)
    end = np.cumsum(lengths)
    at = end - lengths
    if end[-1] != len(words) - 1:
        raise ValueError("a block of token ids is cut short")

    def following(lanes_in):
        word = np.where(at < end, words[np.minimum(at, len(words) - 1)], 0)
        at[lanes_in] += 1
        return word.astype(np.uint64)

    every = np.ones(lanes, bool)
    code = following(every) << HALF
    code |= following(every)
    model = Model(size, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    grid = np.zeros((steps, lanes), np.int64)
    top = (1 << TOTAL) - 1
    for step in range(steps):
        model.predict()
        target = np.minimum((code - low) // (width >> np.uint64(TOTAL)), np.uint64(top)).astype(np.int64)
        now = grid[step] = np.minimum(model.find(target), size - 1)
        low, width = _narrow(low, width, *model.interval(now))
        full, low, width = _shift(low, width)
        code = np.where(full, code << HALF | following(full), code)
        model.update(now)
    ids = grid.T.reshape(-1)[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the checksum of a block of token ids is wrong")
    return ids
