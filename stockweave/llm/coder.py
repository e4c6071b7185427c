"""Adaptive context-mixing range coder for token ids.

A sequence is cut into blocks that are coded independently of each other, each
with a fresh model, and decoded ids are held against a checksum. Three
predictions share the coding interval of the next id:

* order 2: the id that last followed the two ids before,
* order 1: the id that last followed the id before,
* order 0: how often each id occurs in the whole sequence, a table that is kept
  beside the blocks.

The shares follow how often each prediction was right so far in the block. All
blocks of a call advance together, one id each per step, as numpy vectors.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
MAX_ID = 1 << 16
CONTEXTS = 512
_BITS = 24
_COUNT_BITS = 18  # the counts of order 0 add up to 1 << _COUNT_BITS
_LEAST = 1 << 20  # least share of the interval, of 1 << _BITS, for order 0
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def scaled_counts(ids: np.ndarray) -> np.ndarray:
    """How often each id occurs, scaled to a fixed sum; at least one each."""
    counts = np.bincount(ids)
    found = counts > 0
    scaled = found + counts * ((1 << _COUNT_BITS) - int(found.sum())) // len(ids)
    scaled[counts.argmax()] += (1 << _COUNT_BITS) - scaled.sum()
    return scaled


class _Model:
    """The predictions for the next id of every block, and their shares."""

    def __init__(self, blocks: int, counts: np.ndarray):
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.two, self.one = np.zeros(blocks * CONTEXTS, np.uint16), np.zeros(blocks * CONTEXTS, np.uint16)
        self.row = np.arange(blocks) * CONTEXTS
        self.hits_two, self.hits_one = np.ones(blocks, np.int64), np.ones(blocks, np.int64)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.seen = 16

    def predict(self) -> None:
        mixed = self.last * 40_503
        self.at_two = self.row + (mixed + self.before * 30_011 >> 4 & CONTEXTS - 1)
        self.at_one = self.row + (mixed >> 6 & CONTEXTS - 1)
        self.by_two, self.by_one = self.two[self.at_two], self.one[self.at_one]
        share = ((1 << _BITS) - _LEAST) // self.seen
        self.end_two = self.hits_two * share
        self.end_one = self.end_two + self.hits_one * share
        self.rest = (1 << _BITS) - self.end_one

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' parts of the interval."""
        self.is_two = self.by_two == ids
        self.is_one = (self.by_one == ids) & ~self.is_two
        start = self.end_one + (self.starts[ids] * self.rest >> _COUNT_BITS)
        end = self.end_one + (self.ends[ids] * self.rest >> _COUNT_BITS)
        np.copyto(start, self.end_two, where=self.is_one)
        np.copyto(end, self.end_one, where=self.is_one)
        np.copyto(start, 0, where=self.is_two)
        np.copyto(end, self.end_two, where=self.is_two)
        return start, end - start

    def find(self, point: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The ids whose parts of the interval hold ``point``; ``owners`` has
        the id of every count of order 0."""
        counted = ((np.maximum(point - self.end_one, 0) + 1 << _COUNT_BITS) - 1) // self.rest
        ids = owners[counted]
        np.copyto(ids, self.by_one, where=point < self.end_one)
        np.copyto(ids, self.by_two, where=point < self.end_two)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        self.two[self.at_two] = self.one[self.at_one] = ids
        self.hits_two += self.is_two
        self.hits_one += self.is_one
        self.before, self.last = self.last, ids
        self.seen += 1


class _Range:
    """Bounds of the coding intervals; whole 32-bit words leave at the top."""

    def __init__(self, blocks: int):
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Narrow to the given parts; returns the blocks whose top word is due."""
        unit = self.width >> np.uint64(_BITS)
        self.low += unit * start.astype(np.uint64)
        self.width = unit * width.astype(np.uint64)
        return np.flatnonzero(self.width <= _LOW)

    def shift(self, due: np.ndarray) -> np.ndarray:
        """Take the top words of the blocks ``due``. An interval that lies
        across a word boundary is cut there first."""
        low, width = self.low[due], self.width[due]
        across = (low ^ (low + width - np.uint64(1))) >> _WORD != 0
        width[across] = np.uint64(1 << 32) - (low[across] & _LOW)
        self.low[due], self.width[due] = low << _WORD, width << _WORD
        return low >> _WORD


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[tuple[int, int, bytes]]]:
    """The packed counts of a sequence of ids, and its blocks (number of ids,
    checksum, code)."""
    if not len(ids):
        return b"", []
    if ids.max() >= MAX_ID:
        raise ValueError(f"ids must be below {MAX_ID}")
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = min(BLOCK_IDS, len(ids))
    table = np.zeros(blocks * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    words, ends = np.zeros((blocks, steps + 2), "<u4"), np.zeros(blocks, np.int64)
    # What fills up the last block must have a count too.
    counts = scaled_counts(table.ravel())
    model, bounds = _Model(blocks, counts), _Range(blocks)
    for step in table:
        model.predict()
        due = bounds.narrow(*model.interval(step))
        words[due, ends[due]] = bounds.shift(due)
        ends[due] += 1
        model.learn(step)
    # Any point of the final interval ends the code; its lowest one is taken.
    rows = np.arange(blocks)
    words[rows, ends], words[rows, ends + 1] = bounds.low >> _WORD, bounds.low & _LOW
    own = [ids[i:i + steps] for i in range(0, len(ids), steps)]
    coded = [(len(x), zlib.crc32(x.astype("<u4").tobytes()), w[:e + 2].tobytes()) for x, w, e in zip(own, words, ends)]
    return zlib.compress(counts.astype("<u4").tobytes()), coded


def decode_ids(counts: bytes, coded: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of some consecutive blocks; a damaged one raises ``ValueError``."""
    if not coded:
        return np.zeros(0, np.int64)
    blocks, steps = len(coded), max(n for n, _, _ in coded)
    longest = max(len(code) for _, _, code in coded) // 4
    words = np.zeros((blocks, max(longest, steps + 2) + 1), np.uint64)
    for row, (_, _, code) in zip(words, coded):
        row[:len(code) // 4] = np.frombuffer(code[:len(code) // 4 * 4], "<u4")
    point, ends = words[:, 0] << _WORD | words[:, 1], np.full(blocks, 2)
    scaled = np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
    owners = np.repeat(np.arange(len(scaled)), scaled)
    model, bounds, table = _Model(blocks, scaled), _Range(blocks), np.empty((steps, blocks), np.int64)
    for step in table:
        model.predict()
        unit = bounds.width >> np.uint64(_BITS)
        at = np.minimum((point - bounds.low) // unit, np.uint64((1 << _BITS) - 1)).astype(np.int64)
        step[:] = model.find(at, owners)
        due = bounds.narrow(*model.interval(step))
        bounds.shift(due)
        point[due] = point[due] << _WORD | words[due, ends[due]]
        ends[due] += 1
        model.learn(step)
    found = [ids[:n] for ids, (n, _, _) in zip(table.T, coded)]
    for i, (ids, (_, checksum, _)) in enumerate(zip(found, coded)):
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return np.concatenate(found)
