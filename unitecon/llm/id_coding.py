"""An adaptive range coder for token ids.

A block of ids is cut into up to 4,096 lanes of equal length that are coded
side by side, one id of each lane per step, so every operation works on whole
arrays. All lanes share one model, which encoder and decoder build up alike:

* order 2 predicts the id that last followed the two before it,
* order 1 the id that last followed the one before it,
* order 0 holds counts of all ids of the block so far.

How often each prediction was right, given how long it has held, mixes the
three into one distribution, and a range coder with 63-bit state writes the id.
Every block starts with a fresh model and ends with a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from unitecon.functions.shipping import ship_by_value

ship_by_value(__name__)

_LANES = 4096
_TOTAL_BITS, _ORDER0_BITS = 24, 18
_UNITS = 1 << (_TOTAL_BITS - _ORDER0_BITS)
_CONTEXT_BITS = 18
_LONGEST = 7  # a prediction's age counts up to this
#: Ids, lanes, size of the vocabulary, checksum.
_HEAD = "<IIII"
_u8 = np.uint64


class DamagedBlock(ValueError):
    """The decoded ids don't match the block's checksum."""


class _Model:
    """What has been seen of a block, shared by all lanes."""

    def __init__(self, lanes: int, size: int) -> None:
        self.size = size
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.next2, self.age2 = np.zeros(1 << _CONTEXT_BITS, np.int32), np.zeros(1 << _CONTEXT_BITS, np.int8)
        self.next1, self.age1 = np.zeros(size, np.int32), np.zeros(size, np.int8)
        contexts = (_LONGEST + 1) ** 2
        self.right2, self.right1, self.seen = np.full(contexts, 0.2), np.full(contexts, 0.2), np.ones(contexts)
        self.counts, self.recent, self.steps = np.zeros(size), [], 0
        self._count()

    def _count(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
        spare = (1 << _ORDER0_BITS) - self.size
        share = 1 + np.floor(self.counts * (spare / max(self.counts.sum(), 1))).astype(np.int64)
        share[share.argmax()] += (1 << _ORDER0_BITS) - share.sum()
        self.share, self.start = share.astype(_u8), (np.cumsum(share) - share).astype(_u8)
        self.symbols = np.repeat(np.arange(self.size, dtype=np.int32), share)

    def predict(self) -> None:
        """Predictions of each lane, and the parts of the range they get."""
        self.context = (self.before * 0x9E3779B1 + self.last * 0x85EBCA6B >> 7) & ((1 << _CONTEXT_BITS) - 1)
        self.guess2, self.guess1 = self.next2.take(self.context), self.next1.take(self.last)
        self.held2, self.held1 = self.age2.take(self.context), self.age1.take(self.last)
        self.mixed = (self.held2 * np.int8(_LONGEST + 1) + self.held1).astype(np.int64)
        rest = np.clip(np.rint((1 - (self.right2 + self.right1) / self.seen) * _UNITS), 1, _UNITS - 2)
        guessed = (_UNITS - rest) * (1 << _ORDER0_BITS)
        part2 = np.clip(np.floor(guessed * self.right2 / (self.right2 + self.right1)), 1, guessed - 1)
        self.part2, self.guessed, self.rest = (x.astype(_u8).take(self.mixed) for x in (part2, guessed, rest))

    def update(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        contexts = len(self.seen)
        self.seen += np.bincount(self.mixed, minlength=contexts)
        self.right2 += np.bincount(self.mixed[hit2], minlength=contexts)
        self.right1 += np.bincount(self.mixed[hit1], minlength=contexts)
        self.age2[self.context] = np.minimum(self.held2 + np.int8(1), np.int8(_LONGEST)) * hit2
        self.age1[self.last] = np.minimum(self.held1 + np.int8(1), np.int8(_LONGEST)) * (ids == self.guess1)
        self.next2[self.context], self.next1[self.last] = ids, ids
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % 32 == 0 or self.steps & (self.steps - 1) == 0:
            self._count()


def encode_block(ids: np.ndarray, size: int) -> bytes:
    """Code ids below ``size`` as one block."""
    lanes = max(1, min(_LANES, len(ids) // 256))
    length = -(-len(ids) // lanes)
    table = np.zeros(lanes * length, np.int64)
    table[: len(ids)] = ids
    steps = np.ascontiguousarray(table.reshape(lanes, length).T)
    model = _Model(lanes, size)
    low, width = np.zeros(lanes, _u8), np.full(lanes, 1 << 63, _u8)
    # Digits of 32 bits; a carry is added to the digit before and spread at the end.
    digits, used, lane = np.zeros((length + 4, lanes), _u8), np.ones(lanes, np.int64), np.arange(lanes)
    for now in steps:
        model.predict()
        hit2 = now == model.guess2
        hit1 = (now == model.guess1) & ~hit2
        start = np.where(hit2, _u8(0), np.where(hit1, model.part2, model.guessed + model.start.take(now) * model.rest))
        share = np.where(hit2, model.part2, np.where(hit1, model.guessed - model.part2, model.share.take(now) * model.rest))
        unit = width >> _u8(_TOTAL_BITS)
        low += start * unit
        width = share * unit
        over = np.flatnonzero(low >> _u8(63))
        digits[used[over] - 1, over] += _u8(1)
        low &= _u8((1 << 63) - 1)
        small = np.flatnonzero(width < _u8(1 << 31))
        digits[used[small], small] = low[small] >> _u8(31)
        used[small] += 1
        low[small] = (low[small] & _u8((1 << 31) - 1)) << _u8(32)
        width[small] <<= _u8(32)
        model.update(now, hit2, hit1)
    digits[used, lane] = low >> _u8(31)
    digits[used + 1, lane] = (low & _u8((1 << 31) - 1)) << _u8(1)
    used += 2
    for row in range(len(digits) - 1, 0, -1):
        digits[row - 1] += digits[row] >> _u8(32)
        digits[row] &= _u8(0xFFFFFFFF)
    written = digits[1:].T[np.arange(1, len(digits)) < used[:, None]].astype("<u4")
    head = struct.pack(_HEAD, len(ids), lanes, size, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + (used - 1).astype("<u4").tobytes() + written.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """Ids of a block; raises ``DamagedBlock`` if they fail its checksum."""
    count, lanes, size, checksum = struct.unpack_from(_HEAD, block)
    length = -(-count // lanes)
    used = np.frombuffer(block, "<u4", lanes, struct.calcsize(_HEAD)).astype(np.int64)
    written = np.frombuffer(block, "<u4", offset=struct.calcsize(_HEAD) + 4 * lanes)
    digits = np.zeros((lanes, max(used.max(initial=0), 2) + 3), _u8)
    digits[np.arange(digits.shape[1]) < used[:, None]] = written
    digits = np.ascontiguousarray(digits.T)
    code = digits[0] << _u8(31) | digits[1] >> _u8(1)
    digits[:-1] = (digits[:-1] & _u8(1)) << _u8(31) | digits[1:] >> _u8(1)
    model = _Model(lanes, size)
    width, at = np.full(lanes, 1 << 63, _u8), np.ones(lanes, np.int64)
    steps = np.zeros((length, lanes), "<u4")
    for step in range(length):
        model.predict()
        unit = width >> _u8(_TOTAL_BITS)
        value = np.minimum(code // unit, _u8((1 << _TOTAL_BITS) - 1))
        hit2 = value < model.part2
        guessed = value < model.guessed
        place = np.where(guessed, _u8(0), value - model.guessed) // model.rest
        now = np.where(hit2, model.guess2, np.where(guessed, model.guess1, model.symbols.take(place.view(np.int64)))).astype(np.int64)
        hit1 = guessed & ~hit2
        start = np.where(hit2, _u8(0), np.where(hit1, model.part2, model.guessed + model.start.take(now) * model.rest))
        share = np.where(hit2, model.part2, np.where(hit1, model.guessed - model.part2, model.share.take(now) * model.rest))
        code -= start * unit
        width = share * unit
        small = np.flatnonzero(width < _u8(1 << 31))
        code[small] = code[small] << _u8(32) | digits[at[small], small]
        at[small] += 1
        width[small] <<= _u8(32)
        steps[step] = now
        model.update(now, hit2, hit1)
    ids = np.ascontiguousarray(steps.T).reshape(-1)[:count]
    if zlib.crc32(ids.tobytes()) != checksum:
        raise DamagedBlock(f"checksum of a block of {count} ids")
    return ids
