"""Elias-Fano coded ascending sequences, read in place from a mapped file.

The low bits of each value are packed; the high bits become a bit string with
a zero ahead of the values of each high part and a one per value.  Lookups work on
whole arrays of questions; they are quickest where values are spread evenly.
"""

from __future__ import annotations

import numpy as np

from cohortkit.llm.common import bits_from

_ONE = np.uint64(1)
_BLOCK = 4  # words between two entries of the rank directory
_STEP = 8  # zeros between two whose places are listed
# One in every lane of eight or sixteen bits, and the highest bit of each lane.
_ONES_8, _TOPS_8 = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_ONES_16, _TOPS_16 = np.uint64(0x0001000100010001), np.uint64(0x8000800080008000)
# Where the k-th one of each byte stands.
_IN_BYTE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


def _lane(counts: np.ndarray, k: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The lane of ``bits`` bits in which the k-th one falls, given how many
    each lane of a word counts, and how many ones precede that lane."""
    one, top = (_ONES_8, _TOPS_8) if bits == 8 else (_ONES_16, _TOPS_16)
    total = counts * one  # lane by lane, with all lower ones
    lane = np.bitwise_count(((k * one | top) - total) & top).astype(np.uint64) * np.uint64(bits)
    return lane, (total << np.uint64(bits)) >> lane & np.uint64((1 << bits) - 1)


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of each value end to end, with room to read on."""
    out = [np.empty(0, np.uint8)]
    for i in range(0, len(values) if bits else 0, 1 << 17):
        part = np.unpackbits(values[i : i + (1 << 17), None].view(np.uint8), axis=1, count=bits, bitorder="little")
        out.append(np.packbits(part, bitorder="little"))
    packed = np.concatenate(out)
    return np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """The parts of the sequence of ascending ``values`` below ``universe``."""
    values = values.astype("<u8")
    bits = min(56, (universe // max(1, len(values))).bit_length())
    high = (values >> np.uint64(bits)).astype(np.int64)
    ones = high + np.arange(1, len(values) + 1)
    parts = (universe >> bits) + 1
    size = len(values) + parts + 64  # with room to read on
    bit_string = np.zeros(-(-size // (64 * _BLOCK)) * 64 * _BLOCK, bool)
    bit_string[ones] = True
    words = np.packbits(bit_string, bitorder="little").view("<u8")
    rank = np.cumsum(np.bitwise_count(words).reshape(-1, _BLOCK).sum(1), dtype=np.int64)
    rank = np.concatenate([[0], rank[:-1]])
    listed = np.arange(0, parts, _STEP)
    listed += np.searchsorted(high, listed)
    return {
        "shape": np.array([len(values), bits], np.int64), "low": _packed(values, bits), "high": words,
        "rank": rank, "zeros": np.arange(len(rank)) * 64 * _BLOCK - rank,
        "listed": listed.astype(np.uint32 if size < 1 << 32 else np.int64),
    }


class EliasFano:
    def __init__(self, parts: dict[str, np.ndarray]) -> None:
        self.size, self.bits = map(int, parts["shape"])
        self.words, self.ones, self.zeros = parts["high"], parts["rank"], parts["zeros"]
        self.listed = parts["listed"]
        self.low = parts["low"]
        self.mask = np.uint64((1 << self.bits) - 1)

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th one or zero stands."""
        before = self.ones if bit else self.zeros
        block = np.searchsorted(before, k, "right") - 1
        left = (k - before[block]).astype(np.uint64)
        words = self.words.reshape(-1, _BLOCK)[block]
        if not bit:
            words = ~words
        lane, less = _lane(np.bitwise_count(words).astype("<u2").view("<u8")[:, 0], left, 16)
        left -= less
        word = (lane >> np.uint64(4)).astype(np.int64)
        chosen = words[np.arange(len(k)), word]
        counts = np.bitwise_count(chosen.view(np.uint8)).view("<u8")
        lane, less = _lane(counts, left, 8)
        place = _IN_BYTE[chosen >> lane & np.uint64(255), left - less]
        return (block * _BLOCK + word) * 64 + lane.astype(np.int64) + place

    def _next(self, i: np.ndarray, k: np.ndarray, bit: int) -> np.ndarray:
        """The k-th one or zero, which is the first from i on."""
        words = self.words[i >> 6]
        rest = (words if bit else ~words) >> (i & 63).astype(np.uint64)
        out = i + np.bitwise_count(~rest & (rest - _ONE))
        beyond = np.flatnonzero(rest == 0)
        out[beyond] = self._select(k[beyond], bit)
        return out

    def _low(self, i: np.ndarray) -> np.ndarray:
        return bits_from(self.low, i * self.bits) & self.mask

    def value(self, i: np.ndarray) -> np.ndarray:
        """The i-th values."""
        high = (self._select(i, 1) - i - 1).astype(np.uint64)
        return (high << np.uint64(self.bits) | self._low(i)).astype(np.int64)

    def span(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The i-th values and the ones after them."""
        at = self._select(i, 1)
        ends = at, self._next(at + 1, i + 1, 1)
        first, last = ((e - j - 1) << self.bits | self._low(j).astype(np.int64) for e, j in zip(ends, (i, i + 1)))
        return first, last

    def _alike(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions from and before which values have each high part."""
        near = self.listed[high // _STEP].astype(np.int64)
        # Zeros from the listed one on, as ones; the lowest go until that of the high part is left.
        zeros = ~bits_from(self.words, near)
        skip = (high % _STEP).astype(np.uint8)
        for k in range(_STEP - 1):
            zeros &= zeros - (skip > k)
        after = zeros & (zeros - _ONE)
        near -= high
        first = near + np.bitwise_count(~zeros & (zeros - _ONE))
        last = near + np.bitwise_count(~after & (after - _ONE)) - 1
        beyond = np.flatnonzero((after == 0) | (zeros == 0))
        if len(beyond):
            high = high[beyond]
            at = self._select(high, 0)
            first[beyond], last[beyond] = at - high, self._next(at + 1, high + 1, 0) - high - 1
        return first, last

    def find(self, x: np.ndarray) -> np.ndarray:
        """The position of each ``x``, or -1: the last value up to x among those
        with its high part."""
        out = np.full(len(x), -1)
        if not self.size or not len(x):
            return out
        x = x.astype(np.uint64)
        want = x & self.mask
        first, last = self._alike((x >> np.uint64(self.bits)).astype(np.int64))
        live = np.flatnonzero(last - first > 1)
        low, high, asked = first[live], last[live], want[live]
        while len(live):
            mid = (low + high) >> 1
            right = self._low(mid) <= asked
            low, high = np.where(right, mid, low), np.where(right, high, mid)
            first[live] = low
            more = np.flatnonzero(high - low > 1)
            live, low, high, asked = live[more], low[more], high[more], asked[more]
        some = np.flatnonzero(first < last)
        at = first[some]
        hit = self._low(at) == want[some]
        out[some[hit]] = at[hit]
        return out
