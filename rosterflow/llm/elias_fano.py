"""Compact n-gram levels that are searched in place."""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
#: Place of the k-th one bit in each byte.
_PLACES = np.full((8, 256), 8, np.uint8)
for _byte in range(256):
    for _rank, _bit in enumerate(b for b in range(8) if _byte >> b & 1):
        _PLACES[_rank, _byte] = _bit


class EliasFano:
    """A rising sequence of integers, each in about two bits more than the logarithm of the mean gap.

    The low bits of all values lie packed side by side.  The high parts are a bit
    string: a one for each value, a zero for each step to the next high part.
    """

    def __init__(self, values: np.ndarray, universe: int):
        self.n = len(values)
        self.width = max(0, (universe // max(1, self.n)).bit_length() - 1)
        bits = np.arange(self.width, dtype=np.uint64)
        packed = np.concatenate([np.zeros(0, np.uint8), *(
            np.packbits((values[i:i + (1 << 16), None] >> bits & np.uint64(1)).astype(np.uint8), bitorder="little")
            for i in range(0, self.n, 1 << 16))])
        self.low = np.zeros(len(packed) // 8 + 2, np.uint64)
        self.low.view(np.uint8)[:len(packed)] = packed
        places = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.n)
        string = np.zeros(int(places[-1]) + 1 if self.n else 0, np.uint8)
        string[places] = 1
        high = np.packbits(string, bitorder="little")
        self.high = np.zeros(-(-len(high) // 8) * 8, np.uint8)
        self.high[:len(high)] = high
        #: Ones before each 64 bits of the string.
        self.before = np.concatenate([[0], np.cumsum(_ONES[self.high].reshape(-1, 8).sum(1, dtype=np.int64))])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the places ``at``."""
        group = np.searchsorted(self.before, at, "right") - 1
        left, byte = at - self.before[group], group * 8
        while (more := left >= _ONES[self.high[byte]]).any():
            left = left - np.where(more, _ONES[self.high[byte]], 0)
            byte = byte + more
        high = byte * 8 + _PLACES[left, self.high[byte]] - at
        if not self.width:
            return high.astype(np.uint64)
        word, shift = at * self.width // 64, (at * self.width % 64).astype(np.uint64)
        low = self.low[word] >> shift | np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - shift) % np.uint64(64), np.uint64(0))
        return high.astype(np.uint64) << np.uint64(self.width) | low & np.uint64((1 << self.width) - 1)

    def find(self, values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Places of ``values`` between ``start`` and ``stop``, where the sequence rises; -1 where they don't occur."""
        low, high = start.copy(), stop.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            smaller = open_ & (self[np.minimum(middle, self.n - 1)] < values)
            low, high = np.where(smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
        there = low < stop
        there &= self[np.minimum(low, self.n - 1)] == values
        return np.where(there, low, -1)


class SuccessorTrie:
    """Contexts, the words that follow each, and a quantised logarithm for every such pair.

    ``contexts`` rise; ``fan`` says how many successors each has; ``successors``
    (32 bits) rise within their context.  They are stored relative to it, so one
    rising sequence holds those of all contexts.
    """

    STEPS = 4096

    def __init__(self, contexts: np.ndarray, fan: np.ndarray, successors: np.ndarray, frequencies: np.ndarray):
        ends = np.concatenate([[0], np.cumsum(fan)])
        self.contexts = EliasFano(contexts, 1 << 64)
        self.pointers = EliasFano(ends.astype(np.uint64), len(successors) + 1)
        own = np.repeat(np.arange(len(contexts), dtype=np.uint64) << np.uint64(32), fan)
        self.successors = EliasFano(own | successors, max(1, len(contexts)) << 32)
        self.codes = np.round(np.log10(frequencies) * self.STEPS).astype(np.uint16)

    def find(self, contexts: np.ndarray, fan: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of pairs given like those of the constructor; every pair must be there."""
        own = self.contexts.find(contexts, np.zeros(len(contexts), np.int64), np.full(len(contexts), self.contexts.n))
        start, stop = self.pointers[own].astype(np.int64), self.pointers[own + 1].astype(np.int64)
        relative = np.repeat(own.astype(np.uint64) << np.uint64(32), fan) | successors
        return self.codes[self.successors.find(relative, np.repeat(start, fan), np.repeat(stop, fan))]

    @classmethod
    def frequency(cls, codes: np.ndarray) -> np.ndarray:
        return 10 ** (codes / cls.STEPS)
