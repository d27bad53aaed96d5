"""A compact trie of word pairs: Elias-Fano levels with quantised log probabilities."""

from __future__ import annotations

import mmap

import numpy as np

STEP = 1 / 1024


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in an anonymous memory map."""
    if not values.nbytes:
        return values
    held = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype).reshape(values.shape)
    held[:] = values
    return held


class EliasFano:
    """Rising integers in about two bits each plus the bits of their mean gap.

    Lower bits are stored as they are, upper ones as the places of set bits.
    Every ``BLOCK``-th value is kept as a way in.
    """

    BLOCK = 4096

    def __init__(self, values: np.ndarray):
        self.n = n = len(values)
        top = int(values[-1]) + 1 if n else 1
        self.low = max(0, (top // max(1, n)).bit_length() - 1)
        places = (values >> self.low) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        lower = np.empty((n, self.low), np.uint8)
        for i in range(self.low):
            lower[:, i] = values >> i & 1
        self.upper, self.lower = mapped(np.packbits(bits)), mapped(np.packbits(lower.ravel()))
        self.ways, self.firsts = places[::self.BLOCK], values[::self.BLOCK]

    def block(self, b: int) -> np.ndarray:
        """Values ``b * BLOCK`` and on, one block of them."""
        a, z = b * self.BLOCK, min(self.n, (b + 1) * self.BLOCK)
        start = int(self.ways[b])
        end = int(self.ways[b + 1]) if b + 1 < len(self.ways) else 8 * len(self.upper)
        places = start + np.flatnonzero(np.unpackbits(self.upper[start // 8:-(-end // 8)])[start % 8:][:end - start])
        bits = np.unpackbits(self.lower[a * self.low // 8:-(-z * self.low // 8)])[a * self.low % 8:][:(z - a) * self.low]
        return (places - np.arange(a, z) << self.low) + bits.reshape(z - a, self.low) @ (1 << np.arange(self.low))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each of the rising ``wanted`` values, or -1."""
        out = np.full(len(wanted), -1)
        block = np.searchsorted(self.firsts, wanted, side="right") - 1
        for b in np.unique(block[block >= 0]).tolist():
            some = slice(*np.searchsorted(block, [b, b + 1]))
            values = self.block(b)
            at = np.minimum(np.searchsorted(values, wanted[some]), len(values) - 1)
            out[some] = np.where(values[at] == wanted[some], b * self.BLOCK + at, -1)
        return out


class PairTrie:
    """Log10 probabilities of words after a context word.

    The first level has the contexts, each pointing to where its successors end; the second
    has the successors, counted on from their context's place, so they rise throughout and a
    search stays within the context.
    """

    def __init__(self, pairs: np.ndarray, log_probabilities: np.ndarray, bits: int = 16):
        """``pairs`` are distinct and rising: context in the upper bits, word in the lower ``bits``."""
        self.bits = bits
        contexts, number = np.unique(pairs >> bits, return_counts=True)
        self.contexts, self.ends = EliasFano(contexts), EliasFano(np.cumsum(number))
        self.words = EliasFano((np.repeat(np.arange(len(contexts)), number) << bits) + (pairs & (1 << bits) - 1))
        self.levels = mapped(np.minimum(np.round(-log_probabilities / STEP), 65535).astype(np.uint16))

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Quantised log10 probability of each of the rising ``pairs``; not a number where it has none."""
        contexts, back = np.unique(pairs >> self.bits, return_inverse=True)
        place = self.contexts.find(contexts)[back]
        out, known = np.full(len(pairs), np.nan), np.flatnonzero(place >= 0)
        at = self.words.find((place[known] << self.bits) + (pairs[known] & (1 << self.bits) - 1))
        out[known[at >= 0]] = -STEP * self.levels[at[at >= 0]].astype(float)
        return out
