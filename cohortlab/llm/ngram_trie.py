"""A two-level n-gram model in compact arrays that can be memory-mapped."""

from __future__ import annotations

import os

import numpy as np

_LOW = np.uint64((1 << 32) - 1)
_ONE = np.uint64(1)


class EliasFano:
    """Sorted 64-bit values: their low halves as they are, their high halves in unary.

    The unary bits hold a one for each value and a zero at the end of each high half, so
    they point to where the values of a node begin and end. Two bits a value and node
    and 32 for the low half replace 64 and a pointer.
    """

    def __init__(self, low: np.ndarray, upper: np.ndarray):
        self.low, self.upper = low, upper
        ones = np.bitwise_count(upper).astype(np.int64)
        self.zeros = np.arange(len(upper), dtype=np.int64) * 64 - (np.cumsum(ones) - ones)

    @classmethod
    def build(cls, values: np.ndarray, nodes: int) -> EliasFano:
        at = (values >> np.uint64(32)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(-(-(len(values) + nodes + 1) // 64) * 64, np.uint8)
        bits[at] = 1
        return cls((values & _LOW).astype(np.uint32), np.packbits(bits, bitorder="little").view(np.uint64))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the k-th zero among the unary bits."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left = k - self.zeros[word]
        bits, place = ~self.upper[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = here <= left
            left -= np.where(skip, here, 0)
            place += np.where(skip, width, 0)
            bits = np.where(skip, bits >> np.uint64(width), bits)
        return place

    def find(self, nodes: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of the value with this low half among those of each node, or -1.

        Searches the successor of the low half within the node's own range.
        """
        begin = np.where(nodes > 0, self._zero(np.maximum(nodes - 1, 0)) - nodes + 1, 0)
        end = stop = self._zero(nodes) - nodes
        while len(begin) and (begin < end).any():
            middle = (begin + end) >> 1
            less = (self.low[np.minimum(middle, len(self.low) - 1)] < low) & (begin < end)
            begin, end = np.where(less, middle + 1, begin), np.where(less, end, np.minimum(middle, end))
        found = begin < stop
        if len(self.low):
            found &= self.low[np.minimum(begin, len(self.low) - 1)] == low
        return np.where(found, begin, -1)


class NgramTrie:
    """Words with their counts, and below each word the words that came before it, with quantised probabilities.

    The probability of a word after another is (pair count + prior * p) / (count of the word before + prior), where p is
    the word's own smoothed share. The trie holds log10 of the numerator, the only part that depends on the pair.
    """

    LEVELS = ("words", "counts", "low", "upper", "codes", "scale")
    PRIOR = 100.0
    SMOOTHING = 0.1

    def __init__(self, levels: dict[str, np.ndarray]):
        self.words, self.counts, self.codes, self.scale = (levels[k] for k in ("words", "counts", "codes", "scale"))
        self.pairs = EliasFano(levels["low"], levels["upper"])

    @classmethod
    def build(cls, words: np.ndarray, before: np.ndarray, total: float, known: dict[int, int] | None = None) -> dict[str, np.ndarray]:
        """The levels, from the hashes of all words and of the word before each.

        ``total`` is the smoothed count of all tokens; ``known`` has full counts of words of which only some are here.
        """
        words, place, counts = np.unique(words, return_inverse=True, return_counts=True)
        for word, count in (known or {}).items():
            counts[words == np.uint64(word)] = count
        pairs, often = np.unique(place.astype(np.uint64) << np.uint64(32) | before.astype(np.uint64), return_counts=True)
        share = (counts + cls.SMOOTHING) / total
        value = np.log10(often + cls.PRIOR * share[(pairs >> np.uint64(32)).astype(np.int64)])
        low, high = (value.min(), value.max()) if len(value) else (0.0, 0.0)
        step = max(high - low, 1e-9) / 65535
        tree = EliasFano.build(pairs, len(words))
        return {"words": words, "counts": counts.astype(np.int64), "low": tree.low, "upper": tree.upper,
                "codes": np.round((value - low) / step).astype(np.uint16), "scale": np.array([low, step, total])}

    @classmethod
    def save(cls, levels: dict[str, np.ndarray], folder: str) -> None:
        for name in cls.LEVELS:
            np.save(os.path.join(folder, f"{name}.npy"), levels[name])

    @classmethod
    def open(cls, folder: str) -> NgramTrie:
        """Maps the levels of a folder into memory."""
        load = lambda name: np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
        return cls({name: load(name) for name in cls.LEVELS})

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node and count of each word; words that the model hasn't seen have node -1 and count 0."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        seen = self.words[at] == words
        return np.where(seen, at, -1), np.where(seen, self.counts[at], 0)

    def numerators(self, nodes: np.ndarray, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of the numerator of each word's probability after the word before it."""
        low, step, total = self.scale
        out = np.log10(self.PRIOR * (counts + self.SMOOTHING) / total)
        seen = np.flatnonzero(nodes >= 0)
        at = self.pairs.find(nodes[seen], before[seen])
        out[seen[at >= 0]] = low + step * self.codes[at[at >= 0]]
        return out
