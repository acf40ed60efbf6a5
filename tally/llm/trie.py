"""A compact two-level n-gram trie: Elias-Fano sequences and quantised probabilities in memory-mapped arrays."""

from __future__ import annotations

import os
import tempfile

import numpy as np


class EliasFano:
    """A rising sequence of numbers as low bits and, for the high bits, one mark for each value after one gap for each step.

    The marks take about two bits a value. ``find`` and ``at`` answer many questions in one call.
    """

    def __init__(self, values: np.ndarray):
        spread = (int(values[-1]) + 1) // max(len(values), 1) if len(values) else 1
        self.low_bits = next(b for b in (0, 8, 16, 32) if spread < 1 << (b + 8) or b == 32)
        self.low = values.astype(f"u{max(1, self.low_bits // 8)}") if self.low_bits else np.zeros(0, np.uint8)
        high = values.astype(np.int64) >> self.low_bits
        bits = np.zeros((int(high[-1]) if len(high) else 0) + len(values) + 65, dtype=np.uint8)
        bits[high + np.arange(len(values))] = 1
        self.n_steps = int(high[-1]) if len(high) else -1
        self.words = np.packbits(bits[:len(bits) // 64 * 64 + 64 if len(bits) % 64 else len(bits)], bitorder="little")
        self.words = np.pad(self.words, (0, -len(self.words) % 8)).view(np.uint64)
        self.arrays = ["low", "words", "ones"]
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def _select(self, k: np.ndarray, marks: bool) -> np.ndarray:
        """Place of the ``k``-th mark, or gap, counted from 0."""
        before = self.ones if marks else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, k, side="right") - 1
        left, value = k - before[word], self.words[word]
        value = value.copy() if marks else ~value
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(value & np.uint64((1 << width) - 1))
            over = left >= count
            left = np.where(over, left - count, left)
            value = np.where(over, value >> np.uint64(width), value)
            place += np.where(over, width, 0)
        return place

    def at(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        high = self._select(i, True) - i
        return high << self.low_bits | (self.low[i].astype(np.int64) if self.low_bits else 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1."""
        high = values.astype(np.int64) >> self.low_bits
        known = high <= self.n_steps
        step = np.where(known, high, 0)
        start = np.where(step > 0, self._select(np.maximum(step - 1, 0), False) - step + 1, 0)
        end = self._select(step, False) - step
        if not self.low_bits:
            return np.where(known & (start < end), start, -1)
        return np.where(known, successor(self.low, start, end, values.astype(self.low.dtype)), -1)


def successor(sorted_values: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value within its own range of ``sorted_values``, or -1: a binary search in step for all."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = open_ & (sorted_values[np.where(open_, middle, 0)] < wanted)
        low = np.where(less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    inside = low < end
    return np.where(inside & (sorted_values[np.where(inside, low, 0)] == wanted), low, -1) if len(sorted_values) else np.full(len(wanted), -1)


STEPS = 4096.0


def quantise(log10: np.ndarray) -> np.ndarray:
    """Log probabilities from -15 to 0 as 16-bit steps, rounded down so that a distribution never sums to more than one."""
    return np.clip(np.floor((log10 + 15) * STEPS), 0, 65535).astype(np.uint16)


class BigramTrie:
    """Contexts, their successors, and the probabilities that training counts give them.

    ``contexts`` and ``pointers`` are Elias-Fano sequences; the successors of a context are its own sorted run. The seen
    part of a pair's probability is its discounted count over the context's, and the rest of the context's weight
    goes to the lower order. The arrays live in a file that is mapped into memory and gone once the trie is.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, discount: float, spread: tuple[np.ndarray, np.ndarray, np.ndarray]):
        """``pairs``: sorted, distinct ``context << 32 | next``; ``counts``: how often each occurs; ``discount``: what each count loses.

        ``spread`` has the contexts that may have pairs in other tries, too, with their whole counts and numbers of successors.
        """
        context = (pairs >> np.uint64(32)).astype(np.int64)
        names = np.union1d(context, spread[0]).astype(np.int64)
        starts = np.searchsorted(context, names)
        kinds = np.diff(np.append(starts, len(pairs)))
        total = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.append(starts, len(pairs))])
        all_kinds, at = kinds.copy(), np.searchsorted(names, spread[0])
        total[at], all_kinds[at] = spread[1], spread[2]
        self.contexts = EliasFano(names)
        self.pointers = EliasFano(np.append(starts, len(pairs)))
        with tempfile.NamedTemporaryFile(delete=False) as f:
            arrays = {"next": pairs.astype(np.uint32), "seen": quantise(np.log10((counts - discount) / np.repeat(total, kinds))),
                      "rest": quantise(np.log10(discount * all_kinds / total))}
            places = {}
            for name, array in arrays.items():
                places[name] = (f.tell(), array.dtype, len(array))
                f.write(array.tobytes() + b"\0" * (-array.nbytes % 8))
            f.write(b"\0")
        mapped = np.memmap(f.name, mode="r")
        os.unlink(f.name)
        self.next, self.seen, self.rest = (mapped[a:a + n * t.itemsize].view(t) for a, t, n in places.values())

    def probability(self, context: np.ndarray, following: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Chance of each next word after its context, where ``lower`` is its chance without one."""
        found = self.contexts.find(context)
        known = found >= 0
        out = lower.astype(float)
        at = found[known]
        place = successor(self.next, self.pointers.at(at), self.pointers.at(at + 1), following[known].astype(np.uint32))
        seen = np.where(place >= 0, 10 ** (self.seen[np.maximum(place, 0)] / STEPS - 15), 0)
        out[known] = seen + 10 ** (self.rest[at] / STEPS - 15) * out[known]
        return out
