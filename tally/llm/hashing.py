"""Hashes of the words and character runs of a text column, computed on whole Arrow buffers.

A text column is one run of bytes plus row offsets. A polynomial prefix sum over those bytes gives
the hash of any slice as a difference of two sums, so words and character shingles cost a few array
operations per byte and no Python object each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP, _STEP_INVERSE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
_SPACES = [0x20, *range(0x09, 0x0E)]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal stays equal and different stays different)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        table = np.full(1 << max(18, (n - 1).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class Block(NamedTuple):
    """Some consecutive rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: their hashes and byte ranges; row ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of a batch of texts stays small, too."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = 1 << 18) -> Iterator[Block]:
    """The rows of a string column in blocks of at most ``block_bytes``, or one row; null reads as the empty text.

    Hashing takes some fifty times a block's size, in every task at once, so blocks are small.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for low in range(0, len(column), 2000):
        some = column.slice(low, 2000).cast(pa.large_string()).fill_null("")
        _, raw_offsets, raw = some.buffers()
        offsets = np.frombuffer(raw_offsets, dtype=np.int64)[some.offset:some.offset + len(some) + 1]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
        row = 0
        while row < len(some):
            last = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
            last = min(max(last, row + 1), len(some))
            yield Block(low + row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
            row = last


def _prefix(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=total[1:])
    return total


def split_words(block: Block, lower: bool = False) -> Words:
    """Runs of anything but blank, tab, newline, vertical tab, form feed and return; ``lower`` folds A-Z."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.empty(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = _IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = _prefix(data, _LOWER_CODES if lower else _CODES)
    hashes = mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``size`` values from each position on; the last ``size - 1`` positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed * 1000)) | np.uint64(1)):
        out += hashes[j:j + n] * factor
    return mix(out)


def sequence_hash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each row."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(_STEP, len(hashes)), out=total[1:])
    start = bounds[:-1]
    return mix((total[bounds[1:]] - total[start]) * powers(_STEP_INVERSE, len(hashes) + 1)[start] + np.diff(bounds).astype(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenation of ``start, start + 1, ...`` (``count`` values) over all pairs."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def word_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words in each row, and row bounds into them.

    A row with fewer words has one gram, of all its words; a row without words has none.
    """
    counts = np.diff(words.bounds)
    n_grams = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = np.concatenate([[0], np.cumsum(n_grams)])
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    grams = window_hashes(padded, size)[ranges(words.bounds[:-1], n_grams)]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.zeros(size, dtype=np.uint64)
        short[:counts[row]] = words.hashes[words.bounds[row]:words.bounds[row + 1]]
        grams[bounds[row]] = window_hashes(short, size)[0]
    return grams, bounds


def character_grams(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` UTF-8 bytes in each row; a shorter row has one gram, of all its bytes."""
    counts = np.diff(block.offsets)
    n_grams = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = np.concatenate([[0], np.cumsum(n_grams)])
    starts = ranges(block.offsets[:-1], n_grams)
    lengths = np.repeat(np.minimum(counts, size), n_grams)
    total = _prefix(block.data, _LOWER_CODES)
    return mix((total[starts + lengths] - total[starts]) * powers(_BASE_INVERSE, len(block.data) + 1)[starts]), bounds


def band_count(threshold: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` minima needed to bring a pair of similarity ``threshold`` together with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))


@cache
def _slot_orders(size: int) -> np.ndarray:
    """For each slot (column) all slots in a random order, the same in every task."""
    return np.random.default_rng(6).permuted(np.tile(np.arange(size)[:, None], size), axis=0)


def band_keys(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys, one line of ``bands`` keys for each row that has grams.

    One pass deals every gram to one of ``bands * rows`` slots and keeps each slot's minimum. An empty slot takes the
    value of the first filled one in an order of its own, so that the few grams of a short row serve about equally many
    slots each, in no pattern. Equal slots then happen with a chance equal to the Jaccard similarity, as with one
    permutation for each slot, at a fraction of the work.
    """
    size = bands * rows
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    spread = mix(grams + np.uint64(77))
    line = np.repeat(np.arange(len(full), dtype=np.int64), counts[full])
    minima = np.full(len(full) * size, np.iinfo(np.uint32).max, dtype=np.uint32)
    np.minimum.at(minima, line * size + ((spread >> np.uint64(33)) % np.uint64(size)).astype(np.int64),
                  spread.astype(np.uint32) >> np.uint32(1))
    filled = minima < np.iinfo(np.uint32).max
    source = np.tile(np.arange(size), len(full))
    asked = _slot_orders(size)
    empty = np.flatnonzero(~filled)
    for step in range(size):
        if not len(empty):
            break
        slot = empty % size
        other = asked[step, slot]
        found = filled[empty - slot + other]
        source[empty[found]] = other[found]
        empty = empty[~found]
    source = source.reshape(len(full), size)
    values = np.take_along_axis(minima.reshape(len(full), size), source, axis=1).astype(np.uint64)
    values += source.astype(np.uint64) << np.uint64(32)
    dealt = np.random.default_rng(5).permutation(size)
    keys = np.zeros((len(full), bands), dtype=np.uint64)
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    for j in range(rows):
        keys += mix(values[:, dealt[j * bands:(j + 1) * bands]]) * factors[j]
    return mix(keys + np.arange(bands, dtype=np.uint64))
