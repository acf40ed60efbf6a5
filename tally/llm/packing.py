"""Pack tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.tokens import word_tokenizer

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Packer:
    """Sum-of-squares packing: a piece goes where it leaves the counts of equally full open windows most even.

    ``levels[f]`` counts the open windows with ``f`` tokens. Keeping the sum of its squares small keeps
    windows of many different fills open, so that a later piece finds one that it completes. Where pieces never
    complete one, as when all are a little over half a window long, ``most_open`` bounds the open ones: the next
    piece is cut to complete the fullest.
    """

    def __init__(self, size: int, first_id: int, most_open: int = 4096):
        self.size, self.next_id, self.most_open = size, first_id, most_open
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def _best_fill(self, length: int) -> int:
        """Fill of the open window that a piece should join, or 0 for a window of its own."""
        before = self.levels[1:self.size - length + 1]
        after = self.levels[1 + length:]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if len(change) and before[-1]:
            change[-1] = 1 - 2 * before[-1]
        best = int(np.argmin(change)) if len(change) else -1
        return best + 1 if best >= 0 and change[best] <= 2 * self.levels[length] + 1 else 0

    def place(self, piece: tuple) -> Iterator[list[tuple]]:
        """Add a piece (document, start, ids, tokens of the document); gives the windows that it fills."""
        doc, start, ids, total = piece
        length = len(ids) // 4
        if length == self.size:
            yield [piece]
            return
        fill = self._best_fill(length)
        if not fill and self.n_open >= self.most_open:
            fill = int(np.flatnonzero(self.levels)[-1])
        window = self.open[fill].pop() if fill else []
        self.levels[fill] -= fill > 0
        self.n_open -= fill > 0
        room = self.size - fill
        window.append((doc, start, ids[:4 * room], total))
        if length >= room:
            yield window
            if length > room:
                yield from self.place((doc, start + room, ids[4 * room:], total))
            return
        self.levels[fill + length] += 1
        self.n_open += 1
        self.open.setdefault(fill + length, []).append(window)

    def rest(self) -> Iterator[list[tuple]]:
        """What is still open, laid end to end and cut into full windows; only the last may be short."""
        window, fill = [], 0
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                for doc, start, ids, total in pieces:
                    while ids:
                        part = ids[:4 * (self.size - fill)]
                        window.append((doc, start, part, total))
                        ids, start, fill = ids[len(part):], start + len(part) // 4, fill + len(part) // 4
                        if fill == self.size:
                            yield window
                            window, fill = [], 0
        if window:
            yield window

    def rows(self, window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in window:
            yield doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces that fill the training sequences, one row each.

    ``docs`` has ``doc_id`` (long) and ``text`` (null reads as empty). A document is its token ids and ``end_id``. Each id
    lies in exactly one piece: ``start`` counts the document's ids before it, ``length`` its own, ``doc_tokens`` all of
    the document's; ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers; it lies in sequence
    ``sequence_id`` at ``offset``. Documents longer than a sequence are cut; what is left of them, and shorter ones,
    stay whole unless too many windows are open at once. Every task packs its own rows, nothing is shuffled, and each task leaves
    one sequence short at most. Repeated rows are packed as often as they occur; a null ``doc_id`` stays null. The pieces
    are written out once, with texts in batches of a few megabytes, and read from there.
    """
    width = 4 * sequence_length
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        packer = Packer(sequence_length, TaskContext.get().partitionId() << 40)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for low in range(0, len(batch), 256):
                some, rows = batch.slice(low, 256), []
                for doc, ids in zip(some.column("doc_id").to_pylist(), tokenizer.encode([t or "" for t in some.column("text").to_pylist()])):
                    ids += end
                    for at in range(0, len(ids), width):
                        for full in packer.place((doc, at // 4, ids[at:at + width], len(ids) // 4)):
                            rows += packer.rows(full)
                yield batch_of(rows)
        yield batch_of([row for window in packer.rest() for row in packer.rows(window)])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES), "pieces")
