"""Pack whole documents into as few training sequences as possible: large ones in pairs, small ones into the gaps."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.tokens import word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one task fits together. So many leave less than one sequence in a thousand to gain from others.
TOGETHER = 20_000


class Levels:
    """Items kept by a small whole number, with a bit for every number that has any, to find the nearest one."""

    def __init__(self):
        self.held: dict[int, list[int]] = defaultdict(list)
        self.bits = 0

    def add(self, level: int, item: int) -> None:
        self.held[level].append(item)
        self.bits |= 1 << level

    def take(self, level: int) -> int:
        item = self.held[level].pop()
        if not self.held[level]:
            self.bits ^= 1 << level
        return item

    def highest(self, most: int) -> int:
        """The highest level in use up to ``most``, or -1."""
        return (self.bits & ((2 << most) - 1)).bit_length() - 1

    def lowest(self, least: int) -> int:
        """The lowest level in use from ``least`` on, or -1."""
        above = self.bits >> least
        return least + (above & -above).bit_length() - 1 if above else -1


def fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset in it for each length, all between 1 and ``size``.

    At most two pieces longer than a third of a sequence share one. From the longest on, each gets the longest partner
    that still fits, which pairs as many as can be paired. Then the shorter pieces follow, longest first, each into the
    smallest gap that holds it.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order].tolist()
    n_large = int((3 * lengths > size).sum())
    large, gaps = Levels(), Levels()
    for item, length in zip(order[:n_large].tolist(), sizes):
        large.add(length, item)
    used = 0
    while large.bits:
        length = large.highest(size)
        sequence[large.take(length)] = used
        if (partner := large.highest(size - length)) > 0:
            second = large.take(partner)
            sequence[second], offset[second] = used, length
            length += partner
        gaps.add(size - length, used)
        used += 1
    for item, length in zip(order[n_large:].tolist(), sizes[n_large:]):
        gap = gaps.lowest(length)
        if gap < 0:
            gap = size
            gaps.add(size, used)
            used += 1
        sequence[item] = gaps.take(gap)
        offset[item] = size - gap
        gaps.add(gap - length, int(sequence[item]))
    return sequence, offset


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    ``docs`` has ``doc_id`` (long) and ``text`` (null reads as empty). A document is its token ids and ``end_id``. It stays
    whole unless it is longer than a sequence; then it is cut into pieces of ``sequence_length``, the last of which may be
    shorter. ``piece`` counts from 0, ``start`` is the number of the document's ids before the piece, ``ids_crc32`` the
    checksum of its ids as little-endian 32-bit numbers. Pieces of a sequence follow each other without a gap.

    One pass over the texts leaves a small row per piece. These rows are dealt evenly to tasks of about ``TOGETHER``
    pieces each, so memory does not grow with the input and no length or document is common enough to fill a task.
    Repeated rows are packed as often as they occur, a null ``doc_id`` stays null, other columns are ignored.
    """
    width = 4 * sequence_length
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for low in range(0, len(batch), 256):
                some, rows = batch.slice(low, 256), []
                texts = [t or "" for t in some.column("text").to_pylist()]
                for doc, ids in zip(some.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        part = ids[at:at + width]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.record_batch([columns[0], columns[1].cast(pa.int32()), *columns[2:]],
                                      names=[c.split()[0] for c in PIECES.split(", ")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        sequence, offset = fit(np.asarray(table.column("length")), sequence_length)
        placed = (table.append_column("sequence_id", pa.array(sequence + (TaskContext.get().partitionId() << 32)))
                  .append_column("offset", pa.array(offset)))
        yield from placed.to_batches()

    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES), "pieces")
    tasks = -(-pieces.count() // TOGETHER) or 1
    return pieces.repartition(tasks).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
