"""Find benchmark items inside documents, allowing for small edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.membership import without
from tally.llm.storage import stored

MATCHES = "doc_id long, item_id long, distance int, start int, end int"


def plain(text: str | None) -> str:
    """Lower-case text with one blank for each run of white space; null reads as empty."""
    return " ".join((text or "").lower().split())


class Item:
    """One benchmark item, ready to be searched for with at most ``budget`` edits."""

    def __init__(self, item_id: int, text: str, error_rate: float):
        self.item_id, self.text = item_id, text
        self.budget = min(int(error_rate * len(text) + 1e-9), len(text) - 1)
        self.last = 1 << (len(text) - 1)
        self.rows: dict[str, int] = {}
        for i, c in enumerate(text):
            self.rows[c] = self.rows.get(c, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[str, int]]:
        """``budget + 1`` pieces and their offsets: that many edits leave at least one piece whole."""
        for i in range(self.budget + 1):
            a, b = self.cut(i), self.cut(i + 1)
            yield self.text[a:b], a

    def cut(self, piece: int) -> int:
        """Offset of a piece."""
        return len(self.text) * piece // (self.budget + 1)

    def around(self, offset: int) -> list[tuple[int, int, int]]:
        """Ever longer parts of the item around the piece at ``offset``: start, end and the edits that each may have.

        A part of ``n`` pieces may have ``n - 1`` edits. Where it has no more, the same holds for one of its halves, and
        so on down to a whole piece: if the item is there, all parts around one of its whole pieces are.
        """
        low, high, parts = 0, self.budget + 1, []
        while high - low > 1:
            parts.append((self.cut(low), self.cut(high), high - low - 1))
            middle = (low + high) // 2
            low, high = (low, middle) if offset < self.cut(middle) else (middle, high)
        return parts[:0:-1]

    def has_part(self, text: str, start: int, end: int, budget: int) -> bool:
        """Whether at most ``budget`` edits turn ``start:end`` of the item into a part of ``text``."""
        ones, last, rows = (1 << end - start) - 1, 1 << end - start - 1, self.rows
        up, down, score = ones, 0, end - start
        for c in text:
            same = rows.get(c, 0) >> start & ones | down
            diagonal = (((same & up) + up) ^ up) | same
            right_up, right_down = (down | ~(diagonal | up)) & ones, up & diagonal
            if right_up & last:
                score += 1
            elif right_down & last:
                score -= 1
                if score <= budget:
                    return True
            right_up = (right_up << 1) & ones
            up = ((right_down << 1) | ~(diagonal | right_up)) & ones
            down = right_up & diagonal
        return False

    def distance(self, text: str) -> tuple[int, int]:
        """Smallest edit distance between the item and any part of ``text``, and where the first such part ends.

        Myers' method: one integer holds a whole column of the distance table as vertical steps up and down.
        """
        ones = (self.last << 1) - 1
        up, down, score = ones, 0, len(self.text)
        best = (score, 0)
        for i, c in enumerate(text):
            same = self.rows.get(c, 0) | down
            diagonal = (((same & up) + up) ^ up) | same
            right_up, right_down = (down | ~(diagonal | up)) & ones, up & diagonal
            if right_up & self.last:
                score += 1
            elif right_down & self.last:
                score -= 1
                if score < best[0]:
                    best = (score, i + 1)
            right_up = (right_up << 1) & ones
            up = ((right_down << 1) | ~(diagonal | right_up)) & ones
            down = right_up & diagonal
        return best


def find_items(text: str, automaton: ahocorasick.Automaton, items: list[Item]) -> dict[int, tuple[int, int, int]]:
    """For each item found in ``text`` its smallest distance, and start and end of that place."""
    found: dict[int, tuple[int, int, int]] = {}
    tried: dict[int, int] = {}
    for end, places in automaton.iter(text):
        for number, offset, length in places:
            item = items[number]
            start = end + 1 - length - offset
            if found.get(number, (1,))[0] == 0 or abs(tried.get(number, -1 << 60) - start) == 0:
                continue
            if start >= 0 and text.startswith(item.text, start):
                found[number] = (0, start, start + len(item.text))
                continue
            if not all(item.has_part(text[max(0, start + a - n):start + b + n], a, b, n) for a, b, n in item.around(offset)):
                continue
            tried[number] = start
            low = max(0, start - item.budget)
            distance, stop = item.distance(text[low:start + len(item.text) + item.budget])
            if distance <= item.budget and distance < found.get(number, (1 << 30,))[0]:
                found[number] = (distance, max(low, low + stop - len(item.text)), low + stop)
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, shortest_item: int = 30,
                      pass_bytes: int = 8 << 20) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id``, ``item_id``, ``distance``, ``start``, ``end``.

    Both texts are compared in lower case with single blanks; ``start`` and ``end`` count characters of that
    form. An item is held where an edit distance of at most ``error_rate`` of its length turns it into a part of
    the document. It is cut into one piece more than that budget, so one piece must be there unchanged;
    exact piece hits are then verified, first with the pieces next to them and last as a whole. Items below ``shortest_item`` characters occur by chance and are not searched for.

    The benchmark is sent to the executors ``pass_bytes`` of text at a time, with one pass over the documents for each,
    so memory stays bounded whatever its size. Rows without an id on either side and null or empty texts match nothing;
    repeated items and documents give one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def one_pass(number: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        sent = spark.sparkContext.broadcast([(r.item_id, t) for r in rows if len(t := plain(r.text)) >= shortest_item])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = [Item(i, t, error_rate) for i, t in sent.value]
            pieces: dict[str, list[tuple[int, int, int]]] = {}
            for n, item in enumerate(items):
                for piece, offset in item.pieces():
                    pieces.setdefault(piece, []).append((n, offset, len(piece)))
            automaton = ahocorasick.Automaton()
            for piece, places in pieces.items():
                automaton.add_word(piece, places)
            automaton.make_automaton()
            for batch in batches:
                out = []
                if pieces:
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                        found = find_items(plain(text.as_py()), automaton, items)
                        out += [(doc_id, items[n].item_id, *place) for n, place in found.items()]
                columns = list(zip(*out)) or [[]] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 3)],
                                      names=["doc_id", "item_id", "distance", "start", "end"])

        return texts.mapInArrow(search, MATCHES)

    found = reduce(DataFrame.union, (one_pass(i) for i in range(passes)))
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("distance", "start", "end")).alias("m")).select("doc_id", "item_id", "m.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without ``doc_id`` stay."""
    return without(docs, stored(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "leaking-documents"))
