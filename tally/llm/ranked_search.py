"""Ranked lexical search: the highest-scoring documents of each item, through posting lists cut into blocks of like documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.hashing import ranges
from tally.llm.storage import stored

#: Letters, digits and all bytes of other scripts stay, with A-Z lower-cased; anything else separates terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Documents whose posting lists are held at once, documents to a block, and items searched for in one pass.
SEGMENT, BLOCK, ITEMS = 10_000, 256, 1000
SKETCH = 24


def terms_of(text: bytes, step: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text, in runs of about ``step`` bytes, so that a very long text is never held as one list."""
    text, at = text.translate(_FOLD), 0
    while at < len(text):
        end = text.find(b" ", at + step)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Best:
    """The ``most`` best documents of one item so far: highest score first, then smallest id."""

    def __init__(self, terms: np.ndarray, most: int):
        self.terms, self.most = terms, most
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must score to have a chance."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, docs[good]])
        order = np.lexsort((docs, -scores))[:self.most]
        self.scores, self.docs = scores[order], docs[order]


class Segment:
    """Posting lists of some documents, from each document's terms and what each adds to a score."""

    def __init__(self, docs: np.ndarray, bounds: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_terms: int):
        self.docs, self.bounds, self.terms, self.gains, self.n_terms = docs, bounds, terms, gains, n_terms
        owner = np.repeat(np.arange(len(docs)), np.diff(bounds))
        order = np.argsort(terms, kind="stable")
        self.holders, self.starts = owner[order], np.searchsorted(terms[order], np.arange(n_terms + 1))
        signs = np.random.default_rng(8).choice([-1.0, 1.0], (SKETCH, n_terms))
        self.sketch = np.stack([np.bincount(owner, gains * s[terms], len(docs)) for s in signs], axis=1)
        self.sketch /= np.sqrt((self.sketch ** 2).sum(axis=1, keepdims=True)) + 1e-9

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents of a term's list by block, the blocks' bounds, and each block's largest gain from every term.

        Documents are dealt to the most similar of some that are spread over the list.
        """
        rows = self.holders[self.starts[term]:self.starts[term + 1]]
        middle = rows[::BLOCK]
        block = (self.sketch[rows] @ self.sketch[middle].T).argmax(axis=1) if len(middle) > 1 else np.zeros(len(rows), np.int64)
        order = np.argsort(block, kind="stable")
        counts = self.bounds[rows + 1] - self.bounds[rows]
        at = ranges(self.bounds[rows], counts)
        most = np.zeros(len(middle) * self.n_terms, np.int64)
        np.maximum.at(most, np.repeat(block * self.n_terms, counts) + self.terms[at], self.gains[at])
        return rows[order], np.searchsorted(block[order], np.arange(len(middle) + 1)), most.reshape(len(middle), self.n_terms)

    def score(self, rows: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Full scores of some documents for the terms marked in ``asked``."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        at = ranges(self.bounds[rows], counts)
        total = np.concatenate([[0], np.cumsum(self.gains[at] * asked[self.terms[at]])])
        ends = np.cumsum(counts)
        return total[ends] - total[ends - counts]


def search(segment: Segment, items: list[Best], holders: list[list[int]], order: np.ndarray) -> None:
    """Bring the items' best documents up to date with a segment.

    ``holders`` lists the items that hold each term; ``order`` has the rarest terms first, as their documents score high
    and soon set a high mark. A block is passed over only if even its largest gains together stay below the mark.
    """
    seen = np.zeros((len(items), len(segment.docs)), dtype=bool)
    asked = np.zeros(segment.n_terms, np.int64)
    for term in order[np.diff(segment.starts)[order] > 0].tolist():
        rows, bounds, most = segment.blocks(term)
        for i in holders[term]:
            item = items[i]
            hopeful = np.flatnonzero(most[:, item.terms].sum(axis=1) >= item.least)
            some = rows[ranges(bounds[hopeful], bounds[hopeful + 1] - bounds[hopeful])]
            some = some[~seen[i, some]]
            if len(some):
                seen[i, some] = True
                asked[item.terms] = 1
                item.add(segment.score(some, asked), segment.docs[some])
                asked[item.terms] = 0


def _search_some(docs: DataFrame, asked: dict[int, set[bytes]], most: int) -> DataFrame:
    names = sorted(set().union(*asked.values()))
    numbers = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.slice(low, 1000)
                sizes, held, times, ends = [], [], [], [0]
                for text in some.column("text").cast(pa.binary()).to_pylist():
                    n, found = 0, Counter()
                    for words in terms_of(text or b""):
                        n += len(words)
                        found.update(map(numbers.get, words))
                    found.pop(None, None)
                    sizes.append(n)
                    held += found.keys()
                    times += found.values()
                    ends.append(len(held))
                yield pa.record_batch({"doc_id": some.column("doc_id"), "n_terms": pa.array(sizes, pa.int64()),
                                       "terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(held, pa.int32())),
                                       "times": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int64()))})

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(names), np.int64)
        for batch in batches:
            n += np.bincount(np.asarray(batch.column("terms").flatten()), minlength=len(names))
        yield pa.record_batch({"term": np.flatnonzero(n).astype(np.int32), "n": n[n > 0]})

    counted = stored(docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>"), "term-counts")
    n_docs, n_all = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(names), np.int64)
    for term, n in counted.select("terms").mapInArrow(hold, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    item_terms = {item: np.array(sorted(numbers[t] for t in terms), np.int64) for item, terms in asked.items()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [Best(terms, most) for terms in item_terms.values()]
        holders: list[list[int]] = [[] for _ in names]
        for i, item in enumerate(items):
            for term in item.terms.tolist():
                holders[term].append(i)
        order = np.argsort(-weights, kind="stable")
        for batch in batches:
            for low in range(0, len(batch), SEGMENT):
                some = batch.slice(low, SEGMENT)
                counts = np.asarray(some.column("terms").value_lengths()).astype(np.int64)
                terms, times = (np.asarray(some.column(c).flatten()).astype(np.int64) for c in ("terms", "times"))
                damping = np.repeat(50 + 50 * np.asarray(some.column("n_terms")) * n_docs // n_all, counts)
                # An array sent to a task has a number type of its own, with which numpy's maximum.at is ten times slower.
                gains = (weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * damping))).astype(np.int64)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                search(Segment(np.asarray(some.column("doc_id")), bounds, terms, gains, len(names)), items, holders, order)
        for item, best in zip(item_terms, items):
            yield pa.record_batch({"item_id": pa.array([item] * len(best.docs), pa.int64()), "doc_id": best.docs, "score": best.scores})

    found = counted.where("size(terms) > 0").mapInArrow(find, "item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` (long) and ``text``; other columns are ignored.
    Terms are runs of letters, digits and non-ASCII characters, A-Z read as a-z. A score sums, over the item's different
    terms, the term's weight (the rarer, the higher) times its saturating frequency in the document, damped by the
    document's length. All of it is whole-number arithmetic, so results do not depend on how the work is divided. Equal
    scores go by ascending ``doc_id``; documents that score 0 are not listed.

    Null and empty texts have no terms. Rows without an id are left out. Rows that repeat an ``item_id`` are one item with
    the terms of all; rows that repeat a ``doc_id`` are ranked each by itself. Items are taken in groups of about ``ITEMS``,
    each with a pass over the documents, so the terms sent to the tasks stay few however many items there are. A task
    holds the lists of ``SEGMENT`` documents at a time and returns ``most`` rows per item.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    groups = -(-items.count() // ITEMS) or 1
    result = None
    for group in range(groups):
        asked: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            asked.setdefault(item, set()).update(*terms_of(text.encode()))
        found = _search_some(docs, asked, most)
        result = found if result is None else result.union(found)
    return result
