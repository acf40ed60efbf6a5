"""Score every text with a word-pair language model learned from the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.buckets import by_part
from tally.llm.hashing import Block, mix, split_words, text_blocks
from tally.llm.storage import parts_of, stored
from tally.llm.trie import BigramTrie

#: At most this many words are common (each has at least that share of all tokens); their counts are sent to all tasks.
COMMON = 1 << 18
PACKED = "part int, kind string, columns array<binary>"
_END = np.uint64(0x1F3D5B79)
_ROWS = {"counts": (np.uint64, np.int64), "rare": (np.uint64, np.uint32, np.int64, np.uint8),
         "pairs": (np.uint32, np.uint32, np.float32, np.int64, np.uint8), "sums": (np.int64, np.int32, np.int32, np.float64, np.float64),
         "learned": (np.uint64, np.int64), "kinds": (np.int64,)}


def _squeeze(column: bytes, size: int) -> bytes:
    """Compress numbers byte by byte, so that the empty upper bytes of small ones cost nothing."""
    return zstandard.compress(np.frombuffer(column, np.uint8).reshape(-1, size).T.tobytes(), 1)


def _pack(kind: str, part: np.ndarray, n_parts: int, *columns: np.ndarray) -> list[tuple]:
    columns = [np.asarray(c, dtype=t) for c, t in zip(columns, _ROWS[kind], strict=True)]
    return [(p, kind, [_squeeze(c, np.dtype(t).itemsize) for c, t in zip(packed, _ROWS[kind])])
            for p, *packed in by_part(np.asarray(part, dtype=np.int64), n_parts, *columns)]


def _table(rows: list[tuple]) -> pa.Table:
    part, kind, columns = zip(*rows) if rows else ([], [], [])
    return pa.table([pa.array(part, pa.int32()), pa.array(kind, pa.string()), pa.array(columns, pa.list_(pa.binary()))], names=["part", "kind", "columns"])


def _unpack(table: pa.Table, kind: str) -> list[np.ndarray]:
    """The columns of all packed rows of one kind."""
    rows = [c for k, c in zip(table.column("kind").to_pylist(), table.column("columns").to_pylist()) if k == kind]
    return [np.concatenate([np.empty(0, t), *(np.frombuffer(zstandard.decompress(r[i]), np.uint8).reshape(np.dtype(t).itemsize, -1).T.copy().view(t).ravel() for r in rows)])
            for i, t in enumerate(_ROWS[kind])]


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row and its end, and the row of each; what comes before a row's first word is an end, too."""
    words = split_words(block, lower=True)
    ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
    tokens = np.empty(len(words.hashes) + len(ends), dtype=np.uint64)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[ends] = False
    tokens[is_word], tokens[ends] = words.hashes, _END
    return tokens, np.repeat(np.arange(len(ends)), np.diff(words.bounds) + 1)


def _sum_by(doc: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    ids, where = np.unique(doc, return_inverse=True)
    return ids, *(np.bincount(where, weights=v, minlength=len(ids)) for v in values)


class Unigrams:
    """What every task knows of the single words: all totals, and the counts of the common ones."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, n_tokens: int, n_words: int, n_parts: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.n_tokens, self.n_words = n_tokens, n_words
        self.scale = n_tokens + 0.1 * (n_words + 1)
        self.spread = self.counts * 4 * n_parts > n_tokens

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / self.scale

    def rank(self, tokens: np.ndarray) -> np.ndarray:
        """Number of each common word, or -1."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, -1)


def _short(tokens: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """A 32-bit name: the number of a common word, and a hash above those for others."""
    return np.where(rank >= 0, rank, COMMON + (tokens % np.uint64((1 << 32) - COMMON)).astype(np.int64)).astype(np.uint32)


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every document.

    ``docs`` has ``doc_id`` (long) and ``text``. Tokens are the words of the text (A-Z read as a-z) and one end. The model learns from the documents
    whose crc32 of the id as text does not divide by ``folds``; the others are ``held_out``. ``base_score`` is the log10 probability
    under word counts with 0.1 added to each, ``score`` that under word pairs: each pair's discounted count after its
    context, and the word's own probability with the weight that the discount left. Null and empty texts are an end alone.
    Rows without ``doc_id`` are left out; rows that repeat an id are scored together.

    No task holds the whole model. Words are counted by parts of the hash space. Rare words go there to learn their count, and common ones, whose
    number is bounded, know it already. Then every pair goes to the part of its context, which counts the training pairs, builds a trie of them
    and scores all pairs that came. A very common context is spread over all parts by its next word; its whole count, the number of its different
    successors and the discount are found before and sent to all tasks, so the scores are the same for any number of parts.
    """
    spark = docs.sparkSession
    n_parts = parts_of(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), (~held_out).alias("train"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [tokens for block in text_blocks(batch.column("text")) for tokens in [_tokens(block)[0]]]
            words, counts = np.unique(np.concatenate(held) if held else np.empty(0, np.uint64), return_counts=True)
            yield from _table(_pack("counts", words % np.uint64(n_parts), n_parts, words, counts)).to_batches()

    def add_counts(table: pa.Table) -> pa.Table:
        words, counts = _unpack(table, "counts")
        words, where = np.unique(words, return_inverse=True)
        return _table(_pack("counts", words % np.uint64(n_parts), n_parts, words, np.bincount(where, weights=counts)))

    words = stored(texts.where("train").mapInArrow(count, PACKED).groupBy("part").applyInArrow(add_counts, PACKED), "word-counts")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, counts = _unpack(pa.Table.from_batches([batch]), "counts")
                yield pa.record_batch([pa.array([int(counts.sum())]), pa.array([len(found)])], names=["tokens", "words"])

    sums = words.mapInArrow(totals, "tokens long, words long").collect()
    n_tokens, n_words = sum(r.tokens for r in sums), sum(r.words for r in sums)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = _unpack(pa.Table.from_batches([batch]), "counts") if len(batch) else (np.empty(0, np.uint64), np.empty(0, np.int64))
            often = counts * COMMON > n_tokens
            yield pa.record_batch([pa.array([found[often].tobytes()]), pa.array([counts[often].tobytes()])], names=["words", "counts"])

    often = words.mapInArrow(common, "words binary, counts binary").collect()
    known = spark.sparkContext.broadcast(Unigrams(np.frombuffer(b"".join(r.words for r in often), np.uint64),
                                                  np.frombuffer(b"".join(r.counts for r in often), np.int64), n_tokens, n_words, n_parts))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), 6 << 20):
                tokens = _tokens(block)[0]
                names = _short(tokens, known.value.rank(tokens)).astype(np.uint64)
                pairs, counts = np.unique(np.concatenate([names[-1:], names[:-1]]) << np.uint64(32) | names, return_counts=True)
                yield from _table(_pack("learned", mix(pairs) % np.uint64(n_parts), n_parts, pairs, counts)).to_batches()

    n_groups = math.isqrt(n_parts)

    def count_kinds(table: pa.Table) -> pa.Table:
        """How many pairs occur once and twice, and how many different successors each spread context has."""
        pairs, counts = _unpack(table, "learned")
        pairs, where = np.unique(pairs, return_inverse=True)
        counts = np.bincount(where, weights=counts, minlength=len(pairs))
        spread = np.flatnonzero(known.value.spread)
        context = (pairs >> np.uint64(32)).astype(np.int64)
        kinds = np.bincount(context[context < len(known.value.words)], minlength=len(known.value.words))[spread]
        found = np.concatenate([[(counts == 1).sum(), (counts == 2).sum()], kinds])
        return _table(_pack("kinds", np.full(len(found), table.column("part")[0].as_py() % n_groups), n_groups, found))

    def add_kinds(table: pa.Table) -> pa.Table:
        found = _unpack(table, "kinds")[0].reshape(len(table), -1).sum(axis=0)
        return _table(_pack("kinds", np.full(len(found), table.column("part")[0].as_py()), n_groups, found))

    learned = texts.where("train").mapInArrow(learn, PACKED).groupBy("part").applyInArrow(count_kinds, PACKED)
    tables = [_unpack(_table([tuple(r)]), "kinds")[0] for r in learned.groupBy("part").applyInArrow(add_kinds, PACKED).collect()]
    once, twice, *kinds = np.sum(tables, axis=0).tolist() if tables else (0, 0)
    discount = min(0.99, max(0.1, (once + 1) / (once + 2 * twice + 1)))
    successors = spark.sparkContext.broadcast(np.array(kinds, dtype=np.int64))

    def context_part(context: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Part of each pair: that of its context, or one by the next word, too, where the context is spread."""
        unigrams = known.value
        small = context < len(unigrams.words)
        spread = np.zeros(len(context), dtype=bool)
        spread[small] = unigrams.spread[context[small]]
        return (context.astype(np.int64) + np.where(spread, following, 0)) % n_parts

    def send(rare: bool) -> object:
        def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, train = np.asarray(batch.column("doc_id")), np.asarray(batch.column("train").to_numpy(zero_copy_only=False), dtype=np.uint8)
                for block in text_blocks(batch.column("text"), 6 << 20):
                    yield from _table(pack_tokens(block, ids, train)).to_batches()

        def pack_tokens(block: Block, ids: np.ndarray, train: np.ndarray) -> list[tuple]:
            unigrams = known.value
            tokens, row = _tokens(block)
            rank = unigrams.rank(tokens)
            names = _short(tokens, rank)
            context = np.concatenate([names[-1:], names[:-1]])
            row += block.first_row
            mine = (rank < 0) == rare
            doc = ids[row]
            if rare:
                return _pack("rare", tokens[mine] % np.uint64(n_parts), n_parts, tokens[mine], context[mine], doc[mine], train[row[mine]])
            chance = np.log10(unigrams.chance(unigrams.counts[rank[mine]]))
            rows = _pack("pairs", context_part(context[mine], names[mine]), n_parts, context[mine], names[mine], chance, doc[mine], train[row[mine]])
            base = np.zeros(len(tokens))
            base[mine] = chance
            found = _sum_by(doc, np.ones(len(doc)), mine, base, np.zeros(len(doc)))
            return rows + _pack("sums", found[0] % n_parts, n_parts, *found)

        return tokens_of

    def meet_counts(table: pa.Table) -> pa.Table:
        unigrams = known.value
        found, counts = _unpack(table, "counts")
        tokens, context, doc, train = _unpack(table, "rare")
        order = np.argsort(found)
        at = np.minimum(np.searchsorted(found, tokens, sorter=order), max(len(found) - 1, 0))
        count = np.where(found[order][at] == tokens, counts[order][at], 0) if len(found) else np.zeros(len(tokens))
        chance = np.log10(unigrams.chance(count))
        names = _short(tokens, np.full(len(tokens), -1))
        rows = _pack("pairs", context_part(context, names), n_parts, context, names, chance, doc, train)
        totals_ = _sum_by(doc, np.zeros(len(doc)), count > 0, chance, np.zeros(len(doc)))
        return _table(rows + _pack("sums", totals_[0] % n_parts, n_parts, *totals_))

    def score_pairs(table: pa.Table) -> pa.Table:
        context, following, lower, doc, train = _unpack(table, "pairs")
        pairs = context.astype(np.uint64) << np.uint64(32) | following
        pairs, first, where, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
        learned = np.bincount(where, weights=train, minlength=len(pairs)).astype(np.int64)
        spread = np.flatnonzero(known.value.spread)
        trie = BigramTrie(pairs[learned > 0], learned[learned > 0], discount, (spread, known.value.counts[spread], successors.value))
        score = np.log10(trie.probability(pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF), 10.0 ** lower[first]))
        ids, total = _sum_by(doc, score[where])
        nothing = np.zeros(len(ids))
        passed = [r for r in zip(*(table.column(n).to_pylist() for n in table.column_names)) if r[1] == "sums"]
        return _table(passed + _pack("sums", ids % n_parts, n_parts, ids, nothing, nothing, nothing, total))

    def add_up(table: pa.Table) -> pa.Table:
        found = _sum_by(*_unpack(table, "sums"))
        types = [np.int64, np.int64, np.int64, float, float]
        return pa.table([pa.array(c.astype(t)) for c, t in zip(found, types)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rare = texts.mapInArrow(send(True), PACKED).union(words).groupBy("part").applyInArrow(meet_counts, PACKED)
    pairs = texts.mapInArrow(send(False), PACKED).union(rare)
    scored = pairs.groupBy("part").applyInArrow(score_pairs, PACKED).groupBy("part").applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
