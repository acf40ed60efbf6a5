"""Remove passages that an earlier document, or an earlier place of the same one, already has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.buckets import by_part, unpack
from tally.llm.hashing import Words, small_batches, split_words, text_blocks, window_hashes
from tally.llm.storage import parts_of

KEYS = "part int, known boolean, key binary, doc binary"
WINDOWS = "part int, known boolean, key binary, check binary, doc binary, start binary"
_TYPES = {"part": pa.int32(), "known": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.record_batch([pa.array(c, _TYPES.get(n, pa.binary())) for n, c in zip(names, columns)], names=names)


def anchors(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window of ``span`` words that lies in one row, the hash that stands for the window, and its place.

    That is the smallest hash among the window's runs of half its length. Equal windows have equal ones, and
    neighbouring windows mostly share theirs, so a text has far fewer of them than windows.
    """
    half = span // 2
    runs = window_hashes(words.hashes, half)
    counts = np.maximum(np.diff(words.bounds) - span + 1, 0)
    if not counts.sum():
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    smallest = runs[:len(runs) - span + half].copy()
    place = np.zeros(len(smallest), dtype=np.int8)
    for j in range(1, span - half + 1):
        other = runs[j:j + len(smallest)]
        place[other < smallest] = j
        np.minimum(smallest, other, out=smallest)
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(words.bounds[:-1] - ends + counts, counts)
    return starts, smallest[starts], starts + place[starts]


def remove_repeats(docs: DataFrame, span: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``, the words left, joined by blanks.

    ``docs`` has ``doc_id`` (long) and ``text``. A word goes if some window of ``span`` words around it also starts earlier: in a
    document with a smaller id, or further up in the same one. Windows are judged on the texts as given, so of a passage that
    many documents share exactly the first copy stays. Words are runs without blanks, taken as they are; null texts have none.

    Three steps keep the work in proportion to the text. Tasks send the few hashes that stand for windows, and those met twice
    come back to their documents. Only windows with such a hash are then compared, each by 96 bits of hash. Copies inside a task
    are settled there, so a passage that every document has travels once from each task. Rows without ``doc_id`` are left
    out; a repeated id must carry the same text. Other columns are ignored.
    """
    n_parts = parts_of(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held = np.asarray(batch.column("doc_id")), []
            for block in text_blocks(batch.column("text")):
                words = split_words(block)
                _, keys, place = anchors(words, span)
                new = np.ones(len(keys), dtype=bool)
                new[1:] = place[1:] != place[:-1]
                row = np.searchsorted(words.bounds, place[new], side="right") - 1
                held.append((keys[new], ids[block.first_row + row]))
            if held:
                yield settle(*(np.concatenate(x) for x in zip(*held)))

    def settle(keys: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys, kind="stable")
        keys, doc = keys[order], doc[order]
        first = np.ones(len(keys), dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        several = ~first
        several[:-1] |= ~first[1:]
        rows = [(p, False, k, d) for p, k, d in by_part(keys[first] % np.uint64(n_parts), n_parts, keys[first], doc[first])]
        rows += [(p, True, k, d) for p, k, d in by_part(doc[several] % n_parts, n_parts, keys[several], doc[several])]
        return _batch(rows, KEYS)

    def meet_keys(table: pa.Table) -> pa.Table:
        known = table.column("known").combine_chunks()
        sent = table.filter(pa.compute.invert(known))
        keys, doc = unpack(sent.column("key"), np.uint64), unpack(sent.column("doc"), np.int64)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        several = np.append(same, False) | np.append(False, same) if len(keys) else np.empty(0, bool)
        settled = table.filter(known)
        keys = np.concatenate([keys[order][several], unpack(settled.column("key"), np.uint64)])
        doc = np.concatenate([doc[order][several], unpack(settled.column("doc"), np.int64)])
        return pa.Table.from_batches([_batch([(p, True, k, d) for p, k, d in by_part(doc % n_parts, n_parts, keys, doc)], KEYS)])

    def gather_keys(table: pa.Table) -> pa.Table:
        return per_document(unpack(table.column("doc"), np.int64), unpack(table.column("key"), np.uint64), "keys")

    def per_document(doc: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
        order = np.argsort(doc, kind="stable")
        doc, values = doc[order], values[order]
        ids, starts = np.unique(doc, return_index=True)
        ends = np.append(starts, len(doc))
        return pa.table({"id": ids, name: pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted, held = np.asarray(batch.column("id")), batch.column("keys").to_pylist(), []
            for block in text_blocks(batch.column("text")):
                words = split_words(block)
                starts, keys, _ = anchors(words, span)
                row = np.searchsorted(words.bounds, starts, side="right") - 1
                cuts = np.searchsorted(row, np.arange(len(words.bounds)))
                hit = np.zeros(len(starts), dtype=bool)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if b > a:
                        hit[a:b] = np.isin(keys[a:b], np.frombuffer(wanted[block.first_row + i], np.uint64))
                starts, row = starts[hit], row[hit]
                held.append((window_hashes(words.hashes, span)[starts], window_hashes(words.hashes, span, seed=1)[starts].astype(np.uint32),
                             ids[block.first_row + row], (starts - words.bounds[row]).astype(np.int32)))
            if held:
                yield settle_windows(*(np.concatenate(x) for x in zip(*held)))

    def later(key: np.ndarray, check: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by window and place, and a mask of the places that are not their window's first."""
        order = np.lexsort((start, doc, check, key))
        again = np.zeros(len(order), dtype=bool)
        again[1:] = (key[order][1:] == key[order][:-1]) & (check[order][1:] == check[order][:-1])
        return order, again

    def settle_windows(*columns: np.ndarray) -> pa.RecordBatch:
        order, again = later(*columns)
        key, check, doc, start = (c[order] for c in columns)
        first = ~again
        rows = [(p, False, *x) for p, *x in by_part(key[first] % np.uint64(n_parts), n_parts, key[first], check[first], doc[first], start[first])]
        rows += [(p, True, b"", b"", *x) for p, *x in by_part(doc[again] % n_parts, n_parts, doc[again], start[again])]
        return _batch(rows, WINDOWS)

    def meet_windows(table: pa.Table) -> pa.Table:
        known = table.column("known").combine_chunks()
        sent, settled = table.filter(pa.compute.invert(known)), table.filter(known)
        columns = [unpack(sent.column(n), t) for n, t in (("key", np.uint64), ("check", np.uint32), ("doc", np.int64), ("start", np.int32))]
        order, again = later(*columns)
        doc = np.concatenate([columns[2][order][again], unpack(settled.column("doc"), np.int64)])
        start = np.concatenate([columns[3][order][again], unpack(settled.column("start"), np.int32)])
        rows = [(p, True, b"", b"", *x) for p, *x in by_part(doc % n_parts, n_parts, doc, start)]
        return pa.Table.from_batches([_batch(rows, WINDOWS)])

    def gather_windows(table: pa.Table) -> pa.Table:
        return per_document(unpack(table.column("doc"), np.int64), unpack(table.column("start"), np.int32), "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text, starts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("starts").to_pylist()):
                words = (text.as_py() or "").encode().split()
                n_words = len(words)
                if starts:
                    steps = np.zeros(n_words + span, dtype=np.int64)
                    at = np.frombuffer(starts, np.int32)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + span, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:n_words] == 0)]
                kept = b" ".join(words)
                rows.append((doc_id, n_words, n_words - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    shared = texts.mapInArrow(send_keys, KEYS).groupBy("part").applyInArrow(meet_keys, KEYS)
    keys = shared.groupBy("part").applyInArrow(gather_keys, "id long, keys binary")
    suspects = texts.join(keys, texts.doc_id == keys.id).select("id", "text", "keys")
    windows = suspects.mapInArrow(send_windows, WINDOWS).groupBy("part").applyInArrow(meet_windows, WINDOWS)
    repeats = windows.groupBy("part").applyInArrow(gather_windows, "id long, starts binary")
    return (texts.join(repeats, texts.doc_id == repeats.id, "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))
