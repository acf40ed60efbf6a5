"""Link rows that share a bucket key, with packed arrays in place of a row for each key.

Similarity joins hash every text to many bucket keys. As table rows those keys would cost tens of
bytes each; here a task sends one packed row to each part of the key space. Keys that repeat inside a
task are linked there and only one of them travels on, so a very common key reaches its part once from
each task however many rows carry it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tally.llm.storage import parts_of

#: A task deals this many keys at a time, to this many parts for each shuffle partition: sorting them takes several times
#: their memory, in every task at once.
HELD_KEYS, FINER = 250_000, 4
PACKED = "part int, links boolean, first binary, second binary"


def by_part(part: np.ndarray, n_parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """For each part that has entries: its number and the packed bytes of its slice of every column."""
    order = np.argsort(part.astype(np.uint16 if n_parts < 1 << 16 else np.uint32), kind="stable")
    cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
    sorted_columns = [c[order] for c in columns]
    for p in np.flatnonzero(np.diff(cuts)):
        yield (int(p), *(c[cuts[p]:cuts[p + 1]].tobytes() for c in sorted_columns))


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All packed arrays of a binary column, joined."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def packed_view(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """``unpack`` without a copy of its own where the column is in one piece."""
    whole = column.combine_chunks()
    if isinstance(whole, pa.ChunkedArray):
        return np.concatenate([packed_view(pa.chunked_array([part]), dtype) for part in whole.chunks] or [np.empty(0, dtype)])
    if not len(whole):
        return np.empty(0, dtype)
    ends = np.frombuffer(whole.buffers()[1], dtype=np.int32)[whole.offset:whole.offset + len(whole) + 1]
    return np.frombuffer(whole.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]].view(dtype)


def _link(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest id of each key's entries: mask of those entries in (key, id) order, that order, and each entry's leader."""
    order = np.lexsort((ids, keys))
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    leader = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
    return order, first, leader


def bucket_links(rows: DataFrame, keyed: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Links ``a``, ``b`` (a > b) that connect all ids sharing a key.

    ``keyed`` makes columns ``id`` (long) and ``keys`` (array of long) of the batches of ``rows``, which otherwise has
    them. It runs in the Python step that deals the keys: a step of its own would double the Python workers of every
    task, and so their memory. Of each key's ids every one is linked
    to the smallest that its task or part has seen: as many links as entries at most, never all pairs. Only the upper
    half of a key travels, next to its part, so once in a while two different keys count as one: links say which
    ids to compare, not which are alike.
    """
    n_parts = FINER * parts_of(rows.sparkSession)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "links", "first", "second"])

    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, ids = (np.concatenate(x) for x in zip(*held))
        order, first, leader = _link(keys, ids)
        keys, ids = keys[order], ids[order]
        short = (keys[first] >> np.uint64(32)).astype(np.uint32)
        rows = [(p, False, a, b) for p, a, b in by_part((keys[first] % np.uint64(n_parts)), n_parts, short, ids[first])]
        joined = ~first & (ids != leader)
        rows += [(p, True, a, b) for p, a, b in by_part((ids[joined] % n_parts), n_parts, ids[joined], leader[joined])]
        return batch(rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for b in keyed(batches):
            keys = b.column("keys").combine_chunks() if isinstance(b.column("keys"), pa.ChunkedArray) else b.column("keys")
            counts = np.asarray(keys.value_lengths().fill_null(0))
            held.append((np.asarray(keys.flatten()).astype(np.int64).view(np.uint64), np.repeat(np.asarray(b.column("id")), counts)))
            if sum(len(k) for k, _ in held) >= HELD_KEYS:
                yield send(held)
                held = []
        if held:
            yield send(held)

    def join(table: pa.Table) -> pa.Table:
        links = table.column("links")
        entries, known = table.filter(pc.invert(links)), table.filter(links)
        keys, ids = packed_view(entries.column("first"), np.uint32), packed_view(entries.column("second"), np.int64)
        found = [(packed_view(known.column("first"), np.int64), packed_view(known.column("second"), np.int64))]
        # One sixteenth of the keys at a time: sorting takes several times the memory of what is sorted.
        for low in range(16):
            some = np.flatnonzero(keys >> np.uint32(28) == low)
            order, first, leader = _link(keys[some], ids[some])
            a, b = ids[some][order][~first], leader[~first]
            found.append((a[a != b], b[a != b]))
        a, b = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.ones(len(a), dtype=bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        return pa.table({"a": a[new], "b": b[new]})

    return rows.mapInArrow(deal, PACKED).groupBy("part").applyInArrow(join, "a long, b long")
