"""Approximate nearest neighbours: a neighbour graph built by NN-descent and searched greedily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.hashing import mix, window_hashes
from tally.llm.storage import parts_of, stored

LISTS = "segment long, id long, near array<long>, score array<float>"


def _unit(packed: pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype=dtype).reshape(len(packed), -1)


def _best(owner: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Positions of each owner's ``most`` best different neighbours, by owner and then score."""
    order = np.lexsort((-score, near, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (near[order][1:] != near[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    order = order[new]
    order = order[np.lexsort((-score[order], owner[order]))]
    first = np.searchsorted(owner[order], owner[order], side="left")
    return order[np.arange(len(order)) - first < most]


def _lists(segment: int, owner: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> pa.Table:
    """Rows of LISTS with each owner's best neighbours."""
    kept = _best(owner, near, score, most)
    ids, starts = np.unique(owner[kept], return_index=True)
    ends = pa.array(np.append(starts, len(kept)).astype(np.int32))
    return pa.table({"segment": np.full(len(ids), segment), "id": ids, "near": pa.ListArray.from_arrays(ends, pa.array(near[kept])),
                     "score": pa.ListArray.from_arrays(ends, pa.array(score[kept].astype(np.float32)))})


def distinct_vectors(embeddings: DataFrame, copies: int) -> DataFrame:
    """Each different vector once: ``id`` (smallest), ``copies`` (its smallest ids), ``vector`` (as packed doubles) and ``size``.

    Null and zero vectors and those with null or non-finite components are left out. Copies inside a task shrink before they travel.
    """
    n_parts = parts_of(embeddings.sparkSession)
    usable = (embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
              .where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"))

    def shrink(vectors: list[bytes], ids: list[list[int]]) -> pa.Table:
        held: dict[bytes, list[int]] = {}
        for vector, some in zip(vectors, ids):
            held[vector] = sorted({*held.get(vector, ()), *some})[:copies]
        parts = [int(mix(window_hashes(np.frombuffer(v, np.uint64), len(v) // 8))[0] % np.uint64(n_parts)) for v in held]
        return pa.table({"part": pa.array(parts, pa.int32()), "vector": pa.array(list(held), pa.binary()), "copies": pa.array(list(held.values()), pa.list_(pa.int64()))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [(np.array(v) + 0.0).tobytes() for v in batch.column("embedding").to_pylist()]
            yield from shrink(vectors, [[i] for i in batch.column("vec_id").to_pylist()]).to_batches()

    schema = "part int, vector binary, copies array<long>"
    packed = usable.mapInArrow(pack, schema).groupBy("part").applyInArrow(lambda t: shrink(t.column("vector").to_pylist(), t.column("copies").to_pylist()), schema)
    return packed.select(F.element_at("copies", 1).alias("id"), "copies", "vector", (F.octet_length("vector") / 8).cast("int").alias("size"))


def neighbour_graph(nodes: DataFrame, degree: int = 24, tables: int = 12, leaf: int = 500, rounds: int = 2, segment_size: int = 65_536) -> DataFrame:
    """Near neighbours of every node of its segment, as ``segment``, ``id``, ``near`` and ``score`` (cosines, best first).

    ``nodes`` has ``segment``, ``id`` and ``unit`` (packed 32-bit unit vector). The lists start from random projections: nodes on the same
    side of some random planes are compared with each other. Each round of NN-descent then joins every node with the vectors
    of its neighbours and of the nodes it is a neighbour of, compares those with each other, and keeps the best for each.
    """
    n_parts = parts_of(nodes.sparkSession)
    bits = max(0, int(np.log2(segment_size / leaf)))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sizes = np.array([len(u) for u in batch.column("unit").to_pylist()])
                for size in np.unique(sizes):
                    some = batch.filter(pa.array(sizes == size))
                    units = _unit(some.column("unit"))
                    for table in range(tables):
                        planes = np.random.default_rng(table).standard_normal((units.shape[1], bits)).astype(np.float32)
                        code = ((units @ planes) > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(units), np.int64)
                        yield pa.record_batch({"segment": some.column("segment"), "bucket": code * tables + table, "id": some.column("id"), "unit": some.column("unit")})

    def compare(table: pa.Table) -> pa.Table:
        ids, units = np.asarray(table.column("id")), _unit(table.column("unit"))
        order = np.argsort(units @ np.random.default_rng(99).standard_normal(units.shape[1]).astype(np.float32))
        found = []
        for low in range(0, len(ids), 2 * leaf):
            own = order[low:low + 2 * leaf]
            scores = units[own] @ units[own].T
            np.fill_diagonal(scores, -2)
            most = min(degree, len(own) - 1)
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most > 0 else np.empty((len(own), 0), np.int64)
            found.append((np.repeat(ids[own], most), ids[own][best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()))
        return _lists(table.column("segment")[0].as_py(), *(np.concatenate(x) for x in zip(*found)), degree)

    def merge(table: pa.Table) -> pa.Table:
        near = table.column("near").combine_chunks()
        owner = np.repeat(np.asarray(table.column("id")), np.asarray(near.value_lengths()))
        return _lists(table.column("segment")[0].as_py(), owner, np.asarray(near.flatten()), np.asarray(table.column("score").combine_chunks().flatten()), degree)

    def merged(lists: DataFrame) -> DataFrame:
        return stored(lists.groupBy("segment", F.pmod("id", F.lit(n_parts))).applyInArrow(lambda key, t: merge(t), LISTS), "neighbour-lists")

    def meet(table: pa.Table) -> pa.Table:
        middle, ids, units = np.asarray(table.column("middle")), np.asarray(table.column("id")), _unit(table.column("unit"), np.float16)
        order = np.lexsort((mix(ids.astype(np.uint64) ^ middle.astype(np.uint64)), ~np.asarray(table.column("forward").to_numpy()), middle))
        cuts = np.flatnonzero(np.diff(middle[order], prepend=middle[order[0]] - 1, append=middle[order[-1]] + 1))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:min(b, a + 2 * degree)]
            around = units[own].astype(np.float32)
            scores = around @ around.T
            scores[ids[own][:, None] == ids[own][None, :]] = -2
            most = min(6, len(own) - 1)
            if most > 0:
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                found.append((np.repeat(ids[own], most), ids[own][best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()))
        if not found:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        owner, near, score = (np.concatenate(x) for x in zip(*found))
        real = score > -2
        return _lists(table.column("segment")[0].as_py(), owner[real], near[real], score[real], degree)

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = [np.frombuffer(u, np.float32).astype(np.float16).tobytes() for u in batch.column("unit").to_pylist()]
            yield pa.record_batch({"segment": batch.column("segment"), "id": batch.column("id"), "unit": pa.array(half, pa.binary())})

    graph = merged(nodes.mapInArrow(sides, "segment long, bucket long, id long, unit binary").groupBy("segment", "bucket").applyInArrow(compare, LISTS))
    small = stored(nodes.select("segment", "id", "unit").mapInArrow(halve, "segment long, id long, unit binary"), "half-vectors")
    for _ in range(rounds):
        links = graph.select("segment", F.col("id").alias("a"), F.explode("near").alias("b"))
        both = links.select("segment", F.col("a").alias("middle"), F.col("b").alias("id"), F.lit(True).alias("forward")).union(
            links.select("segment", F.col("b"), F.col("a"), F.lit(False)))
        around = both.join(small, ["segment", "id"])
        graph = merged(graph.union(around.groupBy("segment", F.pmod("middle", F.lit(n_parts))).applyInArrow(lambda key, t: meet(t), LISTS)))
    return graph


class Segment:
    """The nodes of one segment with their neighbours both ways, for greedy search."""

    def __init__(self, table: pa.Table):
        order = np.argsort(np.asarray(table.column("id")))
        table = table.take(pa.array(order))
        self.ids, self.copies = np.asarray(table.column("id")), table.column("copies").to_pylist()
        self.vectors = _unit(table.column("vector"), np.float64)
        self.units = (self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)).astype(np.float32)
        near = table.column("near").combine_chunks()
        a = np.repeat(np.arange(len(self.ids)), np.asarray(near.value_lengths().fill_null(0)))
        b = np.searchsorted(self.ids, np.asarray(near.flatten()))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        self.around = b[np.argsort(a, kind="stable")]
        self.bounds = np.searchsorted(np.sort(a), np.arange(len(self.ids) + 1))
        self.entries = np.random.default_rng(3).choice(len(self.ids), min(len(self.ids), 500), replace=False)

    def search(self, query_id: int, vector: np.ndarray, k: int, beam: int) -> list[tuple[int, float]]:
        """The ``k`` nearest ids found other than the query's own, with their cosines.

        The search keeps the ``beam`` nearest nodes seen, looks at all neighbours of those it has not looked at, and stops
        when a step brings nothing nearer.
        """
        unit = (vector / np.linalg.norm(vector)).astype(np.float32)
        own = np.searchsorted(self.ids, query_id)
        held = np.append(self.entries, own) if own < len(self.ids) and self.ids[own] == query_id else self.entries
        held = np.unique(held)
        seen, open_ = np.zeros((2, len(self.ids)), dtype=bool)
        seen[held] = open_[held] = True
        scores = self.units[held] @ unit
        while True:
            best = np.argsort(-scores)[:beam]
            held, scores = held[best], scores[best]
            todo = held[open_[held]]
            if not len(todo):
                break
            open_[todo] = False
            reached = np.concatenate([self.around[self.bounds[t]:self.bounds[t + 1]] for t in todo])
            reached = np.unique(reached[~seen[reached]])
            seen[reached] = open_[reached] = True
            held, scores = np.concatenate([held, reached]), np.concatenate([scores, self.units[reached] @ unit])
        top = held[:4 * k + 4]
        exact = (self.vectors[top] * vector).sum(axis=1) / (np.sqrt((self.vectors[top] ** 2).sum(axis=1)) * np.sqrt((vector ** 2).sum()))
        found = [(-score, i) for node, score in zip(top, exact.tolist()) for i in self.copies[node] if i != query_id]
        return [(i, -score) for score, i in sorted(found)[:k]]


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 5, beam: int = 300, segment_size: int = 65_536, block: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each query the ``k`` nearest vectors found by cosine.

    ``embeddings`` and ``queries`` have ``vec_id`` (long) and ``embedding``. All vectors are indexed, in segments of about ``segment_size``; a query
    searches the graph of each segment from its own node, if it has one there, and some fixed entries. Queries go through
    the segments in blocks, so a task holds one segment and one block. Scores are computed in double precision from the original vectors, ties
    go to the smaller id, and the query's own row is no candidate. A larger ``beam`` finds more of the true neighbours.

    Null and zero vectors and those with null or non-finite components take no part on either side; vectors of different lengths are never
    compared. Equal vectors are searched once and all count. Other columns are ignored.
    """
    distinct = stored(distinct_vectors(embeddings, k + 1), "distinct-vectors")
    counts = distinct.groupBy("size").agg(F.ceil(F.count("*") / segment_size).alias("n_segments"))
    segment = F.col("size").cast("long") * (1 << 32) + F.pmod(F.xxhash64("id"), "n_segments")

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(v) for v in batch.column("vector").to_pylist()]
            packed = [(v / np.linalg.norm(v)).astype(np.float32).tobytes() for v in rows]
            yield pa.record_batch({"segment": batch.column("segment"), "id": batch.column("id"), "unit": pa.array(packed, pa.binary())})

    nodes = stored(distinct.join(counts, "size").select(segment.alias("segment"), "size", "id", "copies", "vector"), "vector-nodes")
    graph = neighbour_graph(nodes.select("segment", "id", "vector").mapInArrow(units, "segment long, id long, unit binary"), segment_size=segment_size)

    asked = distinct_vectors(queries, 1 << 30).select(F.explode("copies").alias("query_id"), "vector", "size")
    asked = stored(asked, "query-vectors")
    n_blocks = max(1, -(-asked.count() // block))
    spread = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int"))
    targets = nodes.select("segment", "size").distinct().toDF("segment", "size")
    sent = spread.join(targets, "size").select("segment", "block", "query_id", "vector")
    held = (nodes.join(graph.select("segment", "id", "near"), ["segment", "id"], "left")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select("segment", "block", "id", "copies", "vector", "near"))

    def search(indexed: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if len(indexed) and len(wanted):
            index = Segment(indexed)
            for query_id, vector in zip(wanted.column("query_id").to_pylist(), wanted.column("vector").to_pylist()):
                rows += [(query_id, *found) for found in index.search(query_id, np.frombuffer(vector), k, beam)]
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64()])], names=["query_id", "vec_id", "score"])

    found = held.groupBy("segment", "block").cogroup(sent.groupBy("segment", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
