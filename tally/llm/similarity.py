"""Exact Jaccard comparison inside candidate groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.storage import parts_of, stored

#: A task compares two chunks at a time; a chunk holds about this many grams, each member counting for LEAST at least.
CHUNK_GRAMS, LEAST = 2_000_000, 2_000
#: Groups of more than one chunk whose chunk numbers are sent to all tasks; beyond that they are joined.
MOST_SENT = 200_000


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of values that each two of the given duplicate-free sets share."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    holders = np.diff(np.append(starts, len(values)))
    shared = np.zeros((n, n), dtype=np.float32)
    often = holders > 32
    column = np.repeat(np.cumsum(often) - 1, holders)
    in_often = np.repeat(often, holders)
    width = max(1, 16_000_000 // n)
    for low in range(0, int(often.sum()), width):
        here = in_often & (column >= low) & (column < low + width)
        held = np.zeros((n, min(width, int(often.sum()) - low)), dtype=np.float32)
        held[owner[here], column[here] - low] = 1
        shared += held @ held.T
    values, owner = values[~in_often], owner[~in_often]
    for step in range(1, 32):
        same = np.flatnonzero(values[step:] == values[:-step])
        if not len(same):
            break
        found = np.bincount(owner[same] * n + owner[same + step], minlength=n * n).reshape(n, n)
        shared += found + found.T
    return shared


def compare(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, threshold: float, across: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each member the smallest id that it reaches over similar pairs, and its number of similar members.

    With ``across`` only pairs of two ``sides`` count, so none if all are on one.
    """
    order = np.argsort(ids)
    sizes = np.array([len(sets[i]) for i in order], dtype=np.float32)
    shared = shared_grams([sets[i] for i in order])
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(similar, False)
    if across:
        similar &= sides[order][:, None] != sides[order][None, :]
    root = np.arange(len(ids))
    while True:
        lower = np.minimum(root, np.where(similar, root[None, :], len(ids)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    roots, links = np.empty_like(ids), np.empty(len(ids), dtype=np.int64)
    roots[order], links[order] = ids[order][root], similar.sum(axis=1)
    return roots, links


def packed_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The sets of a binary column of packed 64-bit values."""
    return [np.frombuffer(packed, dtype=np.uint64) for packed in column.to_pylist()]


def similar_classes(members: DataFrame, threshold: float,
                    sets_of: Callable[[pa.ChunkedArray], list[np.ndarray]] = packed_sets) -> DataFrame:
    """``id``, ``class`` (smallest id of its connected similar members) and ``n_links`` (similar members of its own).

    ``members``: ``id``, ``component`` (candidate group), ``n_grams`` and ``grams`` (packed, sorted, duplicate-free
    64-bit values). Where texts are smaller than their sets, ``grams`` may hold texts, of which ``sets_of`` makes the sets
    in the task that compares them; ``n_grams`` may then be an upper bound. All pairs of a group are compared and none is written out. A large group is cut into
    chunks, and every two chunks meet in a task of their own, so memory stays bounded while no pair is missed. Small
    groups are compared one after another, about a chunk of them in each call.
    """
    size = F.sum(F.greatest("n_grams", F.lit(LEAST)))
    bins = max(4 * parts_of(members.sparkSession), (members.agg(size).first()[0] or 0) // CHUNK_GRAMS)
    chunks = members.groupBy("component").agg(
        F.ceil(size / CHUNK_GRAMS).cast("int").alias("chunks"))
    several = chunks.where("chunks > 1")
    several = F.broadcast(several) if several.count() <= MOST_SENT else several
    dealt = (members.join(several, "component", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("bin", F.when(F.col("chunks") > 1, F.xxhash64("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins))))
             .select("bin", "id", "grams", "component", "chunk", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high")))

    def verify(table: pa.Table) -> pa.Table:
        ids, component, chunk = (np.asarray(table.column(c)) for c in ("id", "component", "chunk"))
        sets = sets_of(table.column("grams"))
        across = len(table) > 0 and table.column("low")[0] != table.column("high")[0]
        roots, links = np.empty_like(ids), np.empty_like(ids)
        order = np.argsort(component, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            roots[group], links[group] = compare(ids[group], [sets[i] for i in group], chunk[group], threshold, across)
        return pa.table({"id": ids, "root": roots, "n_links": links})

    found = stored(dealt.groupBy("bin", "low", "high").applyInArrow(verify, "id long, root long, n_links long"), "similar")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(classes, "id", "left")
            .select("id", F.coalesce("component", "id").alias("class"), "n_links"))
