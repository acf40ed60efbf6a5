"""Connected components of a table of links: union-find spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each run of links by links from every id to the smallest id it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            root = x
            while (up := parent.get(root, root)) != root:
                root = up
            while x != root:
                parent[x], x = root, parent.get(x, x)
            return root

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
        out = [(x, r) for x in list(parent) if (r := find(x)) != x]
        yield pa.record_batch([pa.array([x for x, _ in out], pa.int64()), pa.array([r for _, r in out], pa.int64())], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable from it, for every id of ``links`` (long columns a, b).

    Partitions first shrink their own links with union-find. Then each round hangs every neighbour of an id
    on the smallest one around it, first for larger and then for smaller neighbours, until nothing
    moves; the number of rounds grows with the logarithm of a component's width. Rounds are written to the
    shared folder, and a well-connected id costs a partial minimum, not a gathered list. Links with a null
    end and links of an id to itself say nothing and are skipped. The links themselves are written first: a Python step
    that makes them would otherwise share its tasks with the union-find, at two Python workers each.
    """
    clean = stored(links.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select("a", "b"), "links")
    pairs = stored(clean.mapInArrow(_local_union_find, "a long, b long").distinct(), "components")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        pairs = stored(small.select("x.a", F.col("x.m").alias("b")).where("a != b").distinct(), "components")
    roots = pairs.select(F.col("b").alias("id")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
