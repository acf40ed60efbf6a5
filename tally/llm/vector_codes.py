"""Vectors compressed to one short code per part, with codebooks fitted exactly over all rows."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.metric_tree import build_tree, entry_codes, entry_totals
from tally.llm.storage import stored

SCALE = 4096
#: Vectors whose trees share a row, and the largest size of a component, so that errors fit 64 bits.
TOGETHER, LARGEST = 8192, 1 << 15


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    values = np.asarray(vectors.flatten()).astype(np.float64)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST} in size can't be coded")
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, length)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """One row per vector: ``vec_id``, ``code``, ``error``, ``label_error``, ``codebooks_sha256`` and ``label``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``; other columns are ignored. Components
    become whole numbers, ``floor(4096 * x)``, and vectors are cut into ``parts`` equal parts. The codebook of a part starts
    as that part of the ``entries`` vectors with the smallest ids. Each round gives every part to its nearest entry (ties to
    the lower index) and moves each entry to the mean of its parts, rounded down; an entry without parts stays. ``code``
    holds the final entry of each part as two hex digits, ``error`` the squared distances to them, ``label_error`` the sum
    of ``error`` over all rows of the same label, null being one, ``codebooks_sha256`` the checksum of all entries.

    Rows without id or vector, with null or non-finite components, or with another length than the vector of the smallest
    id are left out. With fewer rows than ``entries`` the codebooks are that short. Repeated rows are coded each time.
    Components beyond 32,768 in size raise an error.

    Metric trees over the parts are built and written once. A round sends the codebooks, a few kilobytes, to all tasks, and
    each task returns one sum per entry and component, mostly from whole balls of the trees.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    kept = vectors.where(f"vec_id IS NOT NULL AND size(embedding) > 0 AND {finite}").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    smallest = kept.orderBy("vec_id", "embedding")
    length = len(found[0].embedding) if (found := smallest.take(1)) else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    books = _whole(first.column("embedding").combine_chunks(), length)
    books = np.ascontiguousarray(books.reshape(-1, parts, length // parts).swapaxes(0, 1))
    label_type = kept.schema["label"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            points = _whole(table.column("embedding").combine_chunks(), length)
            trees = [pickle.dumps(build_tree(part)) for part in np.split(points, parts, axis=1)]
            ends = pa.array([0, len(table)], pa.int32())
            return pa.record_batch({"ids": pa.ListArray.from_arrays(ends, table.column("vec_id").combine_chunks()),
                                    "labels": pa.ListArray.from_arrays(ends, table.column("label").combine_chunks()),
                                    "trees": pa.array([trees], pa.list_(pa.binary()))})

        for batch in batches:
            while len(batch):
                part = batch.slice(0, TOGETHER - sum(map(len, held)))
                held.append(part)
                batch = batch.slice(len(part))
                if sum(map(len, held)) == TOGETHER:
                    yield row()
                    held.clear()
        if held:
            yield row()

    planted = stored(kept.mapInArrow(plant, f"ids array<long>, labels array<{label_type}>, trees array<binary>"), "vector-trees")

    def moved(books: np.ndarray) -> np.ndarray:
        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for trees in batch.column("trees"):
                    for part, tree in enumerate(trees.as_py()):
                        more, n = entry_totals(pickle.loads(tree), books[part])
                        sums[part] += more
                        counts[part] += n[:, None]
            yield pa.record_batch({"place": np.arange(books.size), "total": sums.ravel(), "n": counts.ravel()})

        found = planted.select("trees").mapInArrow(gather, "place long, total long, n long").groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        new = books.ravel().tolist()
        for place, total, n in found.collect():
            if n:
                new[place] = int(total) // n
        return np.array(new, np.int64).reshape(books.shape)

    for _ in range(rounds):
        books = moved(books)
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = [entry_codes(pickle.loads(tree), books[part]) for part, tree in enumerate(batch.column("trees")[i].as_py())]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                yield pa.record_batch({"vec_id": batch.column("ids").slice(i, 1).flatten(), "code": pa.array([c.tobytes().hex() for c in codes]),
                                       "error": sum(e for _, e in found), "label": batch.column("labels").slice(i, 1).flatten()})

    coded = stored(planted.mapInArrow(code, f"vec_id long, code string, error long, label {label_type}"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"), "label")
