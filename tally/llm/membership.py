"""Join long texts with a set of ids without moving the texts that are not in it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never takes more than 16 MB. Beyond some ten million ids it lets more strangers through, which costs time only.
MOST_BITS = 1 << 27


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def id_filter(ids: DataFrame, hashed: bool = False) -> Broadcast:
    """A bitmap with a bit for the hash of every id in the only column of ``ids``, sent to all tasks.

    ``hashed`` ids are hashes already and stand for themselves.
    """
    n_bits = 1 << 15
    while n_bits < min(MOST_BITS, 12 * ids.count()):
        n_bits *= 2
    place = F.pmod(F.col(ids.columns[0]) if hashed else F.xxhash64(ids.columns[0]), F.lit(n_bits))
    words = ids.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits")).toArrow()
    bitmap = np.zeros(n_bits // 64, dtype=np.int64)
    bitmap[np.asarray(words.column("word"))] = np.asarray(words.column("bits"))
    return ids.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may belong to an id of the set; false is certain."""
    place = hashes.view(np.uint64) % np.uint64(len(bitmap) * 64)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def maybe_in(column: Column, sent: Broadcast) -> Column:
    """``may_hold`` for a column of ids."""
    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(sent.value, hashes.to_numpy()))

    return test(F.xxhash64(column))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in the only column of ``ids``; rows without ``doc_id`` stay."""
    sent, maybe, gone = id_filter(ids), free_name(docs, "maybe"), free_name(docs, "gone")
    marked = docs.withColumn(maybe, maybe_in(F.col("doc_id").cast("long"), sent))
    left = marked.where(F.col(maybe)).join(ids.toDF(gone), F.col("doc_id") == F.col(gone), "left_anti")
    return marked.where(~F.col(maybe)).union(left).drop(maybe)
