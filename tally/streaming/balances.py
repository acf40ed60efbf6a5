"""Balances that a stream keeps between its micro-batches.

Every micro-batch is decided by the ordered scan that batch jobs use (``tally.operators.scan``), so a busy account is
split over tasks and none is held in memory whole. What it leaves, one row per account that it touched, is written under
its batch id next to the stream's progress. A batch reads only what earlier ones left, so one that runs again after a
restart starts from the same balances and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.scan import OK
from tally.streaming.common import check_order, read_stored, write_batch


class SavedBalances:
    """``key``, ``cents`` (null: the account does not exist) and ``last`` (order of its last decided row) at ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, batch_id: int) -> None:
        stored = read_stored(spark, path, f"key {key}, cents decimal(38,0), last long, batch long")
        newest = F.max_by(F.struct("cents", "last"), "batch").alias("_s")
        self.path, self.batch_id = path, batch_id
        self.rows = stored.where(F.col("batch") < batch_id).groupBy("key").agg(newest).select("key", "_s.cents", "_s.last")

    def openings(self, store: DataFrame) -> DataFrame:
        """Balances before this batch: those saved, and ``store`` (``key``, ``cents``) for accounts that no batch has touched."""
        untouched = store.join(self.rows, "key", "left_anti").select("key", F.col("cents").cast("decimal(38,0)").alias("cents"))
        return self.rows.where("cents IS NOT NULL").select("key", "cents").unionByName(untouched)

    def check(self, rows: DataFrame) -> None:
        """Stop when one of ``rows`` (``key``, ``order``) comes before a row of its account that was decided."""
        if self.batch_id == 0:
            return
        firsts = rows.groupBy("key").agg(F.min("order").alias("first"))
        late = firsts.join(self.rows, "key").where(F.col("first") <= F.col("last")).first()
        if late:
            check_order(late["first"], late["last"])

    def save(self, decided: DataFrame, openings: DataFrame) -> None:
        """Keep what ``decided`` (``key``, ``order``, ``status``, ``cents``) leaves on each account."""
        after = decided.groupBy("key").agg(
            F.max_by(F.when(F.col("status") == OK, F.col("cents")), F.when(F.col("status") == OK, F.col("order"))).alias("_after"),
            F.max("order").alias("last"))
        left = after.join(openings, "key", "left").select("key", F.coalesce("_after", "cents").cast("decimal(38,0)").alias("cents"), "last")
        write_batch(left, self.path, self.batch_id)
