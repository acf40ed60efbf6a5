"""Settling the teller request log as a stream, with per-account state across restarts.

Each micro-batch is cleaned and settled as the batch job does it, on the balances that earlier batches left or, for an
account that none has touched, on the opening store. These balances never expire, and rows are applied in ``seq`` order,
so the result equals the batch settlement whatever the micro-batch boundaries. A row that arrives after later ones of its
account were settled stops the stream. Requests that fail cleaning change no balance.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.requests import clean_requests, request_outcome_summary, settle_requests
from tally.operators.scan import INSUFFICIENT, OK, UNKNOWN, from_cents, to_cents
from tally.schemas import RAW_REQUESTS
from tally.streaming.balances import SavedBalances
from tally.streaming.common import file_stream, read_stored, run_until_drained, write_batch

SETTLED_SCHEMA = ("seq long, day date, account string, op string, amount decimal(18,2), status string, "
                  "balance_after decimal(28,2)")
SUMMARY_SCHEMA = "day date, op string, status string, n_requests long, n_accounts long, amount_total decimal(28,2)"
_COLUMNS = ["seq", "day", "account", "op", "amount", "status", "balance_after"]


def _settle_batch(spark: SparkSession, store: DataFrame, out: str, partition_by: list[str] | None = None):
    """foreachBatch step: settle the new requests on the saved balances, append them to ``out``/settled, save the new balances."""
    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        # Read for good and for refused requests; on disk, as a backlog can be larger than memory.
        cleaned = clean_requests(batch).persist(StorageLevel.DISK_ONLY)
        good = cleaned.where(F.col("status") == "ok").select(F.col("account").alias("key"), F.col("seq").alias("order"))
        saved = SavedBalances(spark, f"{out}/checkpoint/balances", "string", batch_id)
        saved.check(good)
        openings = saved.openings(store.select(F.col("account").alias("key"), to_cents(F.col("balance")).alias("cents")))
        settled = settle_requests(cleaned, openings.select(F.col("key").alias("account"), from_cents(F.col("cents")).alias("balance")))
        write_batch(settled.withColumn("day", F.to_date("ts")).select(*_COLUMNS), f"{out}/settled", batch_id, partition_by)
        cleaned.unpersist()
        written = read_stored(spark, f"{out}/settled", f"{SETTLED_SCHEMA}, batch long").where(F.col("batch") == batch_id)
        saved.save(written.where(F.col("status").isin(OK, INSUFFICIENT, UNKNOWN)).select(
            F.col("account").alias("key"), F.col("seq").alias("order"), "status", to_cents(F.col("balance_after")).alias("cents")), openings)
        return written
    return step


def stream_settle_requests(spark: SparkSession, source: str, store: DataFrame, out: str) -> DataFrame:
    """Run the settlement stream over ``source`` into ``out``/settled; return the settled rows.

    Progress and account state are checkpointed under ``out``/checkpoint, so a
    rerun resumes where the previous run stopped.
    """
    settle = _settle_batch(spark, store, out)
    requests = file_stream(spark, source, RAW_REQUESTS)
    run_until_drained(requests.writeStream.foreachBatch(lambda batch, batch_id: settle(batch, batch_id) and None), f"{out}/checkpoint")
    return read_stored(spark, f"{out}/settled", SETTLED_SCHEMA).select("seq", "account", "op", "amount", "status", "balance_after")


def _refresh_outcomes(spark: SparkSession, store: DataFrame, out: str):
    """foreachBatch step: settle the batch's requests, then recount only the days that they touched."""
    settle = _settle_batch(spark, store, out, ["day"])

    def step(batch: DataFrame, batch_id: int) -> None:
        days = [r.day for r in settle(batch, batch_id).select("day").distinct().collect()]
        touched = spark.read.parquet(f"{out}/settled").where(F.col("day").isin(days))
        summary = request_outcome_summary(touched.withColumn("ts", F.col("day")))
        (summary.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{out}/summary"))
    return step


def stream_request_outcomes(spark: SparkSession, source: str, store: DataFrame, out: str) -> DataFrame:
    """Live daily counts by operation and outcome, recomputed per touched day as requests settle."""
    requests = file_stream(spark, source, RAW_REQUESTS)
    run_until_drained(requests.writeStream.foreachBatch(_refresh_outcomes(spark, store, out)), f"{out}/checkpoint")
    return read_stored(spark, f"{out}/summary", SUMMARY_SCHEMA).select(
        "day", "op", "status", "n_requests", "n_accounts", "amount_total")
