"""Deciding pending postings as a stream, each on its own, per account in seq order.

Each micro-batch is decided as ``tally.operators.posting.guard_withdrawals`` does it, on the balances that earlier batches
left or, for an account that none has touched, on the sum of its ledger rows. Postings that fail a static rule change no
balance; a posting that arrives after later ones of its account were decided stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.posting import guard_checked, opening_balances, with_static_status
from tally.operators.scan import INSUFFICIENT, OK, from_cents, to_cents
from tally.schemas import POSTINGS
from tally.streaming.balances import SavedBalances
from tally.streaming.common import file_stream, read_stored, run_until_drained, write_batch

DECIDED_SCHEMA = ("seq long, account_id long, type string, amount decimal(18,2), status string, "
                  "balance_after decimal(28,2)")
_COLUMNS = ["seq", "account_id", "type", "amount", "status", "balance_after"]


def stream_guard_withdrawals(spark: SparkSession, source: str, accounts: DataFrame, ledger: DataFrame,
                             out: str) -> DataFrame:
    """Run the guard over posting files under ``source`` into ``out``/decided; return the decisions."""
    store = opening_balances(ledger).select(F.col("account_id").alias("key"), to_cents(F.col("opening_balance")).alias("cents"))

    def step(batch: DataFrame, batch_id: int) -> None:
        checked = with_static_status(batch, accounts)
        good = checked.where(F.col("status") == "ok").select(F.col("account_id").alias("key"), F.col("seq").alias("order"))
        saved = SavedBalances(spark, f"{out}/checkpoint/balances", "long", batch_id)
        saved.check(good)
        openings = saved.openings(store).checkpoint()
        decided = guard_checked(checked, openings.select(F.col("key").alias("account_id"), from_cents(F.col("cents")).alias("opening_balance")))
        write_batch(decided.select(*_COLUMNS), f"{out}/decided", batch_id)
        written = read_stored(spark, f"{out}/decided", f"{DECIDED_SCHEMA}, batch long").where(F.col("batch") == batch_id)
        saved.save(written.where(F.col("status").isin(OK, INSUFFICIENT)).select(
            F.col("account_id").alias("key"), F.col("seq").alias("order"), "status", to_cents(F.col("balance_after")).alias("cents")), openings)

    run_until_drained(file_stream(spark, source, POSTINGS).writeStream.foreachBatch(step), f"{out}/checkpoint")
    return read_stored(spark, f"{out}/decided", DECIDED_SCHEMA).select(*_COLUMNS)
