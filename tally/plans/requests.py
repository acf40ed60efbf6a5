"""Request-log and balance-store jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.money import DEPOSIT, WITHDRAWAL
from tally.functions.time import utc_now
from tally.operators import requests as Q
from tally.operators.prefix import running_sums, text_ranks
from tally.session import new_run_dir
from tally.sources import balance_maps as B
from tally.sources.tables import read_ledger, read_table, write_table, write_transactions


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.clean_requests(read_table(spark, data_dir, "raw_requests"))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.current_balances(read_table(spark, data_dir, "balance_maps"))


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def read_balance_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.read_balance_maps(read_table(spark, data_dir, "balance_maps"))


def current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir)


def compact_balance_maps(spark: SparkSession, data_dir: str, n_shards: int = 16,
                         out_dir: str | None = None) -> DataFrame:
    """Rewrite the store as ``n_shards`` JSON maps, write them one per line, return the shards."""
    maps = B.compact_balance_maps(read_table(spark, data_dir, "balance_maps"), n_shards)
    out = out_dir or new_run_dir(spark, "compact_balance_maps")
    maps.write.mode("overwrite").parquet(f"{out}/shards")
    written = spark.read.parquet(f"{out}/shards")
    B.write_balance_maps(written, f"{out}/maps")
    return written


def apply_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.apply_deposits(_store(spark, data_dir), _cleaned(spark, data_dir))


def balance_inquiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.balance_inquiry(_store(spark, data_dir), _cleaned(spark, data_dir))


def settled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request settled against the store (not written)."""
    return Q.settle_requests(_cleaned(spark, data_dir), _store(spark, data_dir))


def closing_store(opening: DataFrame, settled: DataFrame) -> DataFrame:
    """Balances after settlement: the last ok balance of each touched account, else the opening one."""
    last = (settled.where(F.col("status") == "ok")
            .groupBy("account").agg(F.max_by("balance_after", "seq").alias("_after")))
    merged = opening.select("account", "balance").join(last, "account", "full_outer")
    return merged.select("account", F.coalesce("_after", "balance").cast("decimal(28,2)").alias("balance"))


def settle_request_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       accounts_per_shard: int = 100_000) -> DataFrame:
    """Settle the request log, write settled rows, history and the closing store; return settled rows.

    The store gets one shard for every ``accounts_per_shard`` accounts, so each JSON text stays of one size.
    """
    out = out_dir or new_run_dir(spark, "settle_request_log")
    settled_requests(spark, data_dir).write.mode("overwrite").parquet(f"{out}/settled")
    settled = spark.read.parquet(f"{out}/settled")
    Q.operation_history(settled).write.mode("overwrite").parquet(f"{out}/history")
    closing_store(_store(spark, data_dir), settled).write.mode("overwrite").parquet(f"{out}/closing")
    closing = spark.read.parquet(f"{out}/closing")
    n_shards = closing.count() // accounts_per_shard + 1
    B.write_balance_maps(B.encode_balance_maps(closing, n_shards), f"{out}/balance_maps")
    return settled.select("seq", "account", "op", "amount", "status", "balance_after")


def migrate_balance_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move the saved balance store and its request log into the ledger; return the posted entries.

    Every account text of the store, and every one that a deposit of the log creates, opens a ledger account of that name,
    numbered after all ids in use. Each balance other than 0 becomes an opening entry, dated by the save it comes from; the
    settled deposits and withdrawals follow in ``seq`` order under their own times. Writes the accounts with the new ones
    added, the new ledger rows, and an INSERT audit row for each.
    """
    accounts, tx, audit = read_ledger(spark, data_dir)
    out = out_dir or new_run_dir(spark, "migrate_balance_store")
    write_table(_store(spark, data_dir).select("account", "balance", "saved_at"), f"{out}/opening")
    store = spark.read.parquet(f"{out}/opening")
    write_table(Q.settle_requests(_cleaned(spark, data_dir), store), f"{out}/settled")
    moves = spark.read.parquet(f"{out}/settled").where("status = 'ok' AND op IN ('deposit', 'withdrawal')")

    def last(*columns: tuple[DataFrame, str]) -> Column:
        return F.greatest(F.lit(0), *[table.select(F.max(c)).scalar() for table, c in columns])

    last_account = last((accounts, "id"), (tx, "account_id"), (audit, "account_id"))
    names = store.select("account").union(moves.select("account")).distinct()
    write_table(text_ranks(names, "account", "_n").select(
        "account", (last_account + F.col("_n")).cast("long").alias("account_id")), f"{out}/opened")
    opened = spark.read.parquet(f"{out}/opened")
    write_table(accounts.unionByName(opened.select(F.col("account_id").alias("id"), F.col("account").alias("name"), utc_now().alias("created_at"))),
                f"{out}/accounts", ["id"])

    openings = store.where("balance != 0").select(
        "account", F.lit(None).cast("long").alias("seq"), F.when(F.col("balance") > 0, DEPOSIT).otherwise(WITHDRAWAL).alias("type"),
        F.abs("balance").cast("decimal(18,2)").alias("amount"), F.col("balance").cast("decimal(28,2)").alias("balance_after"),
        F.col("saved_at").alias("created_at"))
    entries = openings.unionByName(moves.select("account", "seq", F.col("op").alias("type"), "amount", "balance_after", F.col("ts").alias("created_at")))
    # Blocks of opening entries, by account, come before all blocks of requests.
    block = F.coalesce(F.shiftright("seq", 16), F.shiftright("account_id", 16) - F.lit(1 << 62))
    numbered = running_sums(entries.join(opened, "account").withColumn("_all", F.lit(0)), "_all", block,
                            [F.col("seq").asc_nulls_first(), F.col("account_id").asc()], {"_n": F.lit(1)})
    last_tx = last((tx, "id"), (audit, "tx_id"))
    write_table(numbered.select((last_tx + F.col("_n")).cast("long").alias("tx_id"), (last((audit, "id")) + F.col("_n")).cast("long").alias("audit_id"),
                                "account_id", "account", "seq", "type", "amount", "balance_after", "created_at"), f"{out}/entries")
    posted = spark.read.parquet(f"{out}/entries")
    row = ["account_id", "type", "amount", F.lit(None).cast("string").alias("description")]
    write_transactions(posted.select(F.col("tx_id").alias("id"), *row, "created_at"), f"{out}/ledger_appended")
    write_table(posted.select(F.col("audit_id").alias("id"), "tx_id", *row, F.lit("INSERT").alias("action"), utc_now().alias("created_at")),
                f"{out}/audit_appended")
    return posted.select("tx_id", "account_id", "account", "seq", "type", "amount", "balance_after")


def operation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.operation_history(settled_requests(spark, data_dir))


def filter_history(spark: SparkSession, data_dir: str, account_part: str = "", op: str = "") -> DataFrame:
    return Q.filter_history(operation_history(spark, data_dir), account_part, op)


def history_report(spark: SparkSession, data_dir: str, tz: str = "Europe/Lisbon") -> DataFrame:
    return Q.history_report(operation_history(spark, data_dir), tz)


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.request_outcome_summary(settled_requests(spark, data_dir))
