"""Ingest, daily close and incremental balance refresh: jobs that maintain stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.money import signed_amount, total, zero
from tally.functions.time import ntz_literal, year_month
from tally.operators import reports as R
from tally.operators.ledger import account_dim, distinct_accounts, is_ledger_valid, ledger_rows, unique_key_rows
from tally.operators.quality import audit_status, transaction_status
from tally.plans.statements import LEDGER_CTE
from tally.schemas import TX_COLUMNS
from tally.session import new_run_dir
from tally.sources.tables import read_ledger, write_table, write_transactions

# Tables of the stored balances, one folder for each increment.
ENTRIES = "id long, account_id long, value decimal(18,2), row_digest string, increment string"
CHANGES = "account_id long, change decimal(28,2), increment string"


def checked_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct transactions rows, each with its first failed ingest rule or ok."""
    distinct_rows = tx.distinct()
    per_id = distinct_rows.groupBy("id").agg(F.count("*").alias("_copies"))
    known = accounts.select(F.col("id").alias("_known_id")).distinct()
    staged = (distinct_rows.join(per_id, "id", "inner")
              .join(known, F.col("account_id") == F.col("_known_id"), "left"))
    status = (F.when(transaction_status(F.col("_known_id").isNotNull()) != "ok",
                     transaction_status(F.col("_known_id").isNotNull()))
              .when(F.col("_copies") > 1, "duplicate_id")
              .otherwise("ok"))
    return staged.select(*tx.columns, year_month(F.col("created_at")).alias("year_month"), status.alias("status"))


def ingest_ledger_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed read, validation and quarantine of the three extracts; write laid-out tables.

    Every output is written with overwrite to fixed paths under ``out_dir``, so
    a rerun after a stop replaces its output instead of appending twice.
    """
    accounts, tx, audit = read_ledger(spark, data_dir)
    out = out_dir or new_run_dir(spark, "ingest_ledger_extract")
    write_table(checked_transactions(tx, accounts), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_transactions(checked.where(F.col("status") == "ok").drop("status"), f"{out}/ledger")
    write_table(checked.where(F.col("status") != "ok"), f"{out}/quarantine/transactions")

    acc = distinct_accounts(accounts).withColumn(
        "status", F.when(F.col("name").isNull(), "missing_name").otherwise("ok"))
    write_table(acc.where(F.col("status") == "ok").drop("status"), f"{out}/accounts", ["id"])
    write_table(acc.where(F.col("status") != "ok"), f"{out}/quarantine/accounts")

    aud = audit.withColumn("_status", audit_status())
    bad_action = F.col("_status") == "invalid_action"
    write_table(aud.where(~bad_action).drop("_status"), f"{out}/audit", ["tx_id", "created_at"])
    write_table(aud.where(bad_action).withColumnRenamed("_status", "status"), f"{out}/quarantine/audit")
    return checked


INGEST_LEDGER_EXTRACT_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_transactions),
c AS (SELECT id, COUNT(*) AS copies FROM d GROUP BY id)
SELECT d.*, strftime(created_at, '%Y-%m') AS year_month,
  CASE WHEN account_id IS NULL THEN 'missing_account'
       WHEN type IS NULL OR type NOT IN ('deposit', 'withdrawal') THEN 'invalid_type'
       WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
       WHEN account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) THEN 'unknown_account'
       WHEN c.copies > 1 THEN 'duplicate_id' ELSE 'ok' END AS status
FROM d JOIN c USING (id)
"""


def end_of_day_close(spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 6, 28),
                     out_dir: str | None = None) -> DataFrame:
    """Build and store the day's dashboard snapshot and that day's totals.

    Both tables are partitioned by ``close_day``; with dynamic partition
    overwrite a rerun for a day replaces only that day's partition.
    """
    accounts, tx, _ = read_ledger(spark, data_dir)
    ledger = ledger_rows(tx)
    out = out_dir or new_run_dir(spark, "end_of_day_close")
    snapshot = R.today_snapshot(accounts, ledger, today).withColumn("close_day", F.lit(today))
    day_totals = R.daily_totals(R.transactions_on_day(ledger, today)).withColumn("close_day", F.lit(today))
    for name, df in (("snapshot", snapshot), ("daily_totals", day_totals)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("close_day").parquet(f"{out}/{name}"))
    stored = spark.read.parquet(f"{out}/snapshot").where(F.col("close_day") == F.lit(today))
    return stored.select("account_id", "account_name", "balance", "today_deposits", "today_withdrawals")


def _entries(tx: DataFrame) -> DataFrame:
    """What the stored balances remember of each distinct row: id, account, value (null unless valid) and a digest of the row."""
    row = F.struct(*[F.col(c).cast("string").alias(c) for c in TX_COLUMNS])
    return tx.select("id", "account_id", F.when(is_ledger_valid(), signed_amount()).alias("value"),
                     F.sha2(F.to_json(row), 256).alias("row_digest")).distinct()


def _counted(entries: DataFrame, sign: int) -> DataFrame:
    """Account and value of the entries that count: valid, under an id that no different row has."""
    rows = unique_key_rows(entries, "id", ["id", "account_id", "value", "row_digest"]).where("value IS NOT NULL")
    return rows.select("account_id", (F.col("value") * F.lit(sign)).alias("value"))


def merge_balances(tx: DataFrame, path: str, increment: str) -> None:
    """Merge the rows of one increment into the balances stored under ``path``.

    Increments are named in rising order. Each adds two small tables: its rows' entries, and the change of every account that they
    touch; nothing stored before is rewritten. Rows merged earlier add nothing, and a late row counts whatever its time. A row that
    conflicts with an earlier one of the same id takes that one back out. Running an increment again replaces its own two tables.
    """
    spark = tx.sparkSession
    _entries(tx).write.mode("overwrite").parquet(f"{path}/entries/increment={increment}")
    stored = spark.read.schema(ENTRIES).parquet(f"{path}/entries")
    ids = stored.where(F.col("increment") == increment).select("id").distinct()
    touched = stored.where(F.col("increment") <= increment).join(ids, "id", "left_semi")
    earlier = touched.where(F.col("increment") < increment)
    changes = _counted(touched, 1).unionByName(_counted(earlier, -1)).groupBy("account_id").agg(total(F.sum("value")).alias("change"))
    changes.where("change != 0").write.mode("overwrite").parquet(f"{path}/changes/increment={increment}")


def stored_balances(accounts: DataFrame, path: str) -> DataFrame:
    """Balance of every account by the increments merged so far; 0 for accounts that none has touched."""
    changes = accounts.sparkSession.read.schema(CHANGES).parquet(f"{path}/changes")
    sums = changes.groupBy("account_id").agg(F.sum("change").alias("balance"))
    return account_dim(accounts).join(sums, "account_id", "left").select(
        "account_id", "account_name", F.coalesce("balance", zero()).cast("decimal(28,2)").alias("balance"))


def refresh_balances_incremental(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                                 out_dir: str | None = None) -> DataFrame:
    """Store balances up to ``cutoff``, merge the rows from ``cutoff`` on, return the refreshed table."""
    accounts, tx, _ = read_ledger(spark, data_dir)
    path = f"{out_dir or new_run_dir(spark, 'refresh_balances_incremental')}/balances"
    is_new = F.coalesce(F.col("created_at") >= ntz_literal(cutoff), F.lit(False))
    merge_balances(tx.where(~is_new), path, "000000")
    merge_balances(tx.where(is_new), path, "000001")
    return stored_balances(accounts, path)


REFRESH_BALANCES_INCREMENTAL_SQL = LEDGER_CTE + """
SELECT a.id AS account_id, a.name AS account_name,
       CAST(COALESCE(SUM(CASE WHEN type = 'deposit' THEN amount ELSE -amount END), 0) AS DECIMAL(28,2)) AS balance
FROM acc a LEFT JOIN ledger l ON l.account_id = a.id
GROUP BY a.id, a.name
"""
