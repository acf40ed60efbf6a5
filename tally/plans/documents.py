"""Account document jobs: import with quarantine, balance check, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.time import utc_now
from tally.operators.ledger import ledger_rows
from tally.operators.prefix import running_sums, text_ranks
from tally.operators.scan import DEPOSIT, WITHDRAWAL, from_cents, settle_in_order, to_cents
from tally.session import new_run_dir
from tally.sources import documents as D
from tally.sources.tables import read_ledger, read_table, write_table, write_transactions


def import_account_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten readable documents into checked entries; quarantine unreadable ones; return entries."""
    docs = read_table(spark, data_dir, "account_documents")
    out = out_dir or new_run_dir(spark, "import_account_documents")
    write_table(D.import_account_documents(docs), f"{out}/entries", ["file_name", "pos"])
    write_table(D.unreadable_documents(docs), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/entries")


def document_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.document_balance_check(read_table(spark, data_dir, "account_documents"))


def export_account_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build one JSON document per account with ledger rows, write one file each; return them."""
    accounts = read_table(spark, data_dir, "accounts")
    ledger = ledger_rows(read_table(spark, data_dir, "account_transactions"))
    out = out_dir or new_run_dir(spark, "export_account_documents")
    write_table(D.document_parts(accounts, ledger), f"{out}/documents")
    parts = spark.read.parquet(f"{out}/documents")
    D.write_account_documents(parts, f"{out}/files")
    return D.whole_documents(parts)


def migrate_account_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move accounts kept as JSON documents into the ledger: one new account per readable document, its entries posted to it.

    Accounts are numbered after every id in use, by file name. Valid entries are posted from balance 0, oldest first and,
    at equal times, the one further down the list first; a withdrawal above the balance is refused and changes nothing.
    Returns one row per entry, and one for a document without entries. Writes the accounts with the new ones added, the
    posted rows under their own times, an INSERT audit row for each, and the names of unreadable documents.
    """
    accounts, tx, audit = read_ledger(spark, data_dir)
    docs = read_table(spark, data_dir, "account_documents")
    out = out_dir or new_run_dir(spark, "migrate_account_documents")
    largest = lambda *columns: F.greatest(F.lit(0), *[t.select(F.max(c)).scalar() for t, c in columns])
    write_table(D.import_account_documents(docs), f"{out}/entries")
    write_table(D.unreadable_documents(docs), f"{out}/quarantine")
    entries = spark.read.parquet(f"{out}/entries")

    last_account = largest((accounts, "id"), (tx, "account_id"), (audit, "account_id"))
    opened = text_ranks(entries.groupBy("file_name").agg(F.min("account").alias("name")), "file_name", "_n")
    write_table(opened.select("file_name", "name", (last_account + F.col("_n")).cast("long").alias("account_id")), f"{out}/opened")
    opened = spark.read.parquet(f"{out}/opened")
    write_table(accounts.unionByName(opened.select(F.col("account_id").alias("id"), "name", utc_now().alias("created_at"))),
                f"{out}/accounts", ["id"])

    staged = entries.join(opened.select("file_name", "account_id"), "file_name")
    oldest_first = Window.partitionBy("account_id").orderBy("created_at", F.desc("pos"))
    kind = F.when(F.col("type") == "deposit", F.lit(DEPOSIT)).otherwise(F.lit(WITHDRAWAL))
    rows = staged.where("status = 'ok'").select(
        F.col("account_id").alias("key"), F.row_number().over(oldest_first).alias("order"), kind.alias("kind"),
        to_cents(F.col("amount")).alias("cents"), "pos", "type", "amount", "description", "created_at")
    settled = settle_in_order(rows, spark.createDataFrame([], "key long, cents decimal(38,0)")).withColumnRenamed("key", "account_id")
    last_tx = largest((tx, "id"), (audit, "tx_id"))
    counted = running_sums(settled.withColumn("_all", F.lit(0)), "_all", F.shiftright("account_id", 10),
                           [F.col("account_id").asc(), F.col("order").asc()], {"_n": F.when(F.col("status") == "ok", 1).otherwise(0)})
    write_table(counted.withColumn("tx_id", F.when(F.col("status") == "ok", (last_tx + F.col("_n")).cast("long"))).select(
        "account_id", "pos", F.col("status").alias("posted"), "tx_id", from_cents(F.col("balance_cents")).alias("balance_after"),
        "type", "amount", "description", "created_at"), f"{out}/posted")
    posted = spark.read.parquet(f"{out}/posted")

    new = posted.where("tx_id IS NOT NULL")
    write_transactions(new.select(F.col("tx_id").alias("id"), "account_id", "type", "amount", "description", "created_at"), f"{out}/ledger_appended")
    last_audit = largest((audit, "id"))
    write_table(new.select((last_audit + F.col("tx_id") - last_tx).cast("long").alias("id"), "tx_id", "account_id", "type", "amount",
                           "description", F.lit("INSERT").alias("action"), utc_now().alias("created_at")), f"{out}/audit_appended")
    return staged.join(posted.select("account_id", "pos", "posted", "tx_id", "balance_after"), ["account_id", "pos"], "left").select(
        "file_name", "pos", "account_id", "type", "amount", F.coalesce("posted", "status").alias("status"), "tx_id", "balance_after")
