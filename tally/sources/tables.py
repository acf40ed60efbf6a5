"""Typed scans and laid-out writes of the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.time import year_month
from tally.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accounts, transactions and audit trail of one ledger folder."""
    return (
        read_table(spark, folder, "accounts"),
        read_table(spark, folder, "account_transactions"),
        read_table(spark, folder, "tx_audit"),
    )


def write_transactions(tx: DataFrame, path: str) -> None:
    """Write transactions laid out for lookup by month and account.

    Files are partitioned by ``year_month`` (so a date predicate prunes folders)
    and sorted by account and time inside each file (so Parquet row-group
    statistics skip other accounts). Overwrite makes a rerun replace its output.
    """
    out = tx if "year_month" in tx.columns else tx.withColumn("year_month", year_month(F.col("created_at")))
    # Range partitioning splits a big month over many tasks and keeps each output
    # file to a narrow account range; time and id split a busy account's month, too.
    (out.repartitionByRange("year_month", "account_id", "created_at", "id")
        .sortWithinPartitions("year_month", "account_id", "created_at", "id")
        .write.mode("overwrite")
        .partitionBy("year_month")
        .parquet(path))


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write a typed table, optionally sorted within files for lookups."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
