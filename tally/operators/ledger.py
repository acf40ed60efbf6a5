"""The two row sets every report starts from: ledger rows and accounts.

Extracts carry exact repeated rows and, rarely, two different rows under one
id. A *ledger row* is a distinct transactions row whose id no other distinct row
carries, with an account, a ledger type and a positive amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.money import LEDGER_TYPES
from tally.schemas import TX_COLUMNS

# Tasks for each shuffle partition of the session when whole ledger rows are compared.
FINER = 4


def unique_key_rows(df: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Distinct rows of ``df`` whose key no other distinct row carries.

    One shuffle on the key moves each row once. Exact copies then meet in one
    task, as do the different rows of one key, so neither the hash distinct nor
    the count per key shuffles again. A task holds its distinct rows in memory, so
    the rows are dealt to several times the session's shuffle partitions.
    """
    tasks = FINER * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*(columns or df.columns)).repartition(tasks, F.col(key)).distinct()
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(key))
    return rows.withColumn("_n_rows", n_rows).where(F.col("_n_rows") == 1).drop("_n_rows")


def is_ledger_valid(prefix: str = "") -> Column:
    p = prefix
    return (F.col(f"{p}account_id").isNotNull()
            & F.col(f"{p}type").isin(*LEDGER_TYPES)
            & (F.col(f"{p}amount") > 0))


def ledger_rows(tx: DataFrame) -> DataFrame:
    """Valid, de-duplicated ledger rows (see the module docstring)."""
    return unique_key_rows(tx.select(*TX_COLUMNS), "id").where(is_ledger_valid())


def ledger_rows_where(tx: DataFrame, condition: Column) -> DataFrame:
    """Ledger rows that satisfy ``condition``, without de-duplicating the whole table.

    Only ids that occur among the selected rows can conflict with them, so all
    rows carrying such an id (and no others) go through the uniqueness check.
    A narrow first pass (id and the condition's columns) finds those ids; for a
    selective condition this replaces a shuffle of the whole ledger with a
    semi-join against a small id set.
    """
    ids = tx.where(condition).select("id").distinct()
    candidates = tx.select(*TX_COLUMNS).join(ids, "id", "left_semi")
    return ledger_rows(candidates).where(condition)


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account id; equal ids are exact copies, so a hash distinct suffices."""
    return accounts.select("id", "name", "created_at").distinct()


def account_dim(accounts: DataFrame) -> DataFrame:
    """account_id and account_name, one row per account.

    Rows equal in id are copies, so de-duplicating on (id, name) is enough and
    the scan reads only those two columns.
    """
    return accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name")).distinct()
