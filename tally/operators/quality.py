"""Integrity checks: row validation, key checks, ordering faults and audit reconciliation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.time import ntz_literal
from tally.functions.money import LEDGER_TYPES
from tally.operators.prefix import running_max_before, running_sums

# Ids per block when an account's rows are scanned in id order; a busy account
# is split into one task per block.
ID_BLOCK = 1 << 20


def _known_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("_known_id")).distinct()


def transaction_status(known: Column) -> Column:
    """First failed ledger rule of a transactions row; ``known`` says its account exists."""
    return (F.when(F.col("account_id").isNull(), "missing_account")
            .when(~F.coalesce(F.col("type").isin(*LEDGER_TYPES), F.lit(False)), "invalid_type")
            .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), "invalid_amount")
            .when(~known, "unknown_account")
            .otherwise("ok"))


def validate_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transactions row, repeats included, with its first failed rule or ok."""
    joined = tx.join(_known_accounts(accounts), tx["account_id"] == F.col("_known_id"), "left")
    return joined.select(*[tx[c] for c in tx.columns],
                         transaction_status(F.col("_known_id").isNotNull()).alias("status"))


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """Every accounts row with missing_name when the name is null, else ok."""
    return accounts.withColumn("status", F.when(F.col("name").isNull(), "missing_name").otherwise("ok"))


def audit_status() -> Column:
    return (F.when(~F.coalesce(F.col("action").isin("INSERT", "DELETE"), F.lit(False)), "invalid_action")
            .when(F.col("tx_id").isNull(), "missing_tx")
            .when(~F.coalesce(F.col("type").isin(*LEDGER_TYPES), F.lit(False)), "invalid_type")
            .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), "invalid_amount")
            .otherwise("ok"))


def validate_audit(audit: DataFrame) -> DataFrame:
    """Every audit row with its validation status."""
    return audit.withColumn("status", audit_status())


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more rows, per table, with how many of those rows differ.

    Rows are first counted per distinct content (partial aggregation collapses
    exact copies before any shuffle), then per id.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.where(F.col("id").isNotNull()).groupBy(*df.columns).agg(F.count("*").alias("_m"))
        per_id = (per_row.groupBy("id")
                  .agg(F.sum("_m").alias("n"), F.count("*").alias("n_distinct"))
                  .where(F.col("n") >= 2))
        parts.append(per_id.select(F.lit(name).alias("table_name"), "id", F.col("n").cast("long").alias("n"),
                                   F.col("n_distinct").cast("long").alias("n_distinct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct transactions rows whose non-null account id is no account."""
    known = accounts.select(F.col("id").alias("account_id")).distinct()
    return tx.where(F.col("account_id").isNotNull()).distinct().join(known, "account_id", "left_anti") \
        .select(*tx.columns)


def late_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose time is earlier than that of a lower-id row of the same account."""
    scanned = running_max_before(ledger, "account_id", F.floor(F.col("id") / F.lit(ID_BLOCK)).cast("long"),
                                 [F.col("id").asc()], F.col("created_at"), "max_earlier_created_at")
    late = scanned.where(F.col("created_at").isNotNull()
                         & (F.col("max_earlier_created_at") > F.col("created_at")))
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("max_earlier_created_at"))
                  / F.lit(1_000_000)).cast("long")
    return late.select("id", "account_id", "created_at", "max_earlier_created_at", lag.alias("lag_seconds"))


def audit_reconciliation(ledger: DataFrame, audit: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Per transaction id: is it in the ledger, how often audited, and does the audit agree.

    ``since`` defaults to the first audit time (a scalar subquery, planned once).
    """
    per_tx = audit.groupBy(F.col("tx_id")).agg(
        F.count(F.when(F.col("action") == "INSERT", 1)).cast("int").alias("n_insert"),
        F.count(F.when(F.col("action") == "DELETE", 1)).cast("int").alias("n_delete"),
        F.max_by(F.when(F.col("action") == "INSERT", F.col("amount")),
                 F.when(F.col("action") == "INSERT", F.struct("created_at", "id"))).alias("_insert_amount"),
    )
    since_col = (ntz_literal(since) if since is not None
                 else audit.select(F.min("created_at")).scalar())
    led = ledger.select(F.col("id").alias("tx_id"), F.col("amount").alias("_amount"), "created_at")
    both = led.join(per_tx, "tx_id", "full_outer")
    kept = both.where(F.col("n_insert").isNotNull() | (F.col("created_at") >= since_col))
    in_ledger = F.col("_amount").isNotNull()
    n_ins = F.coalesce(F.col("n_insert"), F.lit(0))
    n_del = F.coalesce(F.col("n_delete"), F.lit(0))
    status = (F.when(in_ledger & (n_del > 0), "deleted_but_present")
              .when(in_ledger & (n_ins == 0), "missing_insert")
              .when(in_ledger & ~F.col("_insert_amount").eqNullSafe(F.col("_amount")), "amount_drift")
              .when(~in_ledger & (n_del > 0), "deleted")
              .when(~in_ledger, "missing_row")
              .otherwise("ok"))
    return kept.select("tx_id", in_ledger.alias("in_ledger"), n_ins.cast("int").alias("n_insert"),
                       n_del.cast("int").alias("n_delete"), status.alias("status"))


def rebuild_ledger_from_audit(audit: DataFrame) -> DataFrame:
    """Live transactions implied by the audit alone: tx ids whose last change is an INSERT."""
    changes = audit.where(F.col("action").isin("INSERT", "DELETE"))
    last = F.max_by(F.struct("action", "account_id", "type", "amount", "description", "created_at"),
                    F.struct("created_at", "id"))
    return (changes.groupBy("tx_id").agg(last.alias("_l"))
            .where(F.col("_l.action") == "INSERT")
            .select(F.col("tx_id").alias("id"), "_l.account_id", "_l.type", "_l.amount", "_l.description",
                    F.col("_l.created_at").alias("inserted_at")))



def quality_summary(accounts: DataFrame, tx: DataFrame, audit: DataFrame) -> DataFrame:
    """Counts per table of each row validation outcome and of repeated ids.

    ``check_name`` is ``row_status`` (outcome = the row's status) or
    ``repeated_id`` (outcome ``copies`` when all rows of an id are equal, else
    ``conflicting``; n counts ids).
    """
    statuses = (validate_accounts(accounts).select(F.lit("accounts").alias("table_name"), "status")
                .unionByName(validate_transactions(tx, accounts)
                             .select(F.lit("account_transactions").alias("table_name"), "status"))
                .unionByName(validate_audit(audit).select(F.lit("tx_audit").alias("table_name"), "status"))
                .select("table_name", F.lit("row_status").alias("check_name"), F.col("status").alias("outcome")))
    repeats = duplicate_keys({"accounts": accounts, "account_transactions": tx, "tx_audit": audit}).select(
        "table_name", F.lit("repeated_id").alias("check_name"),
        F.when(F.col("n_distinct") == 1, "copies").otherwise("conflicting").alias("outcome"))
    return statuses.unionByName(repeats).groupBy("table_name", "check_name", "outcome").agg(
        F.count("*").alias("n"))


def unusual_amounts(ledger: DataFrame, factor: int | Decimal = 100, min_rows: int = 5) -> DataFrame:
    """Ledger rows at least ``factor`` times above or below the median amount of their account and type.

    The median is the smallest amount that at least half of the rows do not exceed; accounts with fewer than ``min_rows``
    rows of a type are left out. It is read off counts per different amount, summed in ranges of a hundred, so a busy
    account is counted by many tasks. The ledger then meets only the unusual amounts, which are few.
    """
    if factor <= 0:
        raise ValueError("factor must be above 0")
    key = ["account_id", "type"]
    counts = ledger.groupBy(*key, "amount").agg(F.count("*").alias("_n"))
    ranked = running_sums(counts, key, F.floor(F.col("amount") / 100).cast("long"), [F.col("amount").asc()],
                          {"_upto": F.col("_n")}, with_key_totals=True).where(F.col("_upto_key_total") >= min_rows)
    usual = ranked.where("2 * _upto >= _upto_key_total").groupBy(*key).agg(
        F.min("amount").alias("usual_amount"), F.first("_upto_key_total").alias("n_rows"))
    times = F.lit(Decimal(factor))
    far = (F.col("amount") >= F.col("usual_amount") * times) | (F.col("amount") * times <= F.col("usual_amount"))
    unusual = counts.drop("_n").join(usual, key).where(far)
    return ledger.join(unusual, [*key, "amount"]).select(*ledger.columns, "usual_amount", "n_rows")
