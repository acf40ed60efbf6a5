"""Teller requests: cleaning, deposits, inquiries, settlement and operation history.

A request log holds hand-typed account numbers, operation names in several
spellings and amounts as text. Cleaning is pure column expressions; settlement
applies the no-overdraft rule per account in arrival (``seq``) order through
``tally.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.money import cents_text, parse_amount_text, total
from tally.functions.text import translate_op, trim_space
from tally.functions.time import display_time
from tally.operators.prefix import running_sums
from tally.operators.scan import DEPOSIT, INQUIRY, WITHDRAWAL, from_cents, settle_in_order, to_cents

# Requests per block when numbering the history; each block is one task.
SEQ_BLOCK = 1 << 20

_MOVES = ("deposit", "withdrawal")


def clean_requests(raw: DataFrame) -> DataFrame:
    """Trim accounts, translate operation spellings, parse amounts and flag bad requests.

    Statuses, first match: missing_account, invalid_type, invalid_amount, ok.
    Inquiries carry no amount.
    """
    # Each step reads columns of the one before, so that a text is trimmed and an amount parsed only once.
    trimmed = raw.select("seq", "ts", *[trim_space(F.col(c)).alias(c) for c in ("account", "op", "amount")])
    parsed = trimmed.select("seq", "ts", "account", translate_op(F.col("op")).alias("op"), parse_amount_text(F.col("amount")).alias("_parsed"))
    amount = F.when(F.col("op").isin(*_MOVES) & (F.col("_parsed") > 0), F.col("_parsed"))
    staged = parsed.select("seq", "ts", "account", "op", amount.cast("decimal(18,2)").alias("amount"))
    status = (F.when(F.col("account").isNull(), "missing_account")
              .when(F.col("op").isNull(), "invalid_type")
              .when(F.col("op").isin(*_MOVES) & F.col("amount").isNull(), "invalid_amount")
              .otherwise("ok"))
    return staged.withColumn("status", status)


def apply_deposits(store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add every valid deposit to the store, creating unknown accounts.

    Deposits need no ordering (they are never refused), so this is one
    partially aggregated sum per account and a full outer merge.
    """
    deposits = (cleaned.where((F.col("status") == "ok") & (F.col("op") == "deposit"))
                .groupBy("account").agg(F.sum("amount").alias("_dep"), F.count("*").alias("n_deposits")))
    merged = store.select("account", F.col("balance").alias("_store")).join(deposits, "account", "full_outer")
    return merged.select(
        "account",
        total(F.coalesce(F.col("_store"), F.lit(0)) + F.coalesce(F.col("_dep"), F.lit(0))).alias("balance"),
        F.coalesce(F.col("n_deposits"), F.lit(0)).cast("long").alias("n_deposits"),
    )


def balance_inquiry(store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Answer each inquiry from the store alone; an absent account is unknown, never 0."""
    inquiries = cleaned.where((F.col("op") == "inquiry") & F.col("account").isNotNull()).select("seq", "account")
    found = store.select("account", F.col("balance").alias("_b"), F.lit(True).alias("_found"))
    joined = inquiries.join(found, "account", "left")
    return joined.select("seq", "account",
                         F.when(F.col("_found"), "ok").otherwise("unknown_account").alias("status"),
                         F.col("_b").cast("decimal(18,2)").alias("balance"))


def _kind(op: Column) -> Column:
    return (F.when(op == "deposit", F.lit(DEPOSIT)).when(op == "withdrawal", F.lit(WITHDRAWAL))
            .otherwise(F.lit(INQUIRY)))


def settle_requests(cleaned: DataFrame, store: DataFrame) -> DataFrame:
    """Apply clean requests per account in seq order against the store.

    A deposit adds and creates its account; a withdrawal above the balance or on
    an absent account is insufficient_funds; an inquiry on an absent account is
    unknown_account. Rows that failed cleaning keep their status. One row per
    request: seq, account, op, amount, status, balance_after (ok rows only),
    plus ts.
    """
    good = cleaned.where(F.col("status") == "ok")
    scan_in = good.select(F.col("account").alias("key"), F.col("seq").alias("order"), _kind(F.col("op")).alias("kind"),
                          to_cents(F.col("amount")).alias("cents"), "seq", "ts", "op", "amount")
    openings = store.select(F.col("account").alias("key"), to_cents(F.col("balance")).alias("cents"))
    decided = settle_in_order(scan_in, openings)
    settled = decided.select("seq", "ts", F.col("key").alias("account"), "op", "amount", "status",
                             from_cents(F.col("balance_cents")).alias("balance_after"))
    refused = cleaned.where(F.col("status") != "ok").select(
        "seq", "ts", "account", "op", "amount", "status", F.lit(None).cast("decimal(28,2)").alias("balance_after"))
    return settled.unionByName(refused)


def number_newest_first(df: DataFrame) -> DataFrame:
    """Add ``position``: 1 for the largest seq, rising as seq falls.

    A global rank computed as a chunked running count over seq blocks, so no
    single task sorts the whole history.
    """
    counted = running_sums(df.withColumn("_all", F.lit(0)), "_all",
                           F.floor(F.col("seq") / F.lit(SEQ_BLOCK)).cast("long"), [F.col("seq").asc()],
                           {"_n": F.lit(1)}, with_key_totals=True)
    return counted.withColumn("position", (F.col("_n_key_total") - F.col("_n") + 1).cast("long")) \
        .drop("_all", "_n", "_n_key_total")


def operation_history(settled: DataFrame) -> DataFrame:
    """Successful operations, numbered newest first."""
    ok = settled.where(F.col("status") == "ok").select("seq", "ts", "account", "op", "amount", "balance_after")
    return number_newest_first(ok)


def filter_history(history: DataFrame, account_part: str = "", op: str = "") -> DataFrame:
    """Rows whose account contains ``account_part`` (plain substring, case-sensitive)
    and whose op equals ``op``; a blank criterion matches everything."""
    part, op = account_part.strip(), op.strip()
    out = history
    if part:
        out = out.where(F.col("account").contains(F.lit(part)))
    if op:
        out = out.where(F.col("op") == F.lit(op))
    return out


# Display labels and short tags of the operations, as the history table shows them.
OP_LABELS = {"deposit": ("Depósito", "dep"), "withdrawal": ("Levantamento", "lev"), "inquiry": ("Consulta", "saldo")}


def history_report(history: DataFrame, tz: str = "Europe/Lisbon") -> DataFrame:
    """Export table of the history: local times, labels and two-decimal money text."""
    label = F.create_map(*[F.lit(x) for k, (lbl, _) in OP_LABELS.items() for x in (k, lbl)])
    tag = F.create_map(*[F.lit(x) for k, (_, t) in OP_LABELS.items() for x in (k, t)])
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("ts"))

    def money_text(c: str) -> Column:
        return F.coalesce(cents_text(F.col(c)), F.lit("-"))

    return history.select(
        "seq", display_time(local).alias("time_text"), "account",
        F.element_at(label, F.col("op")).alias("label"), F.element_at(tag, F.col("op")).alias("tag"),
        money_text("amount").alias("amount_text"), money_text("balance_after").alias("balance_text"), "position")


def request_outcome_summary(settled: DataFrame) -> DataFrame:
    """Daily counts of requests by operation and outcome, with distinct accounts and amounts."""
    return (settled.groupBy(F.to_date("ts").alias("day"), "op", "status")
            .agg(F.count("*").alias("n_requests"), F.count_distinct("account").alias("n_accounts"),
                 total(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount_total")))
