"""Balance reports and statement listings over ledger rows.

Every function takes ledger rows (``tally.operators.ledger.ledger_rows``) and,
where names are shown, accounts. Aggregations are one ``groupBy`` with partial
(map-side) sums; per-account orderings go through ``tally.operators.prefix`` so
a busy account is split across tasks instead of landing on one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.money import DEPOSIT, WITHDRAWAL, signed_amount, total, zero
from tally.functions.time import epoch_second, hour_bucket, ntz_literal, utc_day, year_month
from tally.operators.ledger import account_dim, distinct_accounts, ledger_rows_where
from tally.operators.prefix import running_sums

_MICROS_PER_SECOND = 1_000_000
_ID_BLOCK_BITS = 16


def _dep() -> Column:
    return F.when(F.col("type") == DEPOSIT, F.col("amount"))


def _wdr() -> Column:
    return F.when(F.col("type") == WITHDRAWAL, F.col("amount"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def _time_bucket() -> Column:
    """The hour of a row; rows without a time come before all hours, in blocks of ids."""
    return F.coalesce(hour_bucket(F.col("created_at")).cast("long"), F.shiftright("id", _ID_BLOCK_BITS) - F.lit(1 << 62))


def _oldest_first() -> list[Column]:
    """Posting order: time cut to the second ascending, null times first, then id."""
    return [epoch_second(F.col("created_at")).asc_nulls_first(), F.col("id").asc()]


def _newest_first() -> list[Column]:
    """Statement order: time cut to the second descending, null times last, then id descending."""
    return [epoch_second(F.col("created_at")).desc_nulls_last(), F.col("id").desc()]


def _statement_columns(rank_name: str | None = None, rank_col: Column | None = None) -> list[Column]:
    cols = [
        F.col("id"), F.col("account_id"), F.col("created_at").alias("date"), F.col("type"), F.col("amount"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    ]
    if rank_name:
        cols.append(rank_col.alias(rank_name))
    return cols


# --- balances -------------------------------------------------------------

def account_balances(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Balance of every account: deposits minus withdrawals, 0 without rows.

    The ledger is aggregated per account before the join (account ids are
    unique after de-duplication, so this equals joining first).
    """
    sums = ledger.groupBy("account_id").agg(F.sum(signed_amount()).alias("balance"))
    return (account_dim(accounts).join(sums, "account_id", "left")
            .select("account_id", "account_name", F.coalesce("balance", zero()).cast("decimal(28,2)").alias("balance")))


def negative_balances(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accounts whose ledger balance is below zero, with their number of rows."""
    sums = ledger.groupBy("account_id").agg(total(F.sum(signed_amount())).alias("balance"),
                                            F.count("*").alias("n_rows"))
    return (sums.where(F.col("balance") < 0)
            .join(account_dim(accounts), "account_id", "inner")
            .select("account_id", "account_name", "balance", "n_rows"))


def today_snapshot(accounts: DataFrame, ledger: DataFrame, today: dt.date) -> DataFrame:
    """Dashboard row per account: overall balance and one day's deposits and withdrawals.

    One pass and one conditional aggregate; the balance has no date bound.
    """
    on_day = utc_day(F.col("created_at")) == F.lit(today)
    sums = ledger.groupBy("account_id").agg(
        F.sum(signed_amount()).alias("balance"),
        F.sum(F.when(on_day, _dep())).alias("today_deposits"),
        F.sum(F.when(on_day, _wdr())).alias("today_withdrawals"),
    )
    return (account_dim(accounts).join(sums, "account_id", "left")
            .select("account_id", "account_name",
                    *[F.coalesce(c, zero()).cast("decimal(28,2)").alias(c)
                      for c in ("balance", "today_deposits", "today_withdrawals")]))


def balance_as_of(accounts: DataFrame, ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Balance and row count of every account over rows posted at or before ``cutoff``."""
    upto = ledger.where(F.col("created_at") <= ntz_literal(cutoff))
    sums = upto.groupBy("account_id").agg(F.sum(signed_amount()).alias("balance"), F.count("*").alias("n_rows"))
    return (account_dim(accounts).join(sums, "account_id", "left")
            .select("account_id", "account_name",
                    F.coalesce("balance", zero()).cast("decimal(28,2)").alias("balance"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def account_activity_summary(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counts, first and last posting times, totals and balance of every account."""
    sums = ledger.groupBy("account_id").agg(
        F.count("*").alias("n_rows"),
        F.count(_dep()).alias("n_deposits"),
        F.count(_wdr()).alias("n_withdrawals"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum(_dep()).alias("total_deposits"),
        F.sum(_wdr()).alias("total_withdrawals"),
    )
    joined = account_dim(accounts).join(sums, "account_id", "left")
    dep, wdr = _zero_if_null("total_deposits"), _zero_if_null("total_withdrawals")
    return joined.select(
        "account_id", "account_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_deposits", "n_withdrawals")],
        "first_at", "last_at",
        dep.alias("total_deposits"), wdr.alias("total_withdrawals"),
        (dep - wdr).cast("decimal(28,2)").alias("balance"),
    )


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), zero()).cast("decimal(28,2)")


def dormant_accounts(accounts: DataFrame, ledger: DataFrame, since: dt.datetime) -> DataFrame:
    """Accounts with no ledger row at or after ``since``, with last activity and balance."""
    since_lit = ntz_literal(since)
    sums = ledger.groupBy("account_id").agg(
        F.max("created_at").alias("last_at"),
        F.sum(signed_amount()).alias("balance"),
        F.count(F.when(F.col("created_at") >= since_lit, 1)).alias("n_since"),
    )
    return (account_dim(accounts).join(sums, "account_id", "left")
            .where(F.coalesce("n_since", F.lit(0)) == 0)
            .select("account_id", "account_name", "last_at",
                    F.coalesce("balance", zero()).cast("decimal(28,2)").alias("balance")))


# --- period totals --------------------------------------------------------

def _period_totals(ledger: DataFrame, period: Column, name: str) -> DataFrame:
    sums = ledger.groupBy("account_id", period.alias(name)).agg(
        _sum0(_dep()).alias("total_deposits"), _sum0(_wdr()).alias("total_withdrawals"))
    return sums.withColumn("net_total", (F.col("total_deposits") - F.col("total_withdrawals")).cast("decimal(28,2)"))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Deposit, withdrawal and net totals per account and UTC day with activity."""
    return _period_totals(ledger, utc_day(F.col("created_at")), "day")


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Deposit, withdrawal and net totals per account and UTC month ('yyyy-MM') with activity."""
    return _period_totals(ledger, year_month(F.col("created_at")), "year_month")


def monthly_statement(ledger: DataFrame) -> DataFrame:
    """Opening balance, deposits, withdrawals and closing balance per active account month.

    Months are aggregated first; the opening balance is a running sum over the
    small month table, whose largest per-account partition is the number of
    months, not rows.
    """
    months = (ledger.where(F.col("created_at").isNotNull())
              .groupBy("account_id", year_month(F.col("created_at")).alias("year_month"))
              .agg(_sum0(_dep()).alias("deposits"), _sum0(_wdr()).alias("withdrawals"),
                   F.count("*").alias("n_rows")))
    before = Window.partitionBy("account_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("deposits") - F.col("withdrawals")
    opening = F.coalesce(F.sum(net).over(before), F.lit(0)).cast("decimal(28,2)")
    return (months.withColumn("opening_balance", opening)
            .select("account_id", "year_month", "opening_balance", "deposits", "withdrawals",
                    (F.col("opening_balance") + net).cast("decimal(28,2)").alias("closing_balance"), "n_rows"))


def daily_closing_balances(ledger: DataFrame) -> DataFrame:
    """End-of-day balance of each account on each day it had activity."""
    days = (ledger.where(F.col("created_at").isNotNull())
            .groupBy("account_id", utc_day(F.col("created_at")).alias("day"))
            .agg(F.sum(signed_amount()).alias("_net"), F.count("*").alias("n_rows")))
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("account_id", "day", F.sum("_net").over(upto).cast("decimal(28,2)").alias("closing_balance"),
                       "n_rows")


def daily_bank_position(ledger: DataFrame) -> DataFrame:
    """Money held by the whole bank at the end of every day, that day's flows, and its overdrawn accounts.

    Days without activity are included, from the first to the last day with any. Each account tells only on its active days
    how it changed the number and sum of overdrawn balances, so idle accounts cost nothing; the running sums over the days
    work on one row a day.
    """
    days = (ledger.where(F.col("created_at").isNotNull()).groupBy("account_id", utc_day(F.col("created_at")).alias("day"))
            .agg(_sum0(_dep()).alias("deposits"), _sum0(_wdr()).alias("withdrawals")))
    account = Window.partitionBy("account_id").orderBy("day")
    overdrawn = F.least("_closing", zero())
    before = F.lag("_overdrawn", 1, 0).over(account)
    changes = (days.withColumn("_closing", total(F.sum(F.col("deposits") - F.col("withdrawals")).over(account)))
               .withColumn("_overdrawn", overdrawn)
               .withColumn("_more", (F.col("_overdrawn") < 0).cast("int") - (before < 0).cast("int"))
               .withColumn("_deeper", F.col("_overdrawn") - before))
    active = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("deposits", "withdrawals", "_more", "_deeper")])
    calendar = active.agg(F.min("day").alias("_a"), F.max("day").alias("_b")).where("_a IS NOT NULL").select(
        F.explode(F.sequence("_a", "_b")).alias("day"))
    flows = calendar.join(active, "day", "left").fillna(0)
    so_far = Window.orderBy("day")
    return flows.select(
        "day", total("deposits").alias("deposits"), total("withdrawals").alias("withdrawals"),
        total(F.sum(F.col("deposits") - F.col("withdrawals")).over(so_far)).alias("total_balance"),
        F.sum("_more").over(so_far).alias("n_overdrawn"), total(F.sum("_deeper").over(so_far)).alias("overdrawn_total"))


def on_day(day: dt.date) -> Column:
    """Posted on one UTC day, as a half-open time range (pushed to the scan, prunes partitions)."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return ((F.col("created_at") >= ntz_literal(start))
            & (F.col("created_at") < ntz_literal(end)))


def transactions_on_day(ledger: DataFrame, day: dt.date) -> DataFrame:
    """Ledger rows posted on one UTC day."""
    return ledger.where(on_day(day))


# --- ordered listings -----------------------------------------------------

def running_balance(ledger: DataFrame) -> DataFrame:
    """Statement lines with the account balance after each, in posting order."""
    with_sum = running_sums(ledger, "account_id", _time_bucket(), _oldest_first(), {"_bal": signed_amount()})
    return with_sum.select(*_statement_columns(), F.col("_bal").cast("decimal(28,2)").alias("balance_after"))


def account_statement(ledger: DataFrame) -> DataFrame:
    """Statement lines of every account, newest first, numbered by ``line_no``."""
    counted = running_sums(ledger, "account_id", _time_bucket(), _oldest_first(), {"_n": F.lit(1)},
                           with_key_totals=True)
    line_no = (F.col("_n_key_total") - F.col("_n") + 1).cast("int")
    return counted.select(*_statement_columns("line_no", line_no))


def account_statement_by_month(ledger: DataFrame) -> DataFrame:
    """Statement lines numbered within each account and month, newest first, with the balances around them.

    Each line has the balance before its month, after itself and after its month. Rows without a time belong to no month.
    """
    dated = ledger.where(F.col("created_at").isNotNull()).withColumn("year_month", year_month(F.col("created_at")))
    months = dated.groupBy("account_id", "year_month").agg(F.sum(signed_amount()).alias("_month"))
    up_to = Window.partitionBy("account_id").orderBy("year_month")
    closing = months.select("account_id", "year_month", "_month", F.sum("_month").over(up_to).alias("_closing"))
    lines = running_sums(dated, ["account_id", "year_month"], _time_bucket(), _oldest_first(),
                         {"_n": F.lit(1), "_run": signed_amount()}, with_key_totals=True)
    opening = F.col("_closing") - F.col("_month")
    money = "decimal(28,2)"
    return lines.join(closing, ["account_id", "year_month"]).select(
        "account_id", "year_month", (F.col("_n_key_total") - F.col("_n") + 1).cast("int").alias("line_no"), "id",
        F.col("created_at").alias("date"), "type", "amount", F.coalesce("description", F.lit("")).alias("description"),
        opening.cast(money).alias("opening_balance"), (opening + F.col("_run")).cast(money).alias("balance_after"),
        F.col("_closing").cast(money).alias("closing_balance"))


def for_account_name(accounts: DataFrame, ledger: DataFrame, name: str) -> DataFrame:
    """Statement of the lowest-id account carrying exactly ``name``; empty when none does."""
    target = (distinct_accounts(accounts).where(F.col("name") == F.lit(name))
              .agg(F.min("id").alias("account_id")).where(F.col("account_id").isNotNull()))
    return account_statement(ledger.join(target, "account_id", "left_semi"))


def for_account_name_in(accounts: DataFrame, tx: DataFrame, name: str) -> DataFrame:
    """As ``for_account_name`` over raw transactions, checking only the target's ids.

    The target id is a scalar subquery, so the ledger-row check runs on the
    rows sharing an id with the account's rows instead of on the whole table.
    """
    target = (distinct_accounts(accounts).where(F.col("name") == F.lit(name)).select(F.min("id"))).scalar()
    return account_statement(ledger_rows_where(tx, F.col("account_id") == target))


def for_account(report: DataFrame, accounts: DataFrame, name: str, key: str = "account_id") -> DataFrame:
    """Restrict any per-account report to the lowest-id account named exactly ``name``."""
    target = distinct_accounts(accounts).where(F.col("name") == F.lit(name)).select(F.min("id")).scalar()
    return report.where(F.col(key) == target)


def for_accounts(report: DataFrame, accounts: DataFrame, names: Sequence[str], key: str = "account_id") -> DataFrame:
    """Restrict any per-account report to every account named exactly as one of ``names``."""
    targets = distinct_accounts(accounts).where(F.col("name").isin(list(names))).select(F.col("id").alias(key))
    return report.join(targets, key, "left_semi")


def first_overdraft_point(ledger: DataFrame) -> DataFrame:
    """First ledger row after which the account's running balance is below zero."""
    bal = running_sums(ledger, "account_id", _time_bucket(), _oldest_first(), {"_bal": signed_amount()})
    neg = bal.where(F.col("_bal") < 0)
    first = F.min(F.struct(
        _time_bucket().alias("b"), epoch_second(F.col("created_at")).alias("s"), F.col("id").alias("id"),
        F.col("created_at").alias("date"), F.col("_bal").alias("balance_after")))
    return (neg.groupBy("account_id").agg(first.alias("_f"), F.count("*").alias("n_negative_rows"))
            .select("account_id", F.col("_f.id").alias("id"), F.col("_f.date").alias("date"),
                    F.col("_f.balance_after").cast("decimal(28,2)").alias("balance_after"), "n_negative_rows"))


def last_n_per_account(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest ledger rows of each account, ranked 1..n.

    ``row_number() <= n`` is planned with a per-partition group limit before the
    shuffle, so even a busy account ships at most ``n`` rows per map task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("account_id").orderBy(*_newest_first())
    ranked = ledger.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return ranked.select(*_statement_columns("rank", F.col("_rank").cast("int")))


def latest_transaction(ledger: DataFrame) -> DataFrame:
    """The highest-id ledger row of each account, whatever its time."""
    top = F.max_by(F.struct(*ledger.columns), F.col("id"))
    return ledger.groupBy("account_id").agg(top.alias("_r")).select("_r.*")


def _ranked_top(rows: DataFrame, order: list[Column], limit: int, rank_type: str) -> DataFrame:
    top = rows.orderBy(*order).limit(limit)
    return top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def last_transactions(ledger: DataFrame, limit: int | None = None) -> DataFrame:
    """Newest ledger rows across all accounts with a global rank; ``limit`` keeps the first rows.

    Without a limit the rank is computed as a chunked running count over hours,
    so no single task sorts the whole ledger.
    """
    if limit is not None:
        top = _ranked_top(ledger, _newest_first(), limit, "long")
        return top.select(*_statement_columns("rank", F.col("_rank")))
    counted = running_sums(ledger.withColumn("_all", F.lit(0)), "_all", _time_bucket(), _oldest_first(),
                           {"_n": F.lit(1)}, with_key_totals=True)
    rank = (F.col("_n_key_total") - F.col("_n") + 1).cast("long")
    return counted.select(*_statement_columns("rank", rank))


def for_account_names(accounts: DataFrame, ledger: DataFrame, names: Sequence[str], limit: int = 10) -> DataFrame:
    """Newest ledger rows of every account carrying any of ``names``; the limit comes after the filter."""
    targets = distinct_accounts(accounts).where(F.col("name").isin(list(names))).select(F.col("id").alias("account_id"))
    rows = ledger.join(targets, "account_id", "left_semi")
    top = _ranked_top(rows, _newest_first(), limit, "int")
    return top.select(*_statement_columns("rank", F.col("_rank")))


def recent_audit(audit: DataFrame, limit: int = 10) -> DataFrame:
    """The newest audit rows by change time, then audit id."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = _ranked_top(audit, order, limit, "int")
    return top.select("action", "tx_id", "account_id", "type", "amount", "description", "created_at",
                      F.col("_rank").alias("rank"))


def top_accounts_by_volume(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts moving the most money (both directions counted positive)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    vol = ledger.groupBy("account_id").agg(total(F.sum("amount")).alias("volume"), F.count("*").alias("n_rows"))
    order = [F.col("volume").desc(), F.col("account_id").asc()]
    top = _ranked_top(vol, order, k, "int")
    return top.select("account_id", "volume", "n_rows", F.col("_rank").alias("rank"))


def shared_account_names(accounts: DataFrame) -> DataFrame:
    """Names held by two or more account ids, with the id a by-name lookup picks."""
    named = distinct_accounts(accounts).where(F.col("name").isNotNull())
    return (named.groupBy("name")
            .agg(F.count("*").alias("n_accounts"), F.min("id").alias("lowest_id"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("n_accounts") >= 2))
