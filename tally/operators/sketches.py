"""Approximate summaries cheap enough for the whole ledger.

Greenwald-Khanna quantiles are a Spark built-in with mergeable partial
states, so they cost one shuffle of small sketches rather than of rows. Daily
active accounts are counted exactly, since small days are where a distinct-count
sketch's error is largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.time import utc_day, year_month

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_accounts_per_day(ledger: DataFrame) -> DataFrame:
    """Distinct accounts per UTC day with ledger rows.

    Counted exactly: (day, account) pairs are de-duplicated map-side and then
    counted per day, two shuffles of narrow rows. A HyperLogLog sketch is not
    used because on days with few accounts one register collision already
    costs more than 5% (18 accounts estimated as 17).
    """
    pairs = (ledger.where(F.col("created_at").isNotNull())
             .select(utc_day(F.col("created_at")).alias("day"), "account_id").distinct())
    return pairs.groupBy("day").agg(F.count("*").cast("double").alias("active_accounts"))


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per type and month, from a quantile sketch."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (ledger.where(F.col("created_at").isNotNull())
           .groupBy("type", year_month(F.col("created_at")).alias("year_month"))
           .agg(F.count("*").alias("n_rows"), q.alias("_q")))
    return agg.select("type", "year_month", "n_rows",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_accounts(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all ledger rows, with their row counts.

    Counts per account are exact (a partially aggregated count is as cheap as a
    frequency sketch here); the total is a scalar subquery.
    """
    n = ledger.select(F.count("*")).scalar()
    counts = ledger.groupBy("account_id").agg(F.count("*").alias("est_rows"))
    return counts.where(F.col("est_rows") >= n * F.lit(share))
