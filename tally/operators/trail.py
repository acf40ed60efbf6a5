"""What the audit trail says of each transaction: the ledger at a past instant, and the entries that the trail lacks.

Only inserts and deletes are audited. An update changes a row without a trace, so a past ledger shows such a row as it is
now, unless a later delete kept a copy of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.time import cut_to_second, ntz_literal, utc_now
from tally.operators.prefix import running_sums

VALUES = ["account_id", "type", "amount", "description"]
TX_BLOCK_BITS = 20


def rewound_ledger(ledger: DataFrame, audit: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Transactions that existed at ``as_of``: every insert and delete from then on is undone.

    The first audited action from ``as_of`` on tells what was there before it: nothing before an INSERT, the audited copy
    before a DELETE. Transactions without one are as they are now.
    """
    order = F.struct("created_at", "id")
    later = (audit.where(F.col("action").isin("INSERT", "DELETE") & (F.col("created_at") >= ntz_literal(as_of)))
             .groupBy(F.col("tx_id").alias("id")).agg(F.min_by(F.struct("action", *VALUES), order).alias("_first")))
    untouched = ledger.join(later.select("id"), "id", "left_anti").select("id", *VALUES, F.lit("ledger").alias("source"))
    deleted = later.where("_first.action = 'DELETE'").select("id", *[f"_first.{c}" for c in VALUES], F.lit("audit").alias("source"))
    return untouched.unionByName(deleted)


def missing_audit_rows(ledger: DataFrame, tx: DataFrame, audit: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Audit rows to append so that the trail's last word on every transaction agrees with the ledger.

    A transaction is live while its last audited action is an INSERT. A ledger row that is not live gets an INSERT; a live
    one whose id is gone from ``tx`` gets a DELETE with its last audited values; a live one with other values gets both.
    Ids go on from the largest one, by transaction, DELETE first. The rows are dated ``now``, by default the time of the
    newest audit row; it must not be earlier than that, or the new rows would not be the last ones. The INSERT of a
    transaction that was never audited keeps the time of its posting, cut to the second.
    """
    last = (audit.where(F.col("action").isin("INSERT", "DELETE")).groupBy("tx_id")
            .agg(F.max_by(F.struct("action", *VALUES), F.struct("created_at", "id")).alias("_last")))
    rows = ledger.select(F.col("id").alias("tx_id"), F.struct(*VALUES).alias("_row"), cut_to_second(F.col("created_at")).alias("_at"))
    live = F.coalesce(F.col("_last.action") == "INSERT", F.lit(False))
    old = F.struct(*[F.col(f"_last.{c}").alias(c) for c in VALUES])
    both = last.join(rows, "tx_id", "full_outer")
    differs = F.col("_row").isNotNull() & ~(live & old.eqNullSafe(F.col("_row")))
    inserts = both.where(differs).select("tx_id", F.lit("INSERT").alias("action"), F.col("_row").alias("_v"),
                                         F.when(F.col("_last").isNull(), F.col("_at")).alias("created_at"))
    changed = both.where(live & differs)
    gone = both.where(live & F.col("_row").isNull()).join(tx.select(F.col("id").alias("tx_id")), "tx_id", "left_anti")
    deletes = changed.select("tx_id", "_last").unionByName(gone.select("tx_id", "_last")).select(
        "tx_id", F.lit("DELETE").alias("action"), F.struct(*[F.col(f"_last.{c}").alias(c) for c in VALUES]).alias("_v"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"))
    newest = audit.select(F.max("created_at")).scalar() if now is None else ntz_literal(now)
    numbered = running_sums(inserts.unionByName(deletes).withColumn("_all", F.lit(0)), "_all", F.shiftright("tx_id", TX_BLOCK_BITS),
                            [F.col("tx_id").asc(), F.col("action").asc()], {"_n": F.lit(1)})
    last_id = F.coalesce(audit.select(F.max("id")).scalar(), F.lit(0))
    return numbered.select((last_id + F.col("_n")).cast("long").alias("id"), "tx_id", "_v.*", "action",
                           F.coalesce("created_at", newest, utc_now()).alias("created_at"))
