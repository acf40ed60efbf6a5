"""The no-overdraft rule as one ordered pass per account.

A refused withdrawal changes nothing, so each decision depends on the decisions
before it: deposit 100, withdraw 150, withdraw 80 accepts the 80. A window sum
cannot express that. Rows are hash-partitioned by account, sorted by
``(account, order)`` inside each partition, and walked once by an Arrow-batched
``mapInPandas`` step whose state is one balance, reset when the account
changes. The sort spills to disk as needed and no account is ever held in
memory whole. Opening balances travel as rows that sort first in their account,
so the whole job is a single shuffle.

Money is handled as integer cents (Python ints, so no overflow).
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.session import shared_dir

# Row kinds of a scan input; OPEN carries an opening balance, PASSED the sum of a segment whose rows all pass.
OPEN, DEPOSIT, WITHDRAWAL, INQUIRY, PASSED = 0, 1, 2, 3, 4

OK = "ok"
# Orders per segment of a heavy key; one segment is the unit of parallel work.
SEGMENT_ORDERS = 1 << 16
# Times that a heavy key's first doubtful segment is decided on its own before the rest is scanned together.
RESUMES = 6
INSUFFICIENT = "insufficient_funds"
UNKNOWN = "unknown_account"

def to_cents(c: Column) -> Column:
    return (c * F.lit(100)).cast("decimal(38,0)")


def from_cents(c: Column) -> Column:
    """Exact cents back to euros as decimal(28,2)."""
    return (c.cast("decimal(36,0)") / F.lit(100)).cast("decimal(28,2)")


def settle_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk the sorted rows of a partition and add ``status`` and ``balance_cents``.

    An account with no opening row starts absent: a deposit creates it, a
    withdrawal from it is refused and an inquiry reports it unknown. Opening
    rows are consumed and not returned. A PASSED row returns the balance before its segment.
    """
    current = object()
    balance = 0
    exists = False
    for pdf in batches:
        statuses, balances = [], []
        for key, kind, cents in zip(pdf["key"].tolist(), pdf["kind"].tolist(), pdf["cents"].tolist()):
            if key != current:
                current, balance, exists = key, 0, False
            if kind == OPEN:
                balance, exists = int(cents), True
                statuses.append(None)
                balances.append(None)
                continue
            amount = 0 if cents is None else int(cents)
            if kind == PASSED:
                statuses.append(OK)
                balances.append(Decimal(balance))
                balance += amount
                continue
            if kind == DEPOSIT:
                balance += amount
                exists = True
                status = OK
            elif kind == WITHDRAWAL:
                if exists and balance >= amount:
                    balance -= amount
                    status = OK
                else:
                    status = INSUFFICIENT
            else:
                status = OK if exists else UNKNOWN
            statuses.append(status)
            balances.append(Decimal(balance) if status == OK else None)
        out = pdf.assign(status=statuses, balance_cents=balances)
        yield out[out["kind"] != OPEN]


def _sequential_scan(staged: DataFrame, opening_rows: DataFrame, schema: T.StructType) -> DataFrame:
    both = staged.unionByName(opening_rows)
    # Null order sorts first, so an opening row precedes its key's rows.
    ordered = both.repartition("key").sortWithinPartitions(F.col("key"), F.col("order").asc_nulls_first())
    return ordered.mapInPandas(settle_step, schema)


def _opening_rows(openings: DataFrame, staged: DataFrame) -> DataFrame:
    fill = {f.name: F.lit(None).cast(f.dataType) for f in staged.schema.fields}
    fill.update({"key": F.col("key").cast(staged.schema["key"].dataType), "kind": F.lit(OPEN),
                 "cents": F.col("cents").cast("decimal(38,0)")})
    return openings.select(*[fill[c].alias(c) for c in staged.columns])


def settle_in_order(rows: DataFrame, openings: DataFrame, heavy_share: float = 0.01,
                    segment_orders: int = SEGMENT_ORDERS) -> DataFrame:
    """Decide every row under the no-overdraft rule, per ``key`` in ``order`` order.

    ``rows`` has ``key``, ``order`` (long, unique within a key), ``kind``
    (DEPOSIT, WITHDRAWAL or INQUIRY), ``cents`` and any other columns, which pass
    through. ``openings`` has ``key`` and ``cents``, one row per key that exists
    before the scan. Adds ``status`` and ``balance_cents`` (set on ok rows).

    Keys holding at least ``heavy_share`` of the rows (so at most
    ``1 / heavy_share`` keys) are split into segments of ``segment_orders``
    consecutive orders, and only segments in which a withdrawal may be refused are
    scanned in order; see ``_split_heavy``.
    """
    staged = (rows.withColumn("order", F.col("order").cast("long")).withColumn("kind", F.col("kind").cast("int"))
              .withColumn("cents", F.col("cents").cast("decimal(38,0)")))
    schema = T.StructType(staged.schema.fields + [T.StructField("status", T.StringType()),
                                                  T.StructField("balance_cents", T.DecimalType(38, 0))])
    # The input feeds several branches (key counts, light keys, heavy keys);
    # writing it once to the shared checkpoint folder keeps them from each
    # recomputing the upstream plan, and a lost executor re-reads it.
    shared_dir(rows.sparkSession)
    staged = staged.checkpoint()
    openings = openings.checkpoint()
    total = staged.count()
    # At most 1 / heavy_share keys qualify, so this list has a fixed bound.
    heavy = [r["key"] for r in staged.groupBy("key").agg(F.count("*").alias("_n"))
             .where(F.col("_n") >= F.lit(total * heavy_share)).select("key").collect()]
    if not heavy:
        return _sequential_scan(staged, _opening_rows(openings, staged), schema)
    is_heavy = F.col("key").isin(heavy)
    light = _sequential_scan(staged.where(~is_heavy), _opening_rows(openings.where(~is_heavy), staged), schema)
    heavy_rows = _split_heavy(staged.where(is_heavy), openings.where(is_heavy), segment_orders, schema)
    return light.unionByName(heavy_rows.select(*schema.names))


def _chain(summary: DataFrame, opening: DataFrame, decided: DataFrame) -> DataFrame:
    """Each segment's lowest possible start, and whether all of its rows pass from there.

    ``decided`` has the withdrawals refused in segments that were scanned already.
    """
    before = Window.partitionBy("key").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("_net") + F.coalesce("_refused", F.lit(0))
    chained = (summary.join(decided, ["key", "_seg"], "left").join(opening, "key", "left")
               .withColumn("_start", (F.coalesce("_open", F.lit(0)) + F.coalesce(F.sum(net).over(before), F.lit(0))).cast("decimal(38,0)"))
               .withColumn("_exists", F.col("_open").isNotNull() | (F.coalesce(F.max("_dep").over(before), F.lit(0)) == 1)))
    passes = F.col("_exists") & (F.col("_need").isNull() | (F.col("_start") >= F.col("_need")))
    return chained.select("key", "_seg", "_net", "_start", "_exists", F.col("_refused").isNotNull().alias("_decided"),
                          passes.alias("_passes"))


def _split_heavy(hot: DataFrame, hot_open: DataFrame, segment_orders: int, schema: T.StructType) -> DataFrame:
    """Decide the rows of heavy keys, with an ordered scan only of segments where a withdrawal may be refused.

    Per segment, with P the running signed sum inside it: ``_net`` is its total and ``_need`` the largest -P after a
    withdrawal, the lowest start balance at which every withdrawal in it passes. A refusal only ever raises later
    balances, so the start that a segment has if all earlier rows pass is the lowest possible one. Where that covers
    ``_need``, all rows pass, whatever happened before.

    An early refusal of a large amount makes that lowest start too low for the segments after it. So the first doubtful
    segment of each key, whose start is exact, is scanned alone and its refused amounts are added to what follows, up to
    ``RESUMES`` times. Doubtful segments that are left then go through one scan per key, in which the segments between
    them are a row each.
    """
    spark = hot.sparkSession
    signed = (F.when(F.col("kind") == DEPOSIT, F.col("cents"))
              .when(F.col("kind") == WITHDRAWAL, -F.col("cents")).otherwise(F.lit(0)))
    inside = Window.partitionBy("key", "_seg").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    cut = hot.withColumn("_seg", F.floor(F.col("order") / F.lit(segment_orders)).cast("long"))
    walked = cut.withColumn("_p", F.sum(signed).over(inside))
    summary = walked.groupBy("key", "_seg").agg(
        F.max(F.when(F.col("kind") == WITHDRAWAL, -F.col("_p"))).alias("_need"), F.sum(signed).alias("_net"),
        F.max((F.col("kind") == DEPOSIT).cast("int")).alias("_dep")).checkpoint()
    opening = hot_open.select("key", F.col("cents").alias("_open"))
    key = schema["key"].dataType.simpleString()
    decided = spark.createDataFrame([], f"key {key}, _seg long, _refused decimal(38,0)")
    done: list[DataFrame] = []
    plain = [f.name for f in hot.schema.fields]

    def scan(rows: DataFrame, chain: DataFrame) -> DataFrame:
        """Rows in order from the exact start of their key's first segment."""
        first = chain.groupBy("key").agg(F.min_by(F.struct("_start", "_exists"), "_seg").alias("_f")).where("_f._exists")
        starts = first.select("key", F.col("_f._start").alias("cents"))
        return _sequential_scan(rows.select(*plain), _opening_rows(starts, hot), schema).checkpoint()

    for _ in range(RESUMES):
        doubtful = _chain(summary, opening, decided).where("NOT _passes AND NOT _decided")
        # One segment per heavy key, so never more rows than heavy keys.
        chosen = doubtful.groupBy("key").agg(F.min("_seg").alias("_seg")).join(doubtful, ["key", "_seg"]).checkpoint()
        if chosen.isEmpty():
            break
        scanned = scan(cut.join(F.broadcast(chosen.select("key", "_seg")), ["key", "_seg"]), chosen)
        refused = F.when((F.col("kind") == WITHDRAWAL) & (F.col("status") != OK), F.col("cents")).otherwise(F.lit(0))
        found = scanned.groupBy("key").agg(F.sum(refused).cast("decimal(38,0)").alias("_refused"))
        decided = decided.unionByName(chosen.select("key", "_seg").join(found, "key")).checkpoint()
        done.append(scanned)

    chain = _chain(summary, opening, decided).checkpoint()
    doubtful = chain.where("NOT _passes AND NOT _decided")
    exact = chain
    if not doubtful.isEmpty():
        rest = doubtful.groupBy("key").agg(F.min("_seg").alias("_from")).join(chain, "key").where("_seg >= _from")
        fill = {f.name: F.lit(None).cast(f.dataType) for f in hot.schema.fields}
        fill |= {"key": F.col("key"), "order": F.col("_seg") * segment_orders, "kind": F.lit(PASSED), "cents": F.col("_net").cast("decimal(38,0)")}
        steps = rest.where("_passes").select(*[fill[c].alias(c) for c in plain])
        scanned = scan(cut.join(doubtful.select("key", "_seg"), ["key", "_seg"]).select(*plain).unionByName(steps), rest)
        done.append(scanned.where(F.col("kind") != PASSED))
        starts = scanned.where(F.col("kind") == PASSED).select(
            "key", F.floor(F.col("order") / F.lit(segment_orders)).cast("long").alias("_seg"), F.col("balance_cents").alias("_later"))
        exact = chain.join(starts, ["key", "_seg"], "left").withColumn("_start", F.coalesce("_later", "_start"))
    passing = exact.where("_passes AND NOT _decided").select("key", "_seg", "_start")
    result = walked.join(passing, ["key", "_seg"]).select(
        *plain, F.lit(OK).alias("status"), (F.col("_start") + F.col("_p")).cast("decimal(38,0)").alias("balance_cents"))
    for scanned in done:
        result = result.unionByName(scanned)
    return result
