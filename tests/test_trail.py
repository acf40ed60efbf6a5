"""The audit trail as a source: past ledgers, and a completed trail from which the whole ledger can be rebuilt."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from tally.operators import trail as T
from tally.operators.ledger import ledger_rows
from tally.plans import trail
from tally.plans.quality import rebuild_ledger_from_audit
from tally.schemas import AUDIT, TRANSACTIONS

T0 = dt.datetime(2024, 1, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours, milliseconds=250)


def content(df):
    return sorted((tuple(r) for r in df.select("id", *T.VALUES).collect()), key=repr)


def ledger_of(spark, folder):
    return ledger_rows(spark.read.schema(TRANSACTIONS).parquet(f"{folder}/account_transactions.parquet"))


def test_a_future_instant_gives_the_current_ledger(spark, odd_dir, tmp_path):
    assert content(trail.rewind_ledger(spark, odd_dir, dt.datetime(2100, 1, 1), str(tmp_path))) == content(ledger_of(spark, odd_dir))


def test_the_first_later_action_decides(spark):
    ledger = spark.createDataFrame([(1, 7, "deposit", Decimal(5), None, at(0)), (2, 7, "deposit", Decimal(6), "b", at(0))], TRANSACTIONS)
    audit = spark.createDataFrame([
        (1, 1, 7, "deposit", Decimal(5), None, "INSERT", at(9)),                                                  # inserted later
        (2, 3, 7, "deposit", Decimal(3), "old", "DELETE", at(5)), (3, 3, 7, "deposit", Decimal(4), None, "INSERT", at(6)),  # deleted first
        (4, 4, 7, "deposit", Decimal(1), None, "DELETE", at(1)), (5, 5, 7, "deposit", Decimal(1), None, "delete", at(8))], AUDIT)  # before, unknown action
    found = T.rewound_ledger(ledger, audit, at(5)).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(2, 7, "deposit", Decimal(6), "b", "ledger"), (3, 7, "deposit", Decimal(3), "old", "audit")]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_a_completed_trail_rebuilds_the_ledger(spark, data_root, which, tmp_path):
    folder, out = os.path.join(data_root, which), str(tmp_path)
    added = trail.complete_audit_trail(spark, folder, out_dir=out)
    assert added.count() > 0
    assert spark.read.parquet(f"{out}/tx_audit.parquet").count() == added.count() + spark.read.parquet(f"{folder}/tx_audit.parquet").count()
    for name in ("accounts", "account_transactions"):
        shutil.copy(f"{folder}/{name}.parquet", f"{out}/{name}.parquet")
    assert set(content(ledger_of(spark, folder))) <= set(content(rebuild_ledger_from_audit(spark, out)))
    assert trail.complete_audit_trail(spark, out, out_dir=f"{out}/again").count() == 0


def test_missing_rows_of_each_kind(spark):
    tx = spark.createDataFrame([
        (1, 7, "deposit", Decimal(5), None, at(1)),      # never audited
        (2, 7, "deposit", Decimal(6), "new", at(1)),     # description changed since
        (3, 7, "deposit", Decimal(7), None, at(1)),      # deleted, yet here
        (4, 7, "deposit", Decimal(8), None, at(1)),      # audited as it is
        (5, 7, "deposit", Decimal(-1), None, at(1)),     # not a ledger row, but its id is in use
    ], TRANSACTIONS)
    audit = spark.createDataFrame([(i, t, 7, "deposit", Decimal(a), None, action, at(i)) for i, (t, a, action) in enumerate(
        [(2, 6, "INSERT"), (3, 7, "INSERT"), (3, 7, "DELETE"), (4, 8, "INSERT"), (5, 1, "INSERT"), (6, 9, "INSERT")], 1)], AUDIT)
    found = T.missing_audit_rows(ledger_rows(tx), tx, audit).orderBy("id").collect()
    newest = at(6)
    assert [(r.id, r.tx_id, r.amount, r.description, r.action, r.created_at) for r in found] == [
        (7, 1, Decimal(5), None, "INSERT", at(1).replace(microsecond=0)), (8, 2, Decimal(6), None, "DELETE", newest),
        (9, 2, Decimal(6), "new", "INSERT", newest), (10, 3, Decimal(7), None, "INSERT", newest), (11, 6, Decimal(9), None, "DELETE", newest)]


def test_an_empty_trail_gets_every_row(spark):
    tx = spark.createDataFrame([(3, 7, "deposit", Decimal(5), None, at(1)), (9, 7, "withdrawal", Decimal(5), None, None)], TRANSACTIONS)
    found = T.missing_audit_rows(tx, tx, spark.createDataFrame([], AUDIT)).orderBy("id").collect()
    assert [(r.id, r.tx_id) for r in found] == [(1, 3), (2, 9)] and found[1].created_at is not None
