"""Streams take every file whatever its time or name, follow the rows' own order, and return typed empty tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tally.schemas import ACCOUNTS, POSTINGS, RAW_REQUESTS, TRANSACTIONS
from tally.streaming import postings as SP
from tally.streaming import requests as SR

T0 = dt.datetime(2024, 3, 1, 9)


def put(spark, schema, rows, folder, name, age_days=0.0):
    """Write made-up rows as one file of the arriving feed, with a modification time ``age_days`` ago."""
    staged = f"{folder}-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    (part,) = [f for f in os.listdir(staged) if f.startswith("part-")]
    os.makedirs(folder, exist_ok=True)
    when = T0.timestamp() + 4e7 - age_days * 86_400
    os.utime(os.path.join(staged, part), (when, when))
    os.link(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def settle(spark, source, out):
    store = spark.createDataFrame([], "account string, balance decimal(18,2)")
    return {r.seq: (r.status, r.balance_after) for r in SR.stream_settle_requests(spark, source, store, out).collect()}


@pytest.mark.parametrize("first, second", [("a", "b"), ("b", "a")])
def test_equal_file_times_do_not_decide_and_old_files_count(spark, tmp_path, first, second):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    put(spark, RAW_REQUESTS, [(1, T0, "77", "deposit", "12.00")], source, first)
    put(spark, RAW_REQUESTS, [(2, T0, "77", "withdrawal", "5.00"), (3, T0, None, "deposit", "1")], source, second)
    got = settle(spark, source, out)
    assert got[1] == ("ok", Decimal("12.00")) and got[2] == ("ok", Decimal("7.00")) and got[3][0] != "ok"
    put(spark, RAW_REQUESTS, [(4, T0, "77", "withdrawal", "7.00")], source, "c", age_days=30)
    assert settle(spark, source, out)[4] == ("ok", Decimal("0.00"))


def test_a_row_behind_decided_ones_stops_the_stream(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    put(spark, RAW_REQUESTS, [(5, T0, "77", "deposit", "12.00")], source, "a")
    settle(spark, source, out)
    put(spark, RAW_REQUESTS, [(4, T0, "77", "withdrawal", "5.00")], source, "b")
    with pytest.raises(Exception, match="arrived after row 5"):
        settle(spark, source, out)


def test_settlement_keeps_one_balance_per_account(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    put(spark, RAW_REQUESTS, [(i, T0, "77", "deposit", "2.00") for i in range(1, 9)] + [(9, T0, "78", "withdrawal", "1")], source, "a")
    settle(spark, source, out)
    kept = spark.read.parquet(f"{out}/checkpoint/balances").select("key", "cents", "last").collect()
    assert {tuple(r) for r in kept} == {("77", 1600, 8), ("78", None, 9)}


def test_outcomes_clean_a_micro_batch_once(spark, tmp_path, monkeypatch):
    source, kept, settle_all = str(tmp_path / "in"), [], SR.settle_requests

    def record(cleaned, store):
        kept.append(cleaned.storageLevel.useDisk)
        return settle_all(cleaned, store)

    monkeypatch.setattr(SR, "settle_requests", record)
    put(spark, RAW_REQUESTS, [(1, T0, "77", "deposit", "2.00"), (2, T0, None, "deposit", "2.00")], source, "a")
    store = spark.createDataFrame([], "account string, balance decimal(18,2)")
    assert {r.status for r in SR.stream_request_outcomes(spark, source, store, str(tmp_path / "out")).collect()} == {"ok", "missing_account"}
    assert kept == [True]


def test_outcomes_keep_one_balance_per_account(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    put(spark, RAW_REQUESTS, [(i, T0, "77", "deposit", "2.00") for i in range(1, 9)], source, "a")
    store = spark.createDataFrame([("77", Decimal("1.00"))], "account string, balance decimal(18,2)")
    (row,) = SR.stream_request_outcomes(spark, source, store, out).collect()
    assert (row.n_requests, row.n_accounts, row.amount_total) == (8, 1, Decimal("16.00"))
    assert [r.cents for r in spark.read.parquet(f"{out}/checkpoint/balances").collect()] == [1700]


def test_decided_postings_keep_one_balance_per_account(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    put(spark, POSTINGS, [(i, i, 2, "deposit", Decimal("3.00"), None, T0) for i in range(1, 5)], source, "a")
    accounts = spark.createDataFrame([(2, "Cais", T0)], ACCOUNTS)
    ledger = spark.createDataFrame([(1, 2, "deposit", Decimal("5.00"), None, T0)], TRANSACTIONS)
    got = {r.seq: r.balance_after for r in SP.stream_guard_withdrawals(spark, source, accounts, ledger, out).collect()}
    assert got == {1: 8, 2: 11, 3: 14, 4: 17}
    assert [(r.key, r.cents, r.last) for r in spark.read.parquet(f"{out}/checkpoint/balances").collect()] == [(2, 1700, 4)]
