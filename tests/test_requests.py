import datetime as dt
import json
import os
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

import models
from tally.operators import requests as Q
from tally.plans import requests as jobs
from tally.schemas import BALANCE_MAPS, RAW_REQUESTS
from tally.sources import balance_maps as B

T0 = dt.datetime(2024, 1, 1)


def raw(spark, rows):
    return spark.createDataFrame([(i + 1, T0, a, o, m) for i, (a, o, m) in enumerate(rows)], RAW_REQUESTS)


def test_amount_text_rules(spark):
    texts = ["1e3", ".5", "0.005", " 30 ", "7.", "+15", "", "12abc", "1,50", "NaN", "Infinity", "0.004", "-4",
             "€20", "0", None]
    got = [r.amount for r in Q.clean_requests(raw(spark, [("1", "deposit", t) for t in texts])).orderBy("seq").collect()]
    assert got == [Decimal("1000.00"), Decimal("0.50"), Decimal("0.01"), Decimal("30.00"), Decimal("7.00"),
                   Decimal("15.00")] + [None] * 10


def test_cleaning_statuses(spark):
    rows = [("  12\t", "DEPOSITO ", "5"), (" ", "deposit", "5"), (None, "SALDO", None), ("7", "Deposito", "5"),
            ("7", "depósito", "5"), ("7", "SAQUE", "5"), ("7", None, "5"), ("7", "levantamento", "abc"),
            ("7", "SALDO", "abc"), ("07 ", "inquiry", None), ("7\n", "withdrawal ", "2")]
    got = [(r.account, r.op, r.status) for r in Q.clean_requests(raw(spark, rows)).orderBy("seq").collect()]
    assert got == [("12", "deposit", "ok"), (None, "deposit", "missing_account"), (None, "inquiry", "missing_account"),
                   ("7", None, "invalid_type"), ("7", None, "invalid_type"), ("7", None, "invalid_type"),
                   ("7", None, "invalid_type"), ("7", "withdrawal", "invalid_amount"), ("7", "inquiry", "ok"),
                   ("07", "inquiry", "ok"), ("7", "withdrawal", "ok")]


def test_new_account_sequence(spark):
    # -5, ?, +5, -5, ? on an account the store does not know.
    rows = [("9", "withdrawal", "5"), ("9", "SALDO", None), ("9", "deposit", "5"), ("9", "withdrawal", "5"),
            ("9", "SALDO", None), ("01", "deposit", "0.30"), ("01", "withdrawal", "0.10"), ("01", "withdrawal", "0.20"),
            ("1", "SALDO", None)]
    store = spark.createDataFrame([("1", Decimal("3.00"))], "account string, balance decimal(18,2)")
    got = [(r.status, r.balance_after) for r in
           Q.settle_requests(Q.clean_requests(raw(spark, rows)), store).orderBy("seq").collect()]
    assert got == [("insufficient_funds", None), ("unknown_account", None), ("ok", Decimal("5.00")),
                   ("ok", Decimal("0.00")), ("ok", Decimal("0.00")), ("ok", Decimal("0.30")), ("ok", Decimal("0.20")),
                   ("ok", Decimal("0.00")), ("ok", Decimal("3.00"))]


def test_store_decoding(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    saves = spark.createDataFrame([
        (1, t1, '{"a": 1.5, "b": 2}'),
        (1, t2, '{"a": 26.580000000000002, "a": 7, "s": "12", " c ": 10.005}'),
        (2, t2, '{"b": 4, "d": 1'),
        (3, t2, '{"b": 9}'),
        (4, t2, "null"), (5, t2, "[]"), (6, t2, ""), (7, t2, None),
    ], BALANCE_MAPS)
    every = {(r.shard_id, r.account): r.balance for r in B.read_balance_maps(saves).collect()}
    assert every == {(1, "a"): Decimal("7.00"), (1, "b"): Decimal("2.00"), (1, "s"): None,
                     (1, " c "): Decimal("10.01"), (3, "b"): Decimal("9.00")}
    current = {r.account: (r.balance, r.shard_id) for r in B.current_balances(saves).collect()}
    assert current == {"a": (Decimal("7.00"), 1), " c ": (Decimal("10.01"), 1), "b": (Decimal("9.00"), 3)}


def test_compacted_maps_round_trip(spark, odd_dir):
    saves = spark.read.schema(BALANCE_MAPS).parquet(f"{odd_dir}/balance_maps.parquet")
    current = {r.account: r.balance for r in B.current_balances(saves).collect()}
    shards = B.compact_balance_maps(saves, 4).collect()
    seen = {}
    for r in shards:
        assert 0 <= r.shard < 4
        decoded = json.loads(r.map_json, parse_float=Decimal)
        assert list(decoded) == sorted(decoded)
        for k, v in decoded.items():
            assert k not in seen
            seen[k] = Decimal(v)
    assert seen == {k: Decimal(v) for k, v in current.items()}


def table(folder, name):
    return pd.DataFrame(pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist(), dtype=object)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_settlement_matches_sequential_model(spark, data_root, which):
    folder = os.path.join(data_root, which)
    cleaned = jobs.clean_requests(spark, folder).toPandas().astype(object)
    cleaned = cleaned.where(cleaned.notna(), None)
    store = {r.account: r.balance for r in jobs.current_balances(spark, folder).collect()}
    expected = models.settle(cleaned, store)
    got = {r.seq: (r.status, r.balance_after) for r in jobs.settled_requests(spark, folder).collect()}
    assert got == expected


def test_history_positions_and_filter(spark, small_dir):
    history = jobs.operation_history(spark, small_dir).collect()
    by_seq = sorted(history, key=lambda r: -r.seq)
    assert [r.position for r in by_seq] == list(range(1, len(history) + 1))
    part = jobs.filter_history(spark, small_dir, " 23 ", "deposit").collect()
    assert all("23" in r.account and r.op == "deposit" for r in part)
    assert len(part) == sum(1 for r in history if "23" in r.account and r.op == "deposit")


def test_substring_filter_is_literal(spark):
    hist = spark.createDataFrame([(1, "12345", "deposit"), (2, "32", "deposit"), (3, "1%2", "deposit")],
                                 "seq long, account string, op string")
    assert [r.account for r in Q.filter_history(hist, "23").collect()] == ["12345"]
    assert [r.account for r in Q.filter_history(hist, "%").collect()] == ["1%2"]
    assert Q.filter_history(hist, "", "").count() == 3


def test_history_report_texts(spark):
    hist = spark.createDataFrame(
        [(1, dt.datetime(2024, 7, 1, 12, 0, 0), "5", "inquiry", None, Decimal("1000.5"), 1)],
        "seq long, ts timestamp_ntz, account string, op string, amount decimal(18,2), balance_after decimal(28,2), "
        "position long")
    r = Q.history_report(hist).collect()[0]
    assert (r.time_text, r.label, r.tag, r.amount_text, r.balance_text) == (
        "01/07/2024, 13:00:00", "Consulta", "saldo", "-", "1000.50")


def test_deposits_and_inquiries_on_a_small_store(spark):
    store = spark.createDataFrame([("1", Decimal("10.00")), ("2", Decimal("0.00")), ("3", Decimal("-4.50"))], "account string, balance decimal(18,2)")
    cleaned = Q.clean_requests(raw(spark, [
        (" 1 ", "deposit", "2.50"), ("1", "DEPOSITO", "0.005"), ("01", "deposit", "7"), ("1", "withdrawal", "3"), ("2", "deposit", "-1"),
        ("2", "SALDO", "x"), ("9", "inquiry", None), ("3", "inquiry", None), (" ", "inquiry", None), ("01", "SALDO", None)]))
    deposits = {r.account: (r.balance, r.n_deposits) for r in Q.apply_deposits(store, cleaned).collect()}
    assert deposits == {"1": (Decimal("12.51"), 2), "01": (Decimal("7.00"), 1), "2": (Decimal("0.00"), 0), "3": (Decimal("-4.50"), 0)}
    answers = {r.seq: (r.account, r.status, r.balance) for r in Q.balance_inquiry(store, cleaned).collect()}
    assert answers == {6: ("2", "ok", Decimal("0.00")), 7: ("9", "unknown_account", None), 8: ("3", "ok", Decimal("-4.50")),
                       10: ("01", "unknown_account", None)}


def test_deposits_and_inquiries_equal_a_plain_pass(spark, odd_dir):
    store = {r.account: r.balance for r in jobs.current_balances(spark, odd_dir).collect()}
    requests = jobs.clean_requests(spark, odd_dir).collect()
    totals, counts = dict(store), dict.fromkeys(store, 0)
    for r in requests:
        if r.op == "deposit" and r.status == "ok":
            totals[r.account] = totals.get(r.account, Decimal(0)) + r.amount
            counts[r.account] = counts.get(r.account, 0) + 1
    found = {r.account: (r.balance, r.n_deposits) for r in jobs.apply_deposits(spark, odd_dir).collect()}
    assert found == {a: (totals[a], counts[a]) for a in totals}
    answers = {r.seq: (r.account, r.status, r.balance) for r in jobs.balance_inquiry(spark, odd_dir).collect()}
    assert answers == {r.seq: (r.account, "ok" if r.account in store else "unknown_account", store.get(r.account))
                       for r in requests if r.op == "inquiry" and r.account is not None}


def test_cleaning_reads_each_text_once(spark):
    # Made-up requests with blank, missing and unreadable texts.
    rows = [(1, T0, "\u00a077 ", " DEPOSITO", "\t1e1 "), (2, T0, " \u3000", "deposit", "5"), (3, T0, None, None, None), (4, T0, "77", " ", "5"),
            (5, T0, "77", "withdrawal", " "), (6, T0, "77", "deposit", "-5"), (7, T0, "77", "SALDO", "5"), (7, T0, "77", "Deposit", "5")]
    cleaned = Q.clean_requests(spark.createDataFrame(rows, RAW_REQUESTS))
    assert sorted((r.seq, r.account, r.op, r.amount, r.status) for r in cleaned.where("seq < 7").collect()) == [
        (1, "77", "deposit", Decimal("10.00"), "ok"), (2, None, "deposit", Decimal("5.00"), "missing_account"),
        (3, None, None, None, "missing_account"), (4, "77", None, None, "invalid_type"),
        (5, "77", "withdrawal", None, "invalid_amount"), (6, "77", "deposit", None, "invalid_amount")]
    assert {(r.op, r.status) for r in cleaned.where("seq = 7").collect()} == {("inquiry", "ok"), (None, "invalid_type")}
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 3
