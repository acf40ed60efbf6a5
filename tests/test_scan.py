"""The ordered no-overdraft scan, including heavy keys split into segments."""

import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import models
from tally.operators.requests import settle_requests


def random_requests(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        account = rng.choice(["hot"] * 6 + ["a", "b", "c", "new"])
        op = rng.choice(["deposit", "withdrawal", "withdrawal", "inquiry"])
        amount = None if op == "inquiry" else Decimal(rng.randint(1, 9000)) / 100
        rows.append((seq, None, account, op, amount, "ok"))
    return rows


@pytest.mark.parametrize("seed,share,segment,resumes", [(1, 0.2, 4, 1), (2, 0.0, 16, 2), (3, 0.5, 16, 6), (4, 0.2, 5, 0)])
def test_split_scan_matches_sequential_model(spark, seed, share, segment, resumes, monkeypatch):
    from tally.operators import scan
    monkeypatch.setattr(scan, "RESUMES", resumes)
    original = scan.settle_in_order
    monkeypatch.setattr("tally.operators.requests.settle_in_order",
                        lambda rows, openings: original(rows, openings, heavy_share=share, segment_orders=segment))
    rows = random_requests(seed, 300)
    cleaned = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, account string, op string, "
                                          "amount decimal(18,2), status string")
    store_rows = [("hot", Decimal("150.00")), ("a", Decimal("0.00")), ("b", Decimal("-5.00"))]
    store = spark.createDataFrame(store_rows, "account string, balance decimal(18,2)")
    got = {r.seq: (r.status, r.balance_after) for r in settle_requests(cleaned, store).collect()}
    frame = pd.DataFrame(rows, columns=["seq", "ts", "account", "op", "amount", "status"], dtype=object)
    expected = models.settle(frame, dict(store_rows))
    assert got == expected


def test_heavy_keys_are_bounded(spark):
    from tally.operators import scan
    rows = spark.createDataFrame([(f"k{i % 7}", i, 1, Decimal(100), i) for i in range(700)],
                                 "key string, order long, kind int, cents decimal(38,0), seq long")
    out = scan.settle_in_order(rows, spark.createDataFrame([], "key string, cents decimal(38,0)"),
                               heavy_share=0.1, segment_orders=10)
    last = out.groupBy("key").agg(F.max("balance_cents").alias("b")).collect()
    assert {r.key: r.b for r in last} == {f"k{i}": Decimal(100 * 100) for i in range(7)}


def test_an_early_refusal_scans_one_segment(spark, monkeypatch):
    """One account of 2,000 requests; the third asks for far more than it holds."""
    from tally.operators import scan
    scanned, original = [], scan._sequential_scan

    def counting(staged, opening_rows, schema):
        scanned.append(staged.count())
        return original(staged, opening_rows, schema)

    monkeypatch.setattr(scan, "_sequential_scan", counting)
    cents = [2_000_000 if i == 3 else 50 if i % 2 else 60 for i in range(2000)]
    rows = spark.createDataFrame([("hot", i, 2 if i % 2 else 1, Decimal(c)) for i, c in enumerate(cents)],
                                 "key string, order long, kind int, cents decimal(38,0)")
    out = scan.settle_in_order(rows, spark.createDataFrame([("hot", Decimal(100))], "key string, cents decimal(38,0)"), segment_orders=100)
    found = {r.order: (r.status, r.balance_cents) for r in out.collect()}
    balance = 100
    for i, c in enumerate(cents):
        ok = i % 2 == 0 or balance >= c
        balance += (c if i % 2 == 0 else -c) * ok
        assert found[i] == (("ok", Decimal(balance)) if ok else ("insufficient_funds", None))
    assert sum(scanned) == 100
