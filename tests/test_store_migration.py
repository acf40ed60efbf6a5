"""The saved balance store moved into the ledger, against its own settlement."""

import os
from decimal import Decimal

import pytest

from test_posting import table
from tally.plans import requests as jobs


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_accounts_open_and_entries_follow_the_settlement(spark, data_root, which, tmp_path):
    folder, out = os.path.join(data_root, which), str(tmp_path)
    store = {r.account: r.balance for r in jobs.current_balances(spark, folder).collect()}
    settled = sorted((r for r in jobs.settled_requests(spark, folder).collect() if r.status == "ok" and r.op != "inquiry"), key=lambda r: r.seq)
    accounts, tx, audit = (table(folder, n) for n in ("accounts", "account_transactions", "tx_audit"))
    last = int(max(accounts["id"].max(), tx["account_id"].max(), audit["account_id"].max()))
    ids = {name: last + i for i, name in enumerate(sorted(store.keys() | {r.account for r in settled}), 1)}
    entries = [(ids[a], a, None, "deposit" if b > 0 else "withdrawal", abs(b), b) for a, b in sorted(store.items()) if b]
    entries += [(ids[r.account], r.account, r.seq, r.op, r.amount, r.balance_after) for r in settled]
    last_tx = int(max(tx["id"].max(), audit["tx_id"].max()))

    found = sorted(tuple(r) for r in jobs.migrate_balance_store(spark, folder, out).collect())
    assert found == [(last_tx + i, *e) for i, e in enumerate(entries, 1)]

    opened = {r.name: r.id for r in spark.read.parquet(f"{out}/accounts").where(f"id > {last}").collect()}
    assert opened == ids
    times = {r.seq: r.ts for r in settled}
    ledger = {r.id: r for r in spark.read.parquet(f"{out}/ledger_appended").collect()}
    assert ledger.keys() == {r[0] for r in found} and all(ledger[r[0]].created_at == times[r[3]] for r in found if r[3] is not None)
    rows = spark.read.parquet(f"{out}/audit_appended").orderBy("id").collect()
    assert [(r.id, r.tx_id, r.action) for r in rows] == [(int(audit["id"].max()) + i, r[0], "INSERT") for i, r in enumerate(found, 1)]
    balances = dict.fromkeys(ids, Decimal(0)) | {r[2]: r[6] for r in found}
    assert balances == {a: b for a, b in jobs.closing_store(jobs.current_balances(spark, folder), jobs.settled_requests(spark, folder)).collect()}
