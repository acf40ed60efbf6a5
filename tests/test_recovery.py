"""Restored transactions and migrated documents against plain models, one row at a time."""

import datetime as dt
import os
from decimal import Decimal

import pytest

import models
from test_posting import model_inputs, table
from tally.plans.documents import import_account_documents, migrate_account_documents


def plain_restore(folder, since=None, until=None):
    known, balances = model_inputs(folder)
    used, last, found = set(table(folder, "account_transactions")["id"]), {}, {}
    for _, r in table(folder, "tx_audit").sort_values(["created_at", "id"]).iterrows():
        if r["action"] in ("INSERT", "DELETE"):
            last[r["tx_id"]] = r
    for tx_id, r in sorted(last.items()):
        if r["action"] != "DELETE" or tx_id in used or (since and r["created_at"] < since) or (until and r["created_at"] >= until):
            continue
        status, balance = models.static_status(r, known), balances.get(r["account_id"], Decimal(0))
        if status == "ok" and r["type"] == "withdrawal" and balance < r["amount"]:
            status = "insufficient_funds"
        if status == "ok":
            balance += r["amount"] if r["type"] == "deposit" else -r["amount"]
            balances[r["account_id"]] = balance
        found[tx_id] = (r["account_id"], r["type"], r["amount"], r["description"], status, balance if status == "ok" else None)
    return found


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_documents_become_accounts(spark, data_root, which, tmp_path):
    folder = os.path.join(data_root, which)
    accounts, tx, audit = (table(folder, n) for n in ("accounts", "account_transactions", "tx_audit"))
    account = max(accounts["id"].max(), tx["account_id"].dropna().max(), audit["account_id"].max())
    tx_id = max(tx["id"].max(), audit["tx_id"].max())
    documents, expected = {}, {}
    for r in import_account_documents(spark, folder).collect():
        documents.setdefault(r.file_name, []).append(r)
    for name in sorted(documents):
        account, balance = account + 1, Decimal(0)
        for r in documents[name]:
            expected[name, r.pos] = (account, r.type, r.amount, r.status, None, None)
        for r in sorted((r for r in documents[name] if r.status == "ok"), key=lambda r: (r.created_at, -r.pos)):
            if r.type == "withdrawal" and balance < r.amount:
                expected[name, r.pos] = (account, r.type, r.amount, "insufficient_funds", None, None)
                continue
            tx_id, balance = tx_id + 1, balance + (r.amount if r.type == "deposit" else -r.amount)
            expected[name, r.pos] = (account, r.type, r.amount, "ok", tx_id, balance)
    found = {(r.file_name, r.pos): tuple(r)[2:] for r in migrate_account_documents(spark, folder, str(tmp_path)).collect()}
    assert found == expected
    posted = sorted(r[4] for r in found.values() if r[4])
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/ledger_appended").collect()) == posted
    assert sorted(r.tx_id for r in spark.read.parquet(f"{tmp_path}/audit_appended").collect()) == posted
    assert spark.read.parquet(f"{tmp_path}/accounts").count() == len(accounts) + len(documents)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(table(folder, "account_documents")) - len(documents)
