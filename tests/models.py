"""Sequential models of the order-sensitive rules, row by row in plain Python.

They mirror the rules in their most literal form (one account balance dict,
one pass in arrival order) so the distributed jobs can be checked against them.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

LEDGER_TYPES = ("deposit", "withdrawal")


def ledger_rows(tx: pd.DataFrame) -> pd.DataFrame:
    d = tx.astype(object).where(tx.notna(), None).drop_duplicates()
    counts = d.groupby("id")["id"].transform("size")
    d = d[counts == 1]
    ok = d["account_id"].notna() & d["type"].isin(LEDGER_TYPES) & d["amount"].map(lambda a: a is not None and a > 0)
    return d[ok]


def opening(ledger: pd.DataFrame) -> dict:
    out: dict = {}
    for acc, typ, amt in zip(ledger["account_id"], ledger["type"], ledger["amount"]):
        out[acc] = out.get(acc, Decimal(0)) + (amt if typ == "deposit" else -amt)
    return out


def static_status(row, known: set) -> str:
    if row["account_id"] is None or pd.isna(row["account_id"]):
        return "missing_account"
    if row["type"] not in LEDGER_TYPES:
        return "invalid_type"
    if row["amount"] is None or pd.isna(row["amount"]) or row["amount"] <= 0:
        return "invalid_amount"
    if row["account_id"] not in known:
        return "unknown_account"
    return "ok"


def guard_withdrawals(postings: pd.DataFrame, known: set, open_bal: dict) -> dict:
    """seq -> (status, balance_after)."""
    bal = dict(open_bal)
    out = {}
    for _, r in postings.sort_values("seq").iterrows():
        st = static_status(r, known)
        if st != "ok":
            out[r["seq"]] = (st, None)
            continue
        b = bal.get(r["account_id"], Decimal(0))
        if r["type"] == "withdrawal" and b < r["amount"]:
            out[r["seq"]] = ("insufficient_funds", None)
            continue
        b = b + r["amount"] if r["type"] == "deposit" else b - r["amount"]
        bal[r["account_id"]] = b
        out[r["seq"]] = ("ok", b)
    return out


def _run_batch(rows, bal: dict, status_of):
    trial = {}
    results = []
    for r in rows:
        st = status_of(r)
        if st != "ok":
            return [(st if x is r else "batch_aborted", None) for x in rows], None
        b = trial.get(r["account_id"], bal.get(r["account_id"], Decimal(0)))
        if r["type"] == "withdrawal" and b < r["amount"]:
            return [("insufficient_funds" if x is r else "batch_aborted", None) for x in rows], None
        b = b + r["amount"] if r["type"] == "deposit" else b - r["amount"]
        trial[r["account_id"]] = b
        results.append(("ok", b))
    return results, trial


def batches(candidates: pd.DataFrame, status_of, open_bal: dict, sequential: bool) -> dict:
    """(seq, account_id) -> (status, balance_after); batches in batch_id order."""
    bal = dict(open_bal)
    out = {}
    ordered = candidates.sort_values(["batch_id", "seq", "account_id"], na_position="first")
    for _, group in ordered.groupby("batch_id", sort=True):
        rows = [r for _, r in group.iterrows()]
        res, trial = _run_batch(rows, bal if sequential else open_bal, status_of)
        if trial is not None and sequential:
            bal.update(trial)
        for r, v in zip(rows, res):
            out[(r["seq"], r["account_id"])] = v
    return out


def settle(cleaned: pd.DataFrame, store: dict) -> dict:
    """seq -> (status, balance_after) for requests already cleaned."""
    bal = dict(store)
    out = {}
    for _, r in cleaned.sort_values("seq").iterrows():
        if r["status"] != "ok":
            out[r["seq"]] = (r["status"], None)
            continue
        acc, op = r["account"], r["op"]
        if op == "deposit":
            bal[acc] = bal.get(acc, Decimal(0)) + r["amount"]
            out[r["seq"]] = ("ok", bal[acc])
        elif op == "withdrawal":
            if acc in bal and bal[acc] >= r["amount"]:
                bal[acc] -= r["amount"]
                out[r["seq"]] = ("ok", bal[acc])
            else:
                out[r["seq"]] = ("insufficient_funds", None)
        else:
            out[r["seq"]] = ("ok", bal[acc]) if acc in bal else ("unknown_account", None)
    return out


def apply_changes(ledger: pd.DataFrame, account_ids: set, changes: pd.DataFrame) -> dict:
    """change_id -> status, applying requests one at a time in change_id order."""
    rows = {r["id"]: dict(r) for _, r in ledger.iterrows()}
    accounts = set(account_ids)
    out = {}
    for _, c in changes.sort_values("change_id").iterrows():
        target, action, tid = c["target"], c["action"], c["target_id"]
        if target == "transactions" and action == "UPDATE":
            if tid not in rows:
                st = "no_match"
            elif c["set_type"] is not None:
                st = "type_immutable"
            elif c["set_amount"] is not None and c["set_amount"] <= 0:
                st = "invalid_amount"
            else:
                st = "ok"
                if c["set_amount"] is not None:
                    rows[tid]["amount"] = c["set_amount"]
                if c["set_description"] is not None:
                    rows[tid]["description"] = c["set_description"]
        elif target == "transactions" and action == "DELETE":
            st = "ok" if tid in rows else "no_match"
            rows.pop(tid, None)
        elif target == "accounts" and action == "DELETE":
            if tid not in accounts:
                st = "no_match"
            elif any(r["account_id"] == tid for r in rows.values()):
                st = "has_transactions"
            else:
                st = "ok"
                accounts.discard(tid)
        else:
            st = "invalid_request"
        out[c["change_id"]] = st
    return out, rows, accounts
