"""Cleaning, store decoding and document checks against plain-Python re-derivations."""

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from tally.plans import documents, requests
from tally.sources.documents import DOC_TYPES

# Outer white space: ASCII blanks and controls, then the Unicode space separators.
SPACE = (" \t\n\x0b\x0c\r\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
         "\u200a\u2028\u2029\u202f\u205f\u3000")
OPS = {"deposit": "deposit", "DEPOSITO": "deposit", "deposito": "deposit", "withdrawal": "withdrawal",
       "LEVANTAMENTO": "withdrawal", "levantamento": "withdrawal", "inquiry": "inquiry", "SALDO": "inquiry"}
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CENT = Decimal("0.01")
LIMIT = Decimal("1e16")


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def trim(text):
    if text is None:
        return None
    out = text.strip(SPACE)
    return out or None


def cents(value):
    try:
        out = Decimal(value).quantize(CENT, rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return out if abs(out) < LIMIT else None


def clean(row):
    account, op, text = trim(row["account"]), OPS.get(trim(row["op"])), trim(row["amount"])
    amount = None
    if op in ("deposit", "withdrawal") and text is not None and NUMBER.match(text):
        value = cents(text)
        amount = value if value is not None and value > 0 else None
    status = ("missing_account" if account is None else "invalid_type" if op is None
              else "invalid_amount" if op != "inquiry" and amount is None else "ok")
    return account, op, amount, status


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_cleaning(spark, data_root, which):
    folder = f"{data_root}/{which}"
    expected = {r["seq"]: clean(r) for r in rows(folder, "raw_requests")}
    got = {r.seq: (r.account, r.op, r.amount, r.status) for r in requests.clean_requests(spark, folder).collect()}
    assert got == expected


class Num:
    """A JSON number kept as its text."""

    def __init__(self, text):
        self.text = text


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_float=Num, parse_int=Num, parse_constant=lambda c: None,
                          object_pairs_hook=dict)
    except ValueError:
        return None


def money(value):
    return cents(value.text) if isinstance(value, Num) else None


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_store_decoding(spark, data_root, which):
    folder = f"{data_root}/{which}"
    every = {}
    latest = {}
    for r in rows(folder, "balance_maps"):
        decoded = parse(r["map_json"])
        decoded = decoded if isinstance(decoded, dict) else {}
        for account, value in decoded.items():
            every[(r["shard_id"], r["saved_at"], account)] = money(value)
        if r["shard_id"] not in latest or r["saved_at"] > latest[r["shard_id"]][0]:
            latest[r["shard_id"]] = (r["saved_at"], decoded)
    got = {(r.shard_id, r.saved_at, r.account): r.balance for r in requests.read_balance_maps(spark, folder).collect()}
    assert got == every
    current = {}
    for shard, (saved, decoded) in latest.items():
        for account, value in decoded.items():
            if money(value) is None:
                continue
            if account not in current or (saved, shard) > current[account][1:]:
                current[account] = (money(value), saved, shard)
    got = {r.account: (r.balance, r.saved_at, r.shard_id) for r in requests.current_balances(spark, folder).collect()}
    assert got == current


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_document_checks(spark, data_root, which):
    folder = f"{data_root}/{which}"
    expected = {}
    for r in rows(folder, "account_documents"):
        doc = parse(r["content"])
        match = re.search(r"conta_(.*)\.json", r["file_name"])
        account = match.group(1) if match and match.group(1) else None
        if not isinstance(doc, dict):
            expected[r["file_name"]] = (account, None, None, None, None, "unreadable")
            continue
        stated = money(doc.get("saldo"))
        entries = doc.get("historico") if isinstance(doc.get("historico"), list) else []
        total, bad = Decimal("0.00"), 0
        for e in entries:
            kind = DOC_TYPES.get(e.get("tipo")) if isinstance(e, dict) and isinstance(e.get("tipo"), str) else None
            value = money(e.get("valor")) if isinstance(e, dict) else None
            # The number itself must be positive; it may still round to 0.00.
            if kind and value is not None and Decimal(e["valor"].text) > 0:
                total += value if kind == "deposit" else -value
            else:
                bad += 1
        status = ("missing_balance" if stated is None else "mismatch" if stated != total
                  else "bad_entries" if bad else "ok")
        expected[r["file_name"]] = (account, stated, total, len(entries), bad, status)
    got = {r.file_name: (r.account, r.stated_balance, r.computed_balance, r.n_entries, r.n_bad, r.status)
           for r in documents.document_balance_check(spark, folder).collect()}
    assert got == expected
