import datetime as dt
import json
from decimal import Decimal

from tally.operators.ledger import ledger_rows
from tally.schemas import ACCOUNT_DOCUMENTS, ACCOUNTS, TRANSACTIONS
from tally.sources import documents as D

# Documents below are made up for the test; they mimic the account file format.
GOOD = {"saldo": 61.75, "historico": [
    {"id": "q3", "data": "2023-02-07T08:11:05.120Z", "tipo": "deposito", "valor": 20.5, "descricao": "Troco"},
    {"id": "q2", "data": "2023-02-03T17:40:59.001Z", "tipo": "levantamento", "valor": 38.75, "descricao": "Livros"},
    {"id": "q1", "data": "2023-01-30T10:02:31.940Z", "tipo": "deposito", "valor": 80, "descricao": "Venda"}]}
ODD = {"saldo": 10.005, "historico": [
    {"id": "x", "data": "04/05/2023 09:10", "tipo": "deposito", "valor": 5},
    {"id": "x", "data": "2023-05-04T09:10:33.070Z", "tipo": "transferencia", "valor": 5},
    {"id": "y", "data": "2023-05-04T09:10:33.070Z", "tipo": "deposito", "valor": "12,50"},
    {"id": "x", "data": "2023-05-04T09:10:33.070Z", "tipo": "deposito", "valor": 7.5}]}


def docs(spark):
    rows = [("conta_1.json", json.dumps(GOOD, indent=2)), ("conta_2.json", json.dumps(ODD)),
            ("conta_3.json", '{"saldo": 0, "historico": []}'), ("conta_4.json", '{"saldo": 1, "historico": [{"id"'),
            ("conta_5.json", '{"historico": [{"id": "z", "data": "2025-01-01T00:00:00.000Z", "tipo": "deposito", '
                             '"valor": 1}]}')]
    return spark.createDataFrame(rows, ACCOUNT_DOCUMENTS)


def test_import_flattens_and_checks(spark):
    got = {(r.file_name, r.pos): (r.account, r.type, r.amount, r.status, r.created_at)
           for r in D.import_account_documents(docs(spark)).collect()}
    assert got[("conta_1.json", 0)] == ("1", "deposit", Decimal("20.50"), "ok",
                                        dt.datetime(2023, 2, 7, 8, 11, 5, 120000))
    assert got[("conta_1.json", 1)][1:4] == ("withdrawal", Decimal("38.75"), "ok")
    assert got[("conta_2.json", 0)][3] == "invalid_time"
    assert got[("conta_2.json", 1)][3] == "invalid_type"
    assert got[("conta_2.json", 2)][3] == "invalid_amount"
    assert got[("conta_2.json", 3)][3] == "duplicate_entry_id"
    assert got[("conta_3.json", None)] == ("3", None, None, None, None)
    assert not any(k[0] == "conta_4.json" for k in got)
    assert [r.file_name for r in D.unreadable_documents(docs(spark)).collect()] == ["conta_4.json"]


def test_balance_check(spark):
    got = {r.file_name: (r.stated_balance, r.computed_balance, r.n_entries, r.n_bad, r.status)
           for r in D.document_balance_check(docs(spark)).collect()}
    assert got == {
        "conta_1.json": (Decimal("61.75"), Decimal("61.75"), 3, 0, "ok"),
        "conta_2.json": (Decimal("10.01"), Decimal("12.50"), 4, 2, "mismatch"),
        "conta_3.json": (Decimal("0.00"), Decimal("0.00"), 0, 0, "ok"),
        "conta_4.json": (None, None, None, None, "unreadable"),
        "conta_5.json": (None, Decimal("1.00"), 1, 0, "missing_balance"),
    }


def test_a_value_below_half_a_cent_is_a_positive_number(spark):
    tiny = {"saldo": 0, "historico": [{"id": "t", "data": "2023-05-01T00:00:00.000Z", "tipo": "deposito", "valor": 0.004}]}
    row = D.document_balance_check(spark.createDataFrame([("conta_9.json", json.dumps(tiny))], ACCOUNT_DOCUMENTS)).first()
    assert (row.computed_balance, row.n_bad, row.status) == (Decimal("0.00"), 0, "ok")


def test_export_then_import_round_trip(spark, odd_dir):
    accounts = spark.read.schema(ACCOUNTS).parquet(f"{odd_dir}/accounts.parquet")
    ledger = ledger_rows(spark.read.schema(TRANSACTIONS).parquet(f"{odd_dir}/account_transactions.parquet"))
    exported = D.export_account_documents(accounts, ledger)
    checks = D.document_balance_check(exported).collect()
    assert checks and all(r.status in ("ok", "bad_entries") for r in checks)
    known = {r.id for r in accounts.collect()}
    rows = {r.id: r for r in ledger.collect() if r.account_id in known}
    back = D.import_account_documents(exported).collect()
    assert len(back) == len(rows)
    for r in back:
        orig = rows[int(r.entry_id)]
        assert (r.account, r.type, r.amount, r.description) == (
            str(orig.account_id), orig.type, orig.amount, orig.description)
        if orig.created_at is not None:
            assert r.created_at == orig.created_at.replace(microsecond=orig.created_at.microsecond // 1000 * 1000)
    by_doc = {}
    for r in back:
        by_doc.setdefault(r.file_name, []).append(r)
    for entries in by_doc.values():
        ids = [int(e.entry_id) for e in sorted(entries, key=lambda e: e.pos)]
        keys = [((rows[i].created_at.replace(microsecond=0) if rows[i].created_at else dt.datetime.min), i)
                for i in ids]
        assert keys == sorted(keys, reverse=True)


def test_a_long_history_is_written_in_parts(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    times = [t + dt.timedelta(days=20 * i) for i in range(12)] + [None]
    ledger = spark.createDataFrame([(i, 1, "deposit", Decimal("1.10"), 'a "b"', when) for i, when in enumerate(times)], TRANSACTIONS)
    parts = D.document_parts(spark.createDataFrame([(1, "A", t)], ACCOUNTS), ledger)
    assert parts.count() > 6
    D.write_account_documents(parts, str(tmp_path / "files"))
    for docs in (D.whole_documents(parts), D.read_document_files(spark, str(tmp_path / "files"))):
        (row,) = docs.collect()
        content = json.loads(row.content)
        assert row.file_name == "conta_1.json" and content["saldo"] == 14.3
        assert [e["id"] for e in content["historico"]] == [str(i) for i in [*reversed(range(12)), 12]]
