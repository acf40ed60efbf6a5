import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tally.operators import reports as R
from tally.operators.ledger import ledger_rows
from tally.schemas import ACCOUNTS, TRANSACTIONS
from tally.sources import documents as D

T0 = dt.datetime(2024, 1, 1)
NOW = dt.datetime(2024, 2, 1)


def test_for_account_picks_lowest_id_and_for_accounts_all(spark):
    accounts = spark.createDataFrame([(5, "X", T0), (3, "X", T0), (7, "Y", T0)], ACCOUNTS)
    report = spark.createDataFrame([(3, 1), (5, 2), (7, 3), (9, 4)], "account_id long, v long")
    assert [r.v for r in R.for_account(report, accounts, "X").collect()] == [1]
    assert R.for_account(report, accounts, "nobody").count() == 0
    assert sorted(r.v for r in R.for_accounts(report, accounts, ["X", "Y"]).collect()) == [1, 2, 3]


def test_seconds_tie_breaks_by_id(spark):
    tx = spark.createDataFrame([(1, 1, "deposit", Decimal("1"), None, dt.datetime(2024, 1, 1, 10, 0, 0, 900000)),
                                (2, 1, "deposit", Decimal("1"), None, dt.datetime(2024, 1, 1, 10, 0, 0, 100000)),
                                (3, 1, "deposit", Decimal("1"), None, dt.datetime(2024, 1, 31, 23, 59, 59)),
                                (4, 1, "deposit", Decimal("1"), None, dt.datetime(2024, 2, 1, 0, 0, 0))], TRANSACTIONS)
    lines = [r.id for r in R.account_statement(ledger_rows(tx)).orderBy("line_no").collect()]
    assert lines == [4, 3, 2, 1]
    assert R.daily_totals(ledger_rows(tx)).count() == 3
    assert R.monthly_totals(ledger_rows(tx)).count() == 2


def test_document_files_round_trip(spark, small_dir, tmp_path):
    accounts = spark.read.schema(ACCOUNTS).parquet(f"{small_dir}/accounts.parquet")
    ledger = ledger_rows(spark.read.schema(TRANSACTIONS).parquet(f"{small_dir}/account_transactions.parquet"))
    docs = D.export_account_documents(accounts, ledger)
    D.write_account_documents(docs, str(tmp_path / "files"))
    back = D.read_document_files(spark, str(tmp_path / "files"))
    assert sorted(back.collect()) == sorted(docs.collect())


def test_time_texts_ignore_the_session_time_zone(spark):
    from tally.functions.time import display_time, iso_utc_millis, year_month
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; the stored value is UTC and must not move.
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.123' AS t").select(
            iso_utc_millis(F.col("t")).alias("iso"), year_month(F.col("t")).alias("ym"),
            display_time(F.col("t")).alias("shown")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.iso, row.ym, row.shown) == ("2024-03-10T02:30:00.123Z", "2024-03", "10/03/2024, 02:30:00")
