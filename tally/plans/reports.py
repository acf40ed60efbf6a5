"""Report jobs over a ledger folder, and plain-SQL statements of what they return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import reports as R
from tally.operators.ledger import ledger_rows, ledger_rows_where
from tally.plans.statements import LEDGER_CTE, SIGNED
from tally.sources.tables import read_table

# Parameters the scheduled reports run with when none are given.
DEFAULT_TODAY = dt.date(2024, 6, 28)
DEFAULT_CUTOFF = dt.datetime(2023, 12, 31, 23, 59, 59)
DEFAULT_SINCE = dt.datetime(2024, 10, 1)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_rows(read_table(spark, data_dir, "account_transactions"))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.account_balances(_accounts(spark, data_dir), _ledger(spark, data_dir))


ACCOUNT_BALANCES_SQL = LEDGER_CTE + f"""
SELECT a.id AS account_id, a.name AS account_name,
       CAST(COALESCE(SUM({SIGNED}), 0) AS DECIMAL(28,2)) AS balance
FROM acc a LEFT JOIN ledger l ON l.account_id = a.id
GROUP BY a.id, a.name
"""


def negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.negative_balances(_accounts(spark, data_dir), _ledger(spark, data_dir))


NEGATIVE_BALANCES_SQL = LEDGER_CTE + f"""
SELECT a.id AS account_id, a.name AS account_name,
       CAST(SUM({SIGNED}) AS DECIMAL(28,2)) AS balance, COUNT(*) AS n_rows
FROM acc a JOIN ledger l ON l.account_id = a.id
GROUP BY a.id, a.name HAVING SUM({SIGNED}) < 0
"""


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.account_statement(_ledger(spark, data_dir))


_NEWEST = "date_trunc('second', created_at) DESC NULLS LAST, id DESC"
_OLDEST = "date_trunc('second', created_at) ASC NULLS FIRST, id ASC"

ACCOUNT_STATEMENT_SQL = LEDGER_CTE + f"""
SELECT id, account_id, created_at AS date, type, amount, COALESCE(description, '') AS description,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY {_NEWEST}) AS INTEGER) AS line_no
FROM ledger
"""


def transactions_on_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_TODAY) -> DataFrame:
    tx = read_table(spark, data_dir, "account_transactions")
    return ledger_rows_where(tx, R.on_day(day))


TRANSACTIONS_ON_DAY_SQL = LEDGER_CTE + f"""
SELECT * FROM ledger WHERE CAST(created_at AS DATE) = DATE '{DEFAULT_TODAY.isoformat()}'
"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_totals(_ledger(spark, data_dir))


def _totals_sql(key: str) -> str:
    return LEDGER_CTE + f"""
SELECT account_id, {key},
  CAST(COALESCE(SUM(CASE WHEN type = 'deposit' THEN amount END), 0) AS DECIMAL(28,2)) AS total_deposits,
  CAST(COALESCE(SUM(CASE WHEN type = 'withdrawal' THEN amount END), 0) AS DECIMAL(28,2)) AS total_withdrawals,
  CAST(SUM({SIGNED}) AS DECIMAL(28,2)) AS net_total
FROM ledger GROUP BY ALL
"""


DAILY_TOTALS_SQL = _totals_sql("CAST(created_at AS DATE) AS day")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_totals(_ledger(spark, data_dir))


MONTHLY_TOTALS_SQL = _totals_sql("strftime(created_at, '%Y-%m') AS year_month")


def today_snapshot(spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    return R.today_snapshot(_accounts(spark, data_dir), _ledger(spark, data_dir), today)


TODAY_SNAPSHOT_SQL = LEDGER_CTE + f"""
SELECT a.id AS account_id, a.name AS account_name,
  CAST(COALESCE(SUM({SIGNED}), 0) AS DECIMAL(28,2)) AS balance,
  CAST(COALESCE(SUM(CASE WHEN type = 'deposit' AND CAST(l.created_at AS DATE) = DATE '{DEFAULT_TODAY}'
                    THEN amount END), 0) AS DECIMAL(28,2)) AS today_deposits,
  CAST(COALESCE(SUM(CASE WHEN type = 'withdrawal' AND CAST(l.created_at AS DATE) = DATE '{DEFAULT_TODAY}'
                    THEN amount END), 0) AS DECIMAL(28,2)) AS today_withdrawals
FROM acc a LEFT JOIN ledger l ON l.account_id = a.id
GROUP BY a.id, a.name
"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.running_balance(_ledger(spark, data_dir))


RUNNING_BALANCE_SQL = LEDGER_CTE + f"""
SELECT id, account_id, created_at AS date, type, amount, COALESCE(description, '') AS description,
  CAST(SUM({SIGNED}) OVER (PARTITION BY account_id ORDER BY {_OLDEST}
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance_after
FROM ledger
"""


def last_n_per_account(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.last_n_per_account(_ledger(spark, data_dir), n)


LAST_N_PER_ACCOUNT_SQL = LEDGER_CTE + f"""
SELECT id, account_id, date, type, amount, description, rank FROM (
  SELECT id, account_id, created_at AS date, type, amount, COALESCE(description, '') AS description,
    CAST(row_number() OVER (PARTITION BY account_id ORDER BY {_NEWEST}) AS INTEGER) AS rank
  FROM ledger) WHERE rank <= 5
"""


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_transaction(_ledger(spark, data_dir))


LATEST_TRANSACTION_SQL = LEDGER_CTE + """
SELECT * FROM ledger WHERE id IN (SELECT max(id) FROM ledger GROUP BY account_id)
"""


def last_transactions(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return R.last_transactions(_ledger(spark, data_dir), limit)


LAST_TRANSACTIONS_SQL = LEDGER_CTE + f"""
SELECT id, account_id, created_at AS date, type, amount, COALESCE(description, '') AS description,
  row_number() OVER (ORDER BY {_NEWEST}) AS rank
FROM ledger
"""


def recent_audit(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return R.recent_audit(read_table(spark, data_dir, "tx_audit"), limit)


RECENT_AUDIT_SQL = """
SELECT action, tx_id, account_id, type, amount, description, created_at,
  CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank
FROM tx_audit ORDER BY rank LIMIT 10
"""


def _first_named(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    """Names of the ``n`` lowest account ids that carry a name (a small, data-derived parameter)."""
    rows = (_accounts(spark, data_dir).where(F.col("name").isNotNull()).select("id", "name").distinct()
            .orderBy("id").limit(n).collect())
    return [r["name"] for r in rows]


def for_account_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    if name is None:
        found = _first_named(spark, data_dir, 1)
        name = found[0] if found else ""
    return R.for_account_name_in(_accounts(spark, data_dir), read_table(spark, data_dir, "account_transactions"), name)


FOR_ACCOUNT_NAME_SQL = LEDGER_CTE + f"""
, target AS (
  SELECT min(id) AS id FROM acc
  WHERE name = (SELECT name FROM acc WHERE name IS NOT NULL ORDER BY id LIMIT 1)
)
SELECT id, account_id, created_at AS date, type, amount, COALESCE(description, '') AS description,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY {_NEWEST}) AS INTEGER) AS line_no
FROM ledger WHERE account_id = (SELECT id FROM target)
"""


def for_account_names(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                      limit: int = 10) -> DataFrame:
    if names is None:
        names = _first_named(spark, data_dir, 3)
    return R.for_account_names(_accounts(spark, data_dir), _ledger(spark, data_dir), names, limit)


FOR_ACCOUNT_NAMES_SQL = LEDGER_CTE + f"""
, names AS (SELECT name FROM acc WHERE name IS NOT NULL ORDER BY id LIMIT 3)
SELECT id, account_id, date, type, amount, description, rank FROM (
  SELECT id, account_id, created_at AS date, type, amount, COALESCE(description, '') AS description,
    CAST(row_number() OVER (ORDER BY {_NEWEST}) AS INTEGER) AS rank
  FROM ledger WHERE account_id IN (SELECT id FROM acc WHERE name IN (SELECT name FROM names))
) WHERE rank <= 10
"""


def balance_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return R.balance_as_of(_accounts(spark, data_dir), _ledger(spark, data_dir), cutoff)


BALANCE_AS_OF_SQL = LEDGER_CTE + f"""
SELECT a.id AS account_id, a.name AS account_name,
  CAST(COALESCE(SUM({SIGNED}), 0) AS DECIMAL(28,2)) AS balance, COUNT(l.id) AS n_rows
FROM acc a LEFT JOIN ledger l ON l.account_id = a.id AND l.created_at <= TIMESTAMP '{DEFAULT_CUTOFF}'
GROUP BY a.id, a.name
"""


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_statement(_ledger(spark, data_dir))


MONTHLY_STATEMENT_SQL = LEDGER_CTE + f"""
, m AS (
  SELECT account_id, strftime(created_at, '%Y-%m') AS year_month,
    COALESCE(SUM(CASE WHEN type = 'deposit' THEN amount END), 0) AS deposits,
    COALESCE(SUM(CASE WHEN type = 'withdrawal' THEN amount END), 0) AS withdrawals,
    COUNT(*) AS n_rows
  FROM ledger WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT account_id, year_month,
  CAST(COALESCE((SELECT SUM({SIGNED}) FROM ledger l WHERE l.account_id = m.account_id
     AND l.created_at < strptime(m.year_month || '-01', '%Y-%m-%d')), 0) AS DECIMAL(28,2)) AS opening_balance,
  CAST(deposits AS DECIMAL(28,2)) AS deposits, CAST(withdrawals AS DECIMAL(28,2)) AS withdrawals,
  CAST(COALESCE((SELECT SUM({SIGNED}) FROM ledger l WHERE l.account_id = m.account_id
     AND l.created_at < strptime(m.year_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH), 0)
     AS DECIMAL(28,2)) AS closing_balance,
  n_rows
FROM m
"""


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_closing_balances(_ledger(spark, data_dir))


DAILY_CLOSING_BALANCES_SQL = LEDGER_CTE + f"""
, dd AS (SELECT account_id, CAST(created_at AS DATE) AS day, COUNT(*) AS n_rows
         FROM ledger WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT account_id, day,
  CAST((SELECT SUM({SIGNED}) FROM ledger l WHERE l.account_id = dd.account_id
        AND l.created_at < dd.day + INTERVAL 1 DAY) AS DECIMAL(28,2)) AS closing_balance,
  n_rows
FROM dd
"""


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.account_activity_summary(_accounts(spark, data_dir), _ledger(spark, data_dir))


ACCOUNT_ACTIVITY_SUMMARY_SQL = LEDGER_CTE + f"""
SELECT a.id AS account_id, a.name AS account_name, COUNT(l.id) AS n_rows,
  COUNT(CASE WHEN type = 'deposit' THEN 1 END) AS n_deposits,
  COUNT(CASE WHEN type = 'withdrawal' THEN 1 END) AS n_withdrawals,
  MIN(l.created_at) AS first_at, MAX(l.created_at) AS last_at,
  CAST(COALESCE(SUM(CASE WHEN type = 'deposit' THEN amount END), 0) AS DECIMAL(28,2)) AS total_deposits,
  CAST(COALESCE(SUM(CASE WHEN type = 'withdrawal' THEN amount END), 0) AS DECIMAL(28,2)) AS total_withdrawals,
  CAST(COALESCE(SUM({SIGNED}), 0) AS DECIMAL(28,2)) AS balance
FROM acc a LEFT JOIN ledger l ON l.account_id = a.id
GROUP BY a.id, a.name
"""


def dormant_accounts(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    return R.dormant_accounts(_accounts(spark, data_dir), _ledger(spark, data_dir), since)


DORMANT_ACCOUNTS_SQL = LEDGER_CTE + f"""
SELECT a.id AS account_id, a.name AS account_name, MAX(l.created_at) AS last_at,
  CAST(COALESCE(SUM({SIGNED}), 0) AS DECIMAL(28,2)) AS balance
FROM acc a LEFT JOIN ledger l ON l.account_id = a.id
GROUP BY a.id, a.name
HAVING COUNT(CASE WHEN l.created_at >= TIMESTAMP '{DEFAULT_SINCE}' THEN 1 END) = 0
"""


def first_overdraft_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.first_overdraft_point(_ledger(spark, data_dir))


FIRST_OVERDRAFT_POINT_SQL = LEDGER_CTE + f"""
, rb AS (
  SELECT account_id, id, created_at AS date,
    SUM({SIGNED}) OVER (PARTITION BY account_id ORDER BY {_OLDEST}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after,
    row_number() OVER (PARTITION BY account_id ORDER BY {_OLDEST}) AS pos
  FROM ledger
), neg AS (SELECT * FROM rb WHERE balance_after < 0)
SELECT n.account_id, n.id, n.date, CAST(n.balance_after AS DECIMAL(28,2)) AS balance_after, c.n_negative_rows
FROM neg n JOIN (SELECT account_id, MIN(pos) AS pos, COUNT(*) AS n_negative_rows FROM neg GROUP BY account_id) c
  ON n.account_id = c.account_id AND n.pos = c.pos
"""


def top_accounts_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_accounts_by_volume(_ledger(spark, data_dir), k)


TOP_ACCOUNTS_BY_VOLUME_SQL = LEDGER_CTE + """
SELECT account_id, volume, n_rows, rank FROM (
  SELECT account_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS volume, COUNT(*) AS n_rows,
    CAST(row_number() OVER (ORDER BY SUM(amount) DESC, account_id ASC) AS INTEGER) AS rank
  FROM ledger GROUP BY account_id) WHERE rank <= 10
"""


def shared_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.shared_account_names(_accounts(spark, data_dir))


SHARED_ACCOUNT_NAMES_SQL = """
WITH acc AS (SELECT DISTINCT id, name FROM accounts WHERE name IS NOT NULL)
SELECT name, COUNT(*) AS n_accounts, MIN(id) AS lowest_id, list_sort(list(id)) AS ids
FROM acc GROUP BY name HAVING COUNT(*) >= 2
"""


def daily_bank_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_bank_position(_ledger(spark, data_dir))


DAILY_BANK_POSITION_SQL = LEDGER_CTE + f"""
, s AS (SELECT account_id, CAST(created_at AS DATE) AS day, type, amount, {SIGNED} AS v FROM ledger WHERE created_at IS NOT NULL),
days AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
held AS (SELECT days.day, account_id, SUM(v) AS balance FROM days JOIN s ON s.day <= days.day GROUP BY ALL)
SELECT day,
  CAST(COALESCE((SELECT SUM(amount) FROM s WHERE s.day = held.day AND type = 'deposit'), 0) AS DECIMAL(28,2)) AS deposits,
  CAST(COALESCE((SELECT SUM(amount) FROM s WHERE s.day = held.day AND type = 'withdrawal'), 0) AS DECIMAL(28,2)) AS withdrawals,
  CAST(SUM(balance) AS DECIMAL(28,2)) AS total_balance, COUNT(*) FILTER (balance < 0) AS n_overdrawn,
  CAST(COALESCE(SUM(balance) FILTER (balance < 0), 0) AS DECIMAL(28,2)) AS overdrawn_total
FROM held GROUP BY day
"""
