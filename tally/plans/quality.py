"""Integrity-check and sketch jobs over a ledger folder, with SQL statements of the exact ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tally.operators import quality as Q
from tally.operators import sketches as S
from tally.operators.ledger import ledger_rows
from tally.operators.names import suggest_names
from tally.plans.statements import LEDGER_CTE
from tally.sources.tables import read_table


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_rows(read_table(spark, data_dir, "account_transactions"))


def validate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_accounts(read_table(spark, data_dir, "accounts"))


VALIDATE_ACCOUNTS_SQL = """
SELECT id, name, created_at, CASE WHEN name IS NULL THEN 'missing_name' ELSE 'ok' END AS status FROM accounts
"""


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_transactions(read_table(spark, data_dir, "account_transactions"),
                                   read_table(spark, data_dir, "accounts"))


_TX_STATUS = """CASE WHEN account_id IS NULL THEN 'missing_account'
  WHEN type IS NULL OR type NOT IN ('deposit', 'withdrawal') THEN 'invalid_type'
  WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
  WHEN account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) THEN 'unknown_account'
  ELSE 'ok' END"""

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT id, account_id, type, amount, description, created_at, {_TX_STATUS} AS status FROM account_transactions
"""


def validate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_audit(read_table(spark, data_dir, "tx_audit"))


VALIDATE_AUDIT_SQL = """
SELECT *, CASE WHEN action IS NULL OR action NOT IN ('INSERT', 'DELETE') THEN 'invalid_action'
  WHEN tx_id IS NULL THEN 'missing_tx'
  WHEN type IS NULL OR type NOT IN ('deposit', 'withdrawal') THEN 'invalid_type'
  WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount' ELSE 'ok' END AS status
FROM tx_audit
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["accounts", "account_transactions", "tx_audit"]
    return Q.duplicate_keys({n: read_table(spark, data_dir, n) for n in names})


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, id, SUM(m) AS n, COUNT(*) AS n_distinct
FROM (SELECT *, COUNT(*) AS m FROM {t} WHERE id IS NOT NULL GROUP BY ALL) GROUP BY id HAVING SUM(m) >= 2"""
    .replace("SELECT *, COUNT(*) AS m", f"SELECT {cols}, COUNT(*) AS m")
    for t, cols in [("accounts", "id, name, created_at"),
                    ("account_transactions", "id, account_id, type, amount, description, created_at"),
                    ("tx_audit", "id, tx_id, account_id, type, amount, description, action, created_at")])
DUPLICATE_KEYS_SQL = f"SELECT table_name, id, CAST(n AS BIGINT) AS n, n_distinct FROM ({DUPLICATE_KEYS_SQL})"


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_transactions(read_table(spark, data_dir, "account_transactions"),
                                 read_table(spark, data_dir, "accounts"))


ORPHAN_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM account_transactions
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
"""


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_transactions(_ledger(spark, data_dir))


LATE_TRANSACTIONS_SQL = LEDGER_CTE + """
, s AS (SELECT id, account_id, created_at,
          MAX(created_at) OVER (PARTITION BY account_id ORDER BY id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_created_at
        FROM ledger)
SELECT id, account_id, created_at, max_earlier_created_at,
  CAST(floor(date_diff('microsecond', created_at, max_earlier_created_at) / 1000000) AS BIGINT) AS lag_seconds
FROM s WHERE created_at IS NOT NULL AND max_earlier_created_at > created_at
"""


def audit_reconciliation(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> DataFrame:
    return Q.audit_reconciliation(_ledger(spark, data_dir), read_table(spark, data_dir, "tx_audit"), since)


AUDIT_RECONCILIATION_SQL = LEDGER_CTE + """
, a AS (
  SELECT tx_id, CAST(COUNT(CASE WHEN action = 'INSERT' THEN 1 END) AS INTEGER) AS n_insert,
    CAST(COUNT(CASE WHEN action = 'DELETE' THEN 1 END) AS INTEGER) AS n_delete
  FROM tx_audit GROUP BY tx_id
), li AS (
  SELECT tx_id, amount AS ins_amount FROM (
    SELECT tx_id, amount, row_number() OVER (PARTITION BY tx_id ORDER BY created_at DESC, id DESC) AS r
    FROM tx_audit WHERE action = 'INSERT') WHERE r = 1
), ids AS (
  SELECT tx_id FROM tx_audit
  UNION SELECT id FROM ledger WHERE created_at >= (SELECT MIN(created_at) FROM tx_audit)
)
SELECT ids.tx_id, l.id IS NOT NULL AS in_ledger, COALESCE(a.n_insert, 0) AS n_insert,
  COALESCE(a.n_delete, 0) AS n_delete,
  CASE WHEN l.id IS NOT NULL AND COALESCE(a.n_delete, 0) > 0 THEN 'deleted_but_present'
       WHEN l.id IS NOT NULL AND COALESCE(a.n_insert, 0) = 0 THEN 'missing_insert'
       WHEN l.id IS NOT NULL AND li.ins_amount IS DISTINCT FROM l.amount THEN 'amount_drift'
       WHEN l.id IS NULL AND COALESCE(a.n_delete, 0) > 0 THEN 'deleted'
       WHEN l.id IS NULL THEN 'missing_row' ELSE 'ok' END AS status
FROM ids LEFT JOIN ledger l ON l.id = ids.tx_id LEFT JOIN a ON a.tx_id = ids.tx_id
LEFT JOIN li ON li.tx_id = ids.tx_id
"""


def rebuild_ledger_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rebuild_ledger_from_audit(read_table(spark, data_dir, "tx_audit"))


REBUILD_LEDGER_FROM_AUDIT_SQL = """
SELECT tx_id AS id, account_id, type, amount, description, created_at AS inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY created_at DESC, id DESC) AS r
  FROM tx_audit WHERE action IN ('INSERT', 'DELETE')) WHERE r = 1 AND action = 'INSERT'
"""


def approx_active_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_active_accounts_per_day(_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_amount_quantiles(_ledger(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_heavy_accounts(_ledger(spark, data_dir))


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality dashboard over the three extracts: rows per validation outcome
    and ids held by several rows (as exact copies only, or with conflicting content)."""
    return Q.quality_summary(read_table(spark, data_dir, "accounts"),
                             read_table(spark, data_dir, "account_transactions"),
                             read_table(spark, data_dir, "tx_audit"))


LEDGER_QUALITY_SUMMARY_SQL = f"""
WITH v AS (
  SELECT 'accounts' AS table_name, 'row_status' AS check_name,
         CASE WHEN name IS NULL THEN 'missing_name' ELSE 'ok' END AS outcome FROM accounts
  UNION ALL SELECT 'account_transactions', 'row_status', {_TX_STATUS} FROM account_transactions
  UNION ALL SELECT 'tx_audit', 'row_status',
    CASE WHEN action IS NULL OR action NOT IN ('INSERT', 'DELETE') THEN 'invalid_action'
         WHEN tx_id IS NULL THEN 'missing_tx'
         WHEN type IS NULL OR type NOT IN ('deposit', 'withdrawal') THEN 'invalid_type'
         WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount' ELSE 'ok' END FROM tx_audit
  UNION ALL SELECT table_name, 'repeated_id', CASE WHEN n_distinct = 1 THEN 'copies' ELSE 'conflicting' END
  FROM ({DUPLICATE_KEYS_SQL})
)
SELECT table_name, check_name, outcome, COUNT(*) AS n FROM v GROUP BY ALL
"""


def unusual_amounts(spark: SparkSession, data_dir: str, factor: int = 100, min_rows: int = 5) -> DataFrame:
    """Likely keying mistakes, such as a lost decimal point: amounts far from what their account usually moves."""
    return Q.unusual_amounts(_ledger(spark, data_dir), factor, min_rows)


UNUSUAL_AMOUNTS_SQL = LEDGER_CTE + """
, m AS (SELECT account_id, type, quantile_disc(amount, 0.5) AS usual_amount, COUNT(*) AS n_rows FROM ledger GROUP BY ALL)
SELECT id, account_id, type, amount, description, created_at, usual_amount, n_rows
FROM ledger JOIN m USING (account_id, type)
WHERE n_rows >= 5 AND (amount >= 100 * usual_amount OR 100 * amount <= usual_amount)
"""


def suggest_account_names(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For every posting name that no account carries, the account names it may mean."""
    return suggest_names(read_table(spark, data_dir, "named_postings"), read_table(spark, data_dir, "accounts"), max_distance)
