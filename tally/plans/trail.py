"""Jobs on the audit trail: bring back a past ledger, and add what the trail lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tally.operators import trail as T
from tally.operators.ledger import ledger_rows
from tally.plans.statements import LEDGER_CTE
from tally.session import new_run_dir
from tally.sources.tables import read_ledger, write_table


def rewind_ledger(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1), out_dir: str | None = None) -> DataFrame:
    """Write the ledger as it stood at ``as_of`` under its own path, apart from the current one, and return it."""
    _, tx, audit = read_ledger(spark, data_dir)
    out = out_dir or new_run_dir(spark, "rewind_ledger")
    write_table(T.rewound_ledger(ledger_rows(tx), audit, as_of), f"{out}/past_ledger", ["account_id", "id"])
    return spark.read.parquet(f"{out}/past_ledger").select("id", *T.VALUES, "source")


REWIND_LEDGER_SQL = LEDGER_CTE + """
, later AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY created_at, id) AS r FROM tx_audit
            WHERE action IN ('INSERT', 'DELETE') AND created_at >= TIMESTAMP '2024-07-01')
SELECT id, account_id, type, amount, description, 'ledger' AS source FROM ledger WHERE id NOT IN (SELECT tx_id FROM later)
UNION ALL
SELECT tx_id, account_id, type, amount, description, 'audit' FROM later WHERE r = 1 AND action = 'DELETE'
"""


def complete_audit_trail(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the audit trail with the entries it lacks appended; return the new entries.

    Afterwards the whole ledger can be rebuilt from the trail, and running this again on it adds nothing.
    """
    _, tx, audit = read_ledger(spark, data_dir)
    out = out_dir or new_run_dir(spark, "complete_audit_trail")
    write_table(T.missing_audit_rows(ledger_rows(tx), tx, audit, now), f"{out}/added", ["id"])
    added = spark.read.parquet(f"{out}/added")
    write_table(audit.unionByName(added), f"{out}/tx_audit.parquet")
    return added


COMPLETE_AUDIT_TRAIL_SQL = LEDGER_CTE + """
, last AS (SELECT * FROM tx_audit WHERE action IN ('INSERT', 'DELETE')
           QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY created_at DESC, id DESC) = 1),
live AS (SELECT * FROM last WHERE action = 'INSERT'),
changed AS (SELECT l.id FROM ledger l JOIN live v ON v.tx_id = l.id
            WHERE (l.account_id, l.type, l.amount) <> (v.account_id, v.type, v.amount) OR l.description IS DISTINCT FROM v.description),
new AS (
  SELECT tx_id, account_id, type, amount, description, 'DELETE' AS action, NULL AS posted_at FROM live
  WHERE tx_id IN (SELECT id FROM changed) OR tx_id NOT IN (SELECT id FROM account_transactions)
  UNION ALL
  SELECT id, account_id, type, amount, description, 'INSERT',
    CASE WHEN id NOT IN (SELECT tx_id FROM last) THEN date_trunc('second', created_at) END FROM ledger
  WHERE id IN (SELECT id FROM changed) OR id NOT IN (SELECT tx_id FROM live)
)
SELECT (SELECT MAX(id) FROM tx_audit) + ROW_NUMBER() OVER (ORDER BY tx_id, action) AS id, tx_id, account_id, type, amount, description,
  action, COALESCE(posted_at, (SELECT MAX(created_at) FROM tx_audit)) AS created_at
FROM new
"""
