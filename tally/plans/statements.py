"""Shared SQL fragments for the plain-SQL statements of what the jobs return.

The statements run on any engine that reads the tables as views under their
own names; the jobs' tests compare each job with its statement.
"""

# Ledger rows: distinct transactions whose id no other distinct row carries,
# with an account, a ledger type and a positive amount. Accounts: one per id.
LEDGER_CTE = """
WITH d AS (SELECT DISTINCT * FROM account_transactions),
u AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1),
ledger AS (
  SELECT d.* FROM d JOIN u USING (id)
  WHERE account_id IS NOT NULL AND type IN ('deposit', 'withdrawal') AND amount > 0
),
acc AS (SELECT DISTINCT id, name, created_at FROM accounts)
"""

SIGNED = "CASE WHEN type = 'deposit' THEN amount ELSE -amount END"
