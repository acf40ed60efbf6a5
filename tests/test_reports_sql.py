"""Every report and check job against its plain-SQL statement, on small and on dirty tables."""

import pytest

from helpers import assert_same, duck
from tally.plans import quality, reports, trail

CASES = [
    (reports.account_balances, reports.ACCOUNT_BALANCES_SQL),
    (reports.negative_balances, reports.NEGATIVE_BALANCES_SQL),
    (reports.account_statement, reports.ACCOUNT_STATEMENT_SQL),
    (reports.transactions_on_day, reports.TRANSACTIONS_ON_DAY_SQL),
    (reports.daily_totals, reports.DAILY_TOTALS_SQL),
    (reports.monthly_totals, reports.MONTHLY_TOTALS_SQL),
    (reports.today_snapshot, reports.TODAY_SNAPSHOT_SQL),
    (reports.running_balance, reports.RUNNING_BALANCE_SQL),
    (reports.last_n_per_account, reports.LAST_N_PER_ACCOUNT_SQL),
    (reports.latest_transaction, reports.LATEST_TRANSACTION_SQL),
    (reports.last_transactions, reports.LAST_TRANSACTIONS_SQL),
    (reports.recent_audit, reports.RECENT_AUDIT_SQL),
    (reports.for_account_name, reports.FOR_ACCOUNT_NAME_SQL),
    (reports.for_account_names, reports.FOR_ACCOUNT_NAMES_SQL),
    (reports.balance_as_of, reports.BALANCE_AS_OF_SQL),
    (reports.monthly_statement, reports.MONTHLY_STATEMENT_SQL),
    (reports.daily_closing_balances, reports.DAILY_CLOSING_BALANCES_SQL),
    (reports.account_activity_summary, reports.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (reports.dormant_accounts, reports.DORMANT_ACCOUNTS_SQL),
    (reports.first_overdraft_point, reports.FIRST_OVERDRAFT_POINT_SQL),
    (reports.top_accounts_by_volume, reports.TOP_ACCOUNTS_BY_VOLUME_SQL),
    (reports.shared_account_names, reports.SHARED_ACCOUNT_NAMES_SQL),
    (reports.daily_bank_position, reports.DAILY_BANK_POSITION_SQL),
    (quality.unusual_amounts, quality.UNUSUAL_AMOUNTS_SQL),
    (trail.rewind_ledger, trail.REWIND_LEDGER_SQL),
    (trail.complete_audit_trail, trail.COMPLETE_AUDIT_TRAIL_SQL),
    (quality.validate_accounts, quality.VALIDATE_ACCOUNTS_SQL),
    (quality.validate_transactions, quality.VALIDATE_TRANSACTIONS_SQL),
    (quality.validate_audit, quality.VALIDATE_AUDIT_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (quality.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    (quality.late_transactions, quality.LATE_TRANSACTIONS_SQL),
    (quality.audit_reconciliation, quality.AUDIT_RECONCILIATION_SQL),
    (quality.rebuild_ledger_from_audit, quality.REBUILD_LEDGER_FROM_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)
