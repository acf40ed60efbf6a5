"""Physical plans: Python only where a rule is sequential, pruned scans, one ledger scan per snapshot."""

import pytest

from tally.operators.ledger import ledger_rows
from tally.plans import quality, reports
from tally.sources.tables import read_table

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [reports.account_balances, reports.account_statement, reports.running_balance, reports.daily_totals,
           reports.monthly_statement, reports.last_n_per_account, reports.last_transactions,
           reports.first_overdraft_point, quality.late_transactions, quality.audit_reconciliation]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_run_without_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_scans_the_ledger_once(spark, small_dir):
    plan = plan_of(reports.today_snapshot(spark, small_dir))
    assert plan.count("account_transactions.parquet") == 1


def test_ledger_rows_shuffle_once_unsorted(spark, small_dir):
    plan = plan_of(ledger_rows(read_table(spark, small_dir, "account_transactions")))
    assert plan.count("Exchange ") == 1
    assert "Sort" not in plan[plan.index("Exchange "):]


def test_day_report_pushes_its_time_range_to_the_scan(spark, small_dir):
    plan = plan_of(reports.transactions_on_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_balances_prune_columns_of_accounts(spark, small_dir):
    plan = plan_of(reports.negative_balances(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,name:string>" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.daily_totals(spark, small_dir))
    assert "partial_sum" in plan


def test_tuning_scales_partitions_with_input(spark):
    from tally.session import tune_for_input
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        assert tune_for_input(spark, 100 * (1 << 40)) == 100 * (1 << 12)
        assert tune_for_input(spark, 1 << 20) == spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
