"""Physical plans of the jobs stay on the JVM and never pair rows up."""

import pytest

from comptoir import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

LAZY_JOBS = [
    "segment_totals", "branch_performance", "monthly_trend", "type_channel_share", "top_clients",
    "weekday_vs_weekend", "quarterly_by_region", "failure_rate_by_channel", "age_bands", "branch_ranking",
    "approx_distinct_clients_by_branch", "approx_daily_distinct_clients", "client_activity_summary",
    "monthly_segment_cube", "branch_monthly_growth", "client_rolling_30d", "cohort_retention",
    "failure_rate_by_branch_month", "fee_revenue_by_type", "daily_calendar_totals", "branch_scorecard",
    "late_arrivals", "client_history", "transaction_versions", "file_reconciliation", "drop_orphans",
    "clean_amount_stats", "raw_orphans",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_pairing_or_python(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"

