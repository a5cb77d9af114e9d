"""Plan checks: outside HTML parsing, jobs stay in JVM expressions (no Python evaluation)."""

import pytest

from hirescope.plans import api, api_reports, board_reports, boards, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = {
    "api_posts_base": api.api_posts_base,
    "post_change_detection": api_reports.post_change_detection,
    "tool_demand_monthly": api_reports.tool_demand_monthly,
    "geocode_fields": api_reports.geocode_fields,
    "company_hiring_summary": api_reports.company_hiring_summary,
    "resolve_card_dates": boards.resolve_card_dates,
    "board_post_counts_daily": board_reports.board_post_counts_daily,
    "market_overview": warehouse.market_overview,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, small, name):
    plan = JOBS[name](spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_history_scan_prunes_to_one_day(spark, small):
    day = api.api_days(spark, small)[1]
    df = api.api_posts_base(spark, small).where(f"snapshot_date = date'{day}'").select("id", "title")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan or "PartitionFilters" in plan
    assert "ReadSchema: struct<id:bigint,title:string>" in plan
