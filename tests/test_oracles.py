import pytest

from hirescope.operators.quality import DataQualityError
from hirescope.plans import api, api_reports, warehouse
from hirescope.plans.sql import statement
from tests.oracle import assert_same

CASES = {
    "max_array_sizes": api_reports.max_array_sizes,
    "duplicate_post_keys": api_reports.duplicate_post_keys,
    "api_posts_base": api.api_posts_base,
    "api_posts_history": api.api_posts_history,
    "tool_demand_monthly": api_reports.tool_demand_monthly,
    "company_hiring_summary": api_reports.company_hiring_summary,
    "dim_date": warehouse.dim_date,
    "dim_source_system": warehouse.dim_source_system,
    "raw_snapshot_check": api_reports.raw_snapshot_check,
}


def test_odd_tables(spark, data_dir):
    odd = str(data_dir / "odd")
    assert_same(api_reports.max_array_sizes(spark, odd), odd, statement("max_array_sizes"))
    assert_same(api_reports.duplicate_post_keys(spark, odd), odd, statement("duplicate_post_keys"))
    # Some ids carry two different rows on one day there; cleaning must refuse them.
    with pytest.raises(DataQualityError):
        api.api_posts_base(spark, odd)
