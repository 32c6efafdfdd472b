"""Physical plans: pruned scans, no join for value change, no Python evaluation in analytics."""

import os

import pytest

from nftlake.plans import analytics

TRANSFER_ANALYTICS = [
    analytics.token_first_transfer, analytics.wallet_overview, analytics.wallet_net_flow, analytics.report_sellers,
    analytics.collection_participants, analytics.participants_per_month, analytics.monthly_collection_stats,
    analytics.current_token_holders, analytics.collection_holder_counts, analytics.approx_distinct_buyers,
    analytics.approx_price_quantiles, analytics.collection_floor_price, analytics.traded_extremes,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", TRANSFER_ANALYTICS, ids=lambda f: f.__name__)
def test_transfer_analytics_never_read_documents_or_run_python(spark, data_root, query):
    plan = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schemas and not any("json_data" in line for line in read_schemas)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
