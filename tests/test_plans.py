"""Validate plans against DuckDB reference SQL, or with property checks for estimated results."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import estimates
from tests.support import assert_same_table, run_duckdb_query
from tillrank.cli import discover_plans
from tillrank.plans import score_table_sql, steps_sql

PLANS = discover_plans()

PROPERTY_CHECKS = {
    "approx_active_customers": estimates.check_active_customers,
    "approx_basket_quantiles": estimates.check_basket_quantiles,
    "customer_lifetime_value": estimates.check_lifetime_values,
    "future_spend_model": estimates.check_future_spend,
    "product_recommendations": estimates.check_recommendations,
    "repeat_purchase_model": estimates.check_repeat_purchases,
    "rfm_clusters": estimates.check_clusters,
    "rfm_scores_approx": estimates.check_approximate_scores,
    "segment_control_sample": estimates.check_control_sample,
    "stream_heavy_customers": estimates.check_heavy_customers,
}

# Plans with an arbitrary row ID, mapped to that column and reference SQL for the other columns.
ROW_NUMBERED_PLANS = {
    "append_score_table": (
        "transaction_id",
        score_table_sql.APPENDED_TABLE_WITHOUT_ROW_NUMBERS,
    ),
    "assign_row_ids": ("row_id", steps_sql.PURCHASES_WITHOUT_ROW_IDS),
    "feed_to_score_table": (
        "transaction_id",
        score_table_sql.FEED_SCORES_WITHOUT_ROW_NUMBERS,
    ),
    "topic_to_score_table": (
        "transaction_id",
        score_table_sql.TOPIC_SCORES_WITHOUT_ROW_NUMBERS,
    ),
}

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "small", "empty"])


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Run the selected tests' plans concurrently, since a single plan leaves most cores idle."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]

    def run_plan(name: str, data: str):
        session = spark.newSession()
        if data == "awkward":
            # Exercise the code paths for tables too large to broadcast.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return PLANS[name](session, data_dirs[data])

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, data):
    return runs[name, data].result()


@parametrize_datasets
@pytest.mark.parametrize("name", ROW_NUMBERED_PLANS)
def test_rows_match_reference_sql_and_have_unique_ids(result, data_dirs, name, data):
    id_col, sql = ROW_NUMBERED_PLANS[name]
    expected = run_duckdb_query(data_dirs[data], sql)
    assert_same_table(result.drop(id_col), expected)
    assert (
        result.filter(f"{id_col} >= 0").select(id_col).distinct().count()
        == expected.num_rows
    )


@pytest.mark.parametrize("data", ["awkward", "medium", "empty"])
@pytest.mark.parametrize("name", PROPERTY_CHECKS)
def test_estimates_pass_property_checks(result, data_dirs, name, data):
    PROPERTY_CHECKS[name](result, data_dirs[data])
