"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tillrank.cli import discover_plans
from tillrank.operators.lines import filter_by_date
from tillrank.operators.messages import parse_messages
from tillrank.operators.totals import customer_totals
from tillrank.plans.inputs import purchase_lines
from tillrank.rules import AS_OF
from tillrank.sources.tables import read_table

PLANS = discover_plans()


@pytest.fixture
def explain(spark, data_dirs, capsys):
    """Return a helper that captures the physical plan of a DataFrame or named plan's last step."""

    def get_physical_plan(query) -> str:
        if isinstance(query, str):
            query = PLANS[query](spark, data_dirs["small"])
        query.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_metrics_use_one_scan_and_one_shuffle_and_prune_item_names(explain):
    plan = explain("customer_metrics")
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "HashAggregate"),
    ) == (1, 1, 2)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert (
        "ReadSchema: struct<customer_id:string,purchase_date:string,"
        "product:array<struct<price:double,quantity:int>>>"
    ) in plan


def test_scoring_totals_is_projection_only(explain):
    plan = explain("rfm_scores")
    assert count_plan_operators(plan, "Scan") == 1
    assert not re.search("Exchange|Join|Window|Python", plan)


def test_item_count_prunes_nested_fields_and_row_ids_avoid_shuffle(explain):
    assert "product:array<struct<quantity:int>>" in explain("purchase_gaps")
    assert count_plan_operators(explain("assign_row_ids"), "Exchange") == 0


def test_filters_do_not_reparse_messages(spark, data_dirs, explain):
    parsed_df = parse_messages(read_table(spark, data_dirs["small"], "topic_messages"))
    filtered_df = parsed_df.filter(F.col("readable") & (F.array_size("product") > 0))
    assert explain(filtered_df).count("from_json") == explain(parsed_df).count(
        "from_json"
    )


def test_filters_do_not_reparse_dates(spark, data_dirs, explain):
    lines_df = filter_by_date(
        purchase_lines(spark, data_dirs["small"]), AS_OF.replace(day=1), AS_OF
    )
    assert explain(customer_totals(lines_df)).count("RLIKE") == 1


@pytest.mark.parametrize("name", ["top_customers_per_segment", "latest_stored_scores"])
def test_top_n_applies_partial_limit_before_shuffle(explain, name):
    assert re.search(r"row_number\(\), \d+, Partial", explain(name))
