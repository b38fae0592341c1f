"""Test RFM scoring against hand-computed values and general invariants."""

from datetime import date, datetime

import pytest

from tests.support import create_df, item, collect_sorted_rows
from tillrank import ScoringRules, score_purchases
from tillrank.operators.lines import explode_line_items
from tillrank.operators.scoring import (
    CUT_POINTS_SCHEMA,
    compute_cut_points,
    read_cut_points,
    score_lines,
)
from tillrank.operators.totals import customer_totals, with_metrics
from tillrank.schemas import PURCHASES_SCHEMA, SCORE_TYPES
from tillrank.sources.tables import read_table

SAMPLE_PURCHASES = [
    (1, "c1", "08/25/2024", [item(1.25, 4), item(10.0, 2)]),
    (2, "c1", "07/01/2024", [item(3.5, 2), item(68.0)]),
    (3, "c2", "08/16/2024", [item(8.0, 5), item(0.125), item(0.125)]),
    (4, "c3", "07/27/2024", [item(250.0), item(25.0, 2)]),
    (5, "c4", "05/18/2024", [item(0.5, 10)]),
    (6, "c4", "08/26/2024", []),
]
PURCHASES_WITH_NULLS = [
    *SAMPLE_PURCHASES,
    (7, None, "08/24/2024", [item(1.0)]),
    (8, "c5", "unknown", [item(None)]),
]


def codes(spark, purchases, **rule_overrides) -> dict[str, str]:
    scores_df = score_purchases(
        create_df(spark, purchases, PURCHASES_SCHEMA), ScoringRules(**rule_overrides)
    )
    return dict(collect_sorted_rows(scores_df, "customer_id", "rfm_score"))


def test_scores_count_items_round_each_line_and_ignore_empty_baskets(spark):
    assert collect_sorted_rows(
        score_purchases(create_df(spark, SAMPLE_PURCHASES, PURCHASES_SCHEMA))
    ) == [
        ("c1", datetime(2024, 8, 25), 100.0, 4, 4, 3, "443"),
        ("c2", datetime(2024, 8, 16), 40.26, 3, 3, 2, "332"),
        ("c3", datetime(2024, 7, 27), 300.0, 2, 2, 4, "224"),
        ("c4", datetime(2024, 5, 18), 5.0, 1, 1, 1, "111"),
    ]


def test_null_customer_purchases_affect_cut_points_but_are_not_scored(spark):
    metrics_df = with_metrics(
        customer_totals(
            explode_line_items(create_df(spark, PURCHASES_WITH_NULLS, PURCHASES_SCHEMA))
        )
    )
    assert compute_cut_points(metrics_df) == {
        "days_diff": [2, 10, 30],
        "frequency": [1, 1, 3],
        "total_price": [5, 40.26, 100],
    }
    expected = {"c1": "443", "c2": "332", "c3": "234", "c4": "111", "c5": "114"}
    assert codes(spark, PURCHASES_WITH_NULLS) == expected


def test_null_metric_uses_configured_null_score(spark):
    assert codes(spark, PURCHASES_WITH_NULLS, null_score=2)["c5"] == "212"


@pytest.mark.parametrize("rank_error", [0.0, 0.01])
def test_all_null_metric_falls_in_last_bucket(spark, rank_error):
    assert codes(spark, [(1, "a", None, [None])], rank_error=rank_error) == {"a": "114"}


def test_customers_with_identical_metrics_fall_in_first_bucket(spark):
    purchases = [
        (None, customer, "08/01/2024", [item(2.0)]) for customer in ("a", "A", "a ", "")
    ]
    assert codes(spark, purchases) == dict.fromkeys(("a", "A", "a ", ""), "411")


def test_equal_spend_ties_regardless_of_line_item_order(spark):
    prices_by_customer = {"a": (0.1, 0.2, 0.3), "b": (0.3, 0.2, 0.1)}
    purchases = [
        (1, customer, "08/01/2024", list(map(item, prices)))
        for customer, prices in prices_by_customer.items()
    ]
    assert codes(spark, purchases) == {"a": "411", "b": "411"}


def test_purchases_after_as_of_date_have_negative_recency(spark):
    lines_df = explode_line_items(create_df(spark, SAMPLE_PURCHASES, PURCHASES_SCHEMA))
    scored_df = score_lines(lines_df, ScoringRules(as_of=date(2024, 8, 1)))
    assert collect_sorted_rows(scored_df, "days_diff", "rfm_score") == [
        (-24, "443"),
        (-15, "332"),
        (5, "224"),
        (75, "111"),
    ]


def test_date_format_is_configurable(spark):
    purchases = [(1, "a", "2024-08-05", [item(1.0)])]
    assert codes(spark, purchases) == {"a": "111"}
    assert codes(spark, purchases, date_format="yyyy-MM-dd") == {"a": "411"}


def test_no_line_items_returns_empty_df_with_score_schema(spark):
    scores_df = score_purchases(
        create_df(spark, [(1, "a", None, []), (2, "b", None, None)], PURCHASES_SCHEMA)
    )
    assert scores_df.dtypes == list(SCORE_TYPES.items())
    assert scores_df.isEmpty()


def test_scores_are_invariant_to_doubling_and_repartitioning_input(spark, data_dirs):
    purchases_df = read_table(spark, data_dirs["awkward"], "purchases")
    doubled_df = purchases_df.union(purchases_df).repartition(5)
    expected_df, actual_df = (
        score_purchases(df).drop("total_price") for df in (purchases_df, doubled_df)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_read_cut_points_rejects_duplicate_metrics(spark):
    with pytest.raises(ValueError, match="twice"):
        read_cut_points(
            create_df(spark, [("frequency", 4, 1.0, 2.0, 3.0)] * 2, CUT_POINTS_SCHEMA)
        )


@pytest.mark.parametrize(
    "rule", [{"null_score": 5}, {"rank_error": 1.0}, {"rank_error": -0.1}]
)
def test_rejects_invalid_scoring_rules(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        ScoringRules(**rule)
