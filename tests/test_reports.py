"""Test reports on small inputs against hand-computed values or plain Python implementations."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import create_df, item, collect_sorted_rows
from tillrank.analytics import customers, periods, products, revenue, score_history
from tillrank.analytics.stored_runs import recover_runs
from tillrank.operators.lines import explode_line_items
from tillrank.operators.totals import with_metrics
from tillrank.schemas import (
    CUSTOMER_TOTALS_SCHEMA,
    PURCHASES_SCHEMA,
    STORED_SCORES_SCHEMA,
)

VISITS_SCHEMA = "customer_id string, purchase_day date"


def create_lines_df(spark, *purchases):
    """Create one line item per (customer, date, price) tuple."""
    rows = [(None, customer, day, [item(price)]) for customer, day, price in purchases]
    return explode_line_items(create_df(spark, rows, PURCHASES_SCHEMA), names=True)


def create_stored_scores_df(spark, *scores):
    """Create stored score rows with IDs 10, 20, ... from (customer, RFM score) pairs."""
    rows = [
        (10 * n, customer, None, None, *score, score)
        for n, (customer, score) in enumerate(scores, start=1)
    ]
    return create_df(spark, rows, STORED_SCORES_SCHEMA)


def reference_recover_runs(customer_ids: list) -> list[tuple]:
    runs, seen_ids = [[]], {None}
    for position, customer_id in enumerate(customer_ids, start=1):
        if customer_id is not None and any(
            customer_id == prior_id for _, prior_id, _ in runs[-1]
        ):
            runs.append([])
        runs[-1].append((10 * position, customer_id, customer_id not in seen_ids))
        seen_ids.add(customer_id)
    return [
        (run_no, run[0][0], run[-1][0], len(run), sum(is_new for _, _, is_new in run))
        for run_no, run in enumerate(runs, start=1)
    ]


@pytest.mark.parametrize(
    "names",
    [
        ["a", None, None, "b"],
        ["a"] * 33,
        list("abcdefg") * 8,
        random.Random(0).choices([None, "hot", "hot", *"abcdefghij"], k=400),
    ],
    ids=["one run", "a run per row", "always the same order", "random"],
)
def test_recover_runs_matches_sequential_reference(spark, names):
    scores_df = create_stored_scores_df(
        spark, *((customer, "111") for customer in names)
    )
    assert collect_sorted_rows(recover_runs(scores_df)) == reference_recover_runs(names)


def test_score_intervals_split_on_each_change_and_ignore_invalid_rows(spark):
    scores_df = create_stored_scores_df(
        spark, *(("a", score) for score in ("111", "999", "111", "222", "111"))
    )
    assert collect_sorted_rows(score_history.build_score_intervals(scores_df)) == [
        ("a", 1, "111", 10, 40, 2, False),
        ("a", 2, "222", 40, 50, 1, False),
        ("a", 3, "111", 50, None, 1, True),
    ]


def test_forecast_applies_transitions_and_treats_terminal_segments_as_absorbing(spark):
    scores_df = create_stored_scores_df(
        spark, ("a", "111"), ("b", "111"), ("a", "111"), ("b", "222")
    )
    assert collect_sorted_rows(score_history.forecast_segments(scores_df, steps=2)) == [
        *((0, "111", 1.0), (0, "222", 1.0)),
        *((1, "111", 0.5), (1, "222", 1.5)),
        *((2, "111", 0.25), (2, "222", 1.75)),
    ]


@pytest.fixture
def totals(spark):
    rows = [
        ("a", date(2024, 8, 1), 1, {"exact": Decimal(10)}),
        ("b", date(2024, 8, 1), 1, {"exact": Decimal(10)}),
        ("c", date(2024, 7, 1), 5, {"exact": Decimal(80)}),
        ("d", None, 2, None),
        (None, date(2024, 8, 26), 0, {"exact": Decimal(999)}),
    ]
    return create_df(spark, rows, CUSTOMER_TOTALS_SCHEMA)


def test_tied_customers_share_higher_percentile_rank(totals):
    assert collect_sorted_rows(
        customers.compute_percentile_ranks(with_metrics(totals))
    ) == [
        ("a", 1.0, 0.5, 2 / 3),
        ("b", 1.0, 0.5, 2 / 3),
        ("c", 1 / 3, 1.0, 1.0),
        ("d", None, 0.75, None),
    ]


def test_boundary_ties_do_not_expand_top_percent_group(totals):
    rows = collect_sorted_rows(customers.compute_spend_concentration(totals))
    assert [row[0] for row in rows] == list(range(1, 101))
    assert [row[1:] for row in rows] == (
        [(1, 80.0, 0.8, 80.0)] * 33
        + [(2, 90.0, 0.9, 10.0)] * 33
        + [(3, 100.0, 1.0, 10.0)] * 34
    )


def test_cohort_retention_counts_customers_returning_after_inactive_months(spark):
    december_purchases = ("a", "12/31/2023", 1.0), ("b", "12/01/2023", 2.0)
    lines_df = create_lines_df(spark, *december_purchases, ("a", "02/01/2024", None))
    assert collect_sorted_rows(customers.compute_cohort_retention(lines_df)) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 3.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5, None),
    ]


def test_customer_is_overdue_when_recency_exceeds_max_purchase_gap(spark):
    days_by_customer = {"a": (1, 1, 3, 13, 30), "b": (2, 14), "once": (5, 5)}
    visits = [
        (customer, date(2024, 8, day))
        for customer, days in days_by_customer.items()
        for day in days
    ]
    assert collect_sorted_rows(
        customers.purchase_gaps(create_df(spark, visits, VISITS_SCHEMA))
    ) == [
        ("a", 3, 6.0, 2, 10, 13, True),
        ("b", 2, 12.0, 12, 12, 12, False),
    ]


def test_active_customer_windows_have_exact_bounds(spark):
    """Sketches are exact at this low cardinality, so off-by-one window bounds are detectable."""
    days = [date(1969, 12, 1) + timedelta(n) for n in range(70) if n % 9 not in (3, 4)]
    visits_df = create_df(
        spark,
        [(customer, day) for day in days for customer in ("", str(day))],
        VISITS_SCHEMA,
    )
    window_sizes = (1, 7, 30)
    assert collect_sorted_rows(
        revenue.estimate_active_customers(
            revenue.build_daily_sketches(visits_df), window_sizes
        )
    ) == [
        (
            day,
            2,
            *(
                1 + sum(0 <= (day - visit_day).days < size for visit_day in days)
                for size in window_sizes
            ),
        )
        for day in days
    ]


def test_cutoff_date_is_included_in_historical_period(spark):
    lines_df = create_lines_df(
        spark,
        ("stays", "05/28/2024", 1.0),
        ("stays", "05/29/2024", 2.0),
        ("stays", "08/27/2024", 64.0),
        ("joins", "08/26/2024", 4.0),
        ("undated", None, 8.0),
    )
    assert collect_sorted_rows(periods.backtest(lines_df)) == [
        ("411", 1, 1, 1.0, 1.0, 2.0)
    ]
    assert collect_sorted_rows(periods.compute_migration_matrix(lines_df)) == [
        ("411", "231", 1, 1.0, 2.0),
        ("new", "413", 1, 1.0, 4.0),
    ]


def test_price_outlier_thresholds_are_exclusive(spark):
    prices = [0.0, -5.0, 0.99, 1.0, 10.0, 10.0, 100.0, 100.01]
    lines_df = create_lines_df(spark, *(("a", None, price) for price in prices))
    outliers = collect_sorted_rows(
        products.find_price_outliers(lines_df), "price", "median_price"
    )
    assert outliers == [(0.99, 10.0), (100.01, 10.0)]
