"""Query tests with hand-calculated expected results. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from tests.awkward_data import write_tables
from tests.support import item, make_message, make_raw_message, collect_sorted_rows
from tillrank.plans import reports, score_table, scoring, steps, streams


def august_datetime(day: int) -> datetime:
    return datetime(2024, 8, day)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write a sample purchases table.

    Including the null customer, the cut points are 1, 10, 10 days; 1, 1, 2 lines; and 4, 4, 6
    spend. The RFM scores are 433 for a, 311 for b and c, 114 for d (null total), and 144 for e.
    """
    purchases = [
        ("a", "08/26/2024", [item(3.0, name="tea"), item(3.0, name="pot")]),
        ("b", "08/16/2024", [item(2.0, 2, "tea")]),
        ("c", "08/16/2024", [item(4.0, name="pot")]),
        ("d", "8/1/2024", [item(None, name="tea")]),
        ("e", "12/31/2023", [item(50.0, name="tea"), item(50.0, name="mug"), None]),
        (None, "08/25/2024", [item(1.0, name="tea")]),
        ("a", "08/27/2024", []),
    ]
    tables = {"purchases": [(1, *purchase) for purchase in purchases]}
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


def test_join_metrics_returns_metrics_and_scores(spark, shop):
    assert collect_sorted_rows(steps.join_metrics(spark, shop)) == [
        ("a", 0, 2, 6.0, 4, 3, 3, "433"),
        ("b", 10, 1, 4.0, 3, 1, 1, "311"),
        ("c", 10, 1, 4.0, 3, 1, 1, "311"),
        ("d", None, 1, None, 1, 1, 4, "114"),
        ("e", 239, 3, 100.0, 1, 4, 4, "144"),
    ]


def test_cut_points_are_computed_per_product(spark, shop):
    assert collect_sorted_rows(
        scoring.rfm_by_product(spark, shop), "name", "customer_id", "rfm_score"
    ) == [
        ("mug", "e", "411"),
        ("pot", "a", "411"),
        ("pot", "c", "213"),
        ("tea", "a", "412"),
        ("tea", "b", "213"),
        ("tea", "d", "114"),
        ("tea", "e", "114"),
    ]


def test_frozen_cut_points_use_only_earlier_window(spark, shop):
    # Only e had purchased by 2024-05-28, so all cut points are 149 days, 3 lines and 100 spend.
    assert collect_sorted_rows(scoring.score_with_frozen_cuts(spark, shop)) == [
        ("a", 0, 2, 6.0, "411", "433"),
        ("b", 10, 1, 4.0, "411", "311"),
        ("c", 10, 1, 4.0, "411", "311"),
        ("e", 239, 3, 100.0, "111", "144"),
    ]


def test_segment_cube_ignores_nulls_and_uses_lower_median(spark, shop):
    cube = reports.rfm_segment_cube(spark, shop)
    assert collect_sorted_rows(cube.filter("recency_score + frequency_score = 0")) == [
        (0, 0, 0, 5, 1.0, 8, 114.0, 64.75, 4.0),
        (0, 0, 1, 2, 0.4, 2, 8.0, 10.0, 4.0),
        (0, 0, 3, 1, 0.2, 2, 6.0, 0.0, 6.0),
        (0, 0, 4, 2, 0.4, 4, 100.0, 239.0, 100.0),
    ]


def test_top_customers_break_ties_by_id_and_exclude_null_totals(spark, shop):
    assert collect_sorted_rows(reports.top_customers_per_segment(spark, shop)) == [
        ("144", 1, "e", datetime(2023, 12, 31), 100.0, 1),
        ("311", 1, "b", august_datetime(16), 4.0, 2),
        ("311", 2, "c", august_datetime(16), 4.0, 2),
        ("433", 1, "a", august_datetime(26), 6.0, 1),
    ]


def test_top_products_break_ties_by_name_and_report_lift(spark, shop):
    assert collect_sorted_rows(reports.segment_top_products(spark, shop)) == [
        ("114", 1, "tea", 1, None, 1.25),
        ("144", 1, "mug", 1, 50.0, 5.0),
        ("144", 2, "tea", 1, 50.0, 1.25),
        ("311", 1, "pot", 1, 4.0, 1.25),
        ("311", 2, "tea", 1, 4.0, 0.625),
        ("433", 1, "pot", 1, 3.0, 2.5),
        ("433", 2, "tea", 1, 3.0, 1.25),
    ]


def test_winback_audience_excludes_scores_from_missing_data(spark, shop):
    assert collect_sorted_rows(reports.winback_audience(spark, shop)) == [
        ("e", "144", 239, 100.0, "mug", 50.0)
    ]


def test_revenue_rollup_excludes_null_customer_only_from_customer_count(spark, shop):
    assert collect_sorted_rows(reports.revenue_rollup(spark, shop)) == [
        ("all", "all", 6, 9, 9, 115.0, 5),
        ("day", "2023-12-31", 1, 3, 2, 100.0, 1),
        ("day", "2024-08-16", 2, 2, 3, 8.0, 2),
        ("day", "2024-08-25", 1, 1, 1, 1.0, 0),
        ("day", "2024-08-26", 1, 2, 2, 6.0, 1),
        ("month", "2023-12", 1, 3, 2, 100.0, 1),
        ("month", "2024-08", 4, 5, 6, 15.0, 3),
        ("undated", "undated", 1, 1, 1, None, 1),
        ("year", "2023", 1, 3, 2, 100.0, 1),
        ("year", "2024", 4, 5, 6, 15.0, 3),
    ]


def test_drops_order_lines_without_matching_order_or_part(spark, tmp_path):
    tables = {
        "orders": [
            (1, 7, datetime(2024, 8, 1, 23, 59)),
            (2, 8, august_datetime(20)),
            (3, 7, august_datetime(25)),
        ],
        "lineitem": [
            (1, 1, 1.0),
            (1, 1, 1.0),
            (2, 1, None),
            (3, 99, 1.0),
            (99, 1, 1.0),
        ],
        "part": [(1, 1.005)],
    }
    assert collect_sorted_rows(
        scoring.rfm_from_order_tables(spark, write_tables(tmp_path, tables))
    ) == [
        ("7", august_datetime(1), 2.02, 2, 3, 1, "231"),
        ("8", august_datetime(20), None, 4, 1, 4, "414"),
    ]


def test_archived_none_values_affect_cut_points_and_empty_basket_dates_are_ignored(
    spark, tmp_path
):
    archive = [
        ('{"price":5,"quantity":1}', "a", "08/01/2024"),
        ("[]", "a", "08/25/2024"),
        ("null", "b", "08/25/2024"),
        ("[null,null]", "c", "None"),
        ('[{"price":1,"quantity":1}]', "None", "08/20/2024"),
    ]
    data_dir = write_tables(tmp_path, {"raw_archive": archive})
    assert collect_sorted_rows(scoring.rfm_from_archive(spark, data_dir)) == [
        ("a", august_datetime(1), 5.0, 2, 2, 3, "223"),
        ("c", None, None, 1, 3, 4, "134"),
    ]


def test_latest_scores_use_latest_valid_row_and_preserve_nulls(spark, tmp_path):
    stored_scores = [
        (1, "a", "2024-08-02 00:00:00", "9.5", "1", "2", "3", "123"),
        (2**40, "a", None, "n/a", "4", "4", "4", "444"),
        (2**41, "a", None, "1", "4", "4", "4", "111"),
        (2, "A", "2024-08-01 00:00:00.0", "1E1", "1", "1", "1", "111"),
        (3, None, None, None, "1", "1", "1", "111"),
    ]
    data_dir = write_tables(tmp_path, {"stored_scores": stored_scores})
    assert collect_sorted_rows(score_table.latest_stored_scores(spark, data_dir)) == [
        ("A", 2, august_datetime(1), 10.0, "111", None, 1),
        ("a", 2**40, None, None, "444", "123", 2),
    ]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    duplicate_body = (
        '[{"transaction_id": 7, "product": {"price": 0.125, "quantity": 1}},'
    )
    duplicate_body += '{"transaction_id": null}]'
    mistyped_body = (
        '[{"transaction_id": "8", "customer_id": 5}, {"transaction_id": "x"}]'
    )
    bodies = [
        duplicate_body,
        duplicate_body,
        mistyped_body,
        None,
        "[{",
        "{}",
        " [ ] ",
        "[1]",
        '[{"Transaction_id": 9}]',
    ]
    tables = {
        "feed_responses": [
            (n, august_datetime(20 - n), "feed", 500, body)
            for n, body in enumerate(bodies)
        ],
        "topic_messages": [
            make_raw_message(1, b'{"customer_id": 1.50, "Gift": null}', key=7),
            make_raw_message(2, None, key=7),
            make_raw_message(3, b"cut", key=8),
            make_raw_message(4, b'{"customer_id": "{}"}', key=8, day=21),
            make_raw_message(5, b'{"customer_id": 1e3}', key="other sender", day=21),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("feed"), tables)


def test_replay_sets_run_day_for_day_without_line_items(spark, tmp_path):
    messages = [make_raw_message(1, b"cut", day=19), make_message(2, "a", item(2.0))]
    messages.append(make_raw_message(3, None, day=21))
    runs = streams.replay_full_history(
        spark, write_tables(tmp_path, {"topic_messages": messages})
    )
    assert collect_sorted_rows(runs, "run_day") == [
        (date(2024, 8, 20),),
        (date(2024, 8, 21),),
    ]
