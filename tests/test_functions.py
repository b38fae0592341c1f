"""Unit tests for date, money and JSON column functions. The malformed inputs are synthetic."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.support import create_df, item, collect_sorted_rows
from tillrank.functions.dates import midnight_utc, parse_day, utc_day
from tillrank.functions.json_text import is_json, get_json_type, parse_basket
from tillrank.functions.money import (
    money_to_double,
    basket_total,
    sum_gross_amounts,
    to_cents,
)
from tillrank.functions.ranks import get_range_bucket, ceil_share
from tillrank.operators.lines import explode_line_items
from tillrank.operators.totals import customer_totals
from tillrank.schemas import BASKET_TYPE, PURCHASES_SCHEMA


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df, "position", function(F.col("value")))
    ]


def reference_round_to_cents(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    invalid = [
        "8/5/2024",
        "02/30/2024",
        "02/29/2023",
        "2024-08-05",
        " 08/05/2024",
        "08/05/24",
    ]
    invalid += [
        "08/05/2024\n",
        "08/05/2024 14:05",
        "01/01/+02024",
        "01/01/0000",
        "",
        None,
    ]
    dates = apply_column_function(
        spark, parse_day, ["02/29/2024", "01/01/0001", *invalid]
    )
    assert dates == [date(2024, 2, 29), date(1, 1, 1)] + [None] * len(invalid)


def test_parse_day_accepts_custom_format(spark):
    dates = apply_column_function(
        spark, lambda text: parse_day(text, "M/d/yyyy"), ["8/5/2024", "08/05/2024", "x"]
    )
    assert dates == [date(2024, 8, 5), date(2024, 8, 5), None]


def test_date_and_timestamp_conversions_use_utc(spark):
    assert apply_column_function(spark, midnight_utc, [date(2024, 3, 10)], "date") == [
        datetime(2024, 3, 10)
    ]
    timestamps = [datetime(2024, 8, 20), datetime(1969, 12, 31, 23, 59, 59, 999999)]
    assert apply_column_function(spark, utc_day, timestamps, "timestamp") == [
        date(2024, 8, 20),
        date(1969, 12, 31),
    ]


def test_to_cents_rounds_decimal_representation_half_up(spark):
    values = [1.005, -1.005, 0.285, 1.0049999999999997, math.nan, math.inf, None]
    expected = [Decimal("1.01"), Decimal("-1.01"), Decimal("0.29"), Decimal("1.00")]
    assert apply_column_function(spark, to_cents, values, "double") == [
        *expected,
        None,
        None,
        None,
    ]


def test_sum_gross_amounts_matches_decimal_near_half_cents_across_magnitudes(spark):
    rng = random.Random(0)
    rows = []
    expected = defaultdict(Decimal)
    for _ in range(4000):
        half_cent = (2 * rng.randrange(10 ** rng.randrange(1, 15)) + 1) / 200
        for value in (
            half_cent,
            math.nextafter(half_cent, 0),
            math.nextafter(half_cent, math.inf),
        ):
            rows.append((rng.randrange(3000), rng.choice([value, -value])))
    rows += [(-1, 4e15), (-1, 0.01), (-1, -4e15), (-2, 1234567890123.455), (-3, -0.0)]
    for group_key, value in rows:
        expected[group_key] += reference_round_to_cents(value)

    rows += [(-4, None), (-4, math.nan), (-4, -math.inf), (-1, math.nan)]
    grouped = create_df(spark, rows, "key int, gross double").groupBy("key")
    assert dict(
        collect_sorted_rows(grouped.agg(sum_gross_amounts(F.col("gross"))["exact"]))
    ) == {
        **expected,
        -4: None,
    }


def test_basket_total_rounds_each_item_and_skips_missing_amounts(spark):
    baskets = [[item(0.125), item(0.125), None, item(None)], [item(math.inf)], [], None]
    expected = [{"exact": Decimal("0.26"), "excess": None}, None, None, None]
    assert apply_column_function(spark, basket_total, baskets, BASKET_TYPE) == expected


def test_large_finite_amounts_do_not_overflow(spark):
    basket_prices = [
        [2e16],
        [1e26],
        [1e27, 0.5],
        [1e300, 0.25, -1e300],
        [9e25, 0.01, -8e25, -1e25],
    ]
    expected = [2e16, 1e26, 1e27, 0.25, 0.01]
    baskets = [[*map(item, prices), item(math.inf)] for prices in basket_prices]
    assert (
        apply_column_function(
            spark,
            lambda basket: money_to_double(basket_total(basket)),
            baskets,
            BASKET_TYPE,
        )
        == expected
    )

    purchases_df = create_df(
        spark,
        [(n, str(n), None, basket) for n, basket in enumerate(baskets)],
        PURCHASES_SCHEMA,
    )
    line_items_df = explode_line_items(purchases_df)
    assert collect_sorted_rows(
        line_items_df.filter("item_no = 1"), "transaction_id", money_to_double("amount")
    ) == [
        (transaction_id, prices[0])
        for transaction_id, prices in enumerate(basket_prices)
    ]
    for rounded, count in ((True, 5), (False, 4)):
        spend_rows = collect_sorted_rows(
            customer_totals(line_items_df, rounded=rounded),
            "customer_id",
            money_to_double("spend"),
        )
        assert [spend for _, spend in spend_rows[:count]] == expected[:count]


def test_parse_basket_nulls_only_mistyped_fields(spark):
    text = """[{"name": 7, "price": "1.5", "quantity": 2}, null,
               {"price": 3, "quantity": 2.0, "tax": 1}, {"price": "NaN", "quantity": 3000000000}]"""
    expected = [item(None, 2, "7"), None, item(3.0, None, None), item(None, None, None)]
    assert apply_column_function(spark, parse_basket, [text]) == [expected]


def test_parse_basket_accepts_only_objects_and_arrays_of_objects(spark):
    texts = [
        '{"name": "pen", "price": 1, "quantity": 1}',
        "[]",
        "[{}, 1]",
        "[[]]",
        '[{"na',
        "null",
    ]
    assert apply_column_function(spark, parse_basket, texts) == [
        [item(1.0)],
        [],
        None,
        None,
        None,
        None,
    ]


def test_is_json_requires_single_complete_value(spark):
    texts = [
        "null",
        "7",
        '{"a": [1]}',
        "",
        "1, 2",
        '{"a": ',
        '"line\nbreak"',
        "'a'",
        None,
    ]
    assert apply_column_function(spark, is_json, texts) == [True] * 3 + [False] * 6


def test_get_json_type_identifies_each_type(spark):
    expected_types = {
        '"[]"': "string",
        "1": "number",
        "2.0": "number",
        "1e400": "number",
        "null": "null",
    }
    expected_types |= {"true": "boolean", "[1]": "array", "[]": "array"}
    expected_types |= {"{}": "object", r'{"a": 1, "\ud83c": 2}': "object"}
    assert apply_column_function(
        spark, lambda text: get_json_type(F.parse_json(text)), expected_types
    ) == list(expected_types.values())


def test_ceil_share_rounds_up_without_floating_point_error(spark):
    assert apply_column_function(
        spark, lambda count: ceil_share(count, 0.07), [0, 100, 101], "bigint"
    ) == [0, 7, 8]


def test_range_buckets_preserve_sort_order(spark):
    values = [-1e300, -50.0, -0.01, 0.0, 0.01, 50.0, 5e12, 1e300]
    buckets = apply_column_function(
        spark, lambda value: get_range_bucket(value, 0.01), values, "double"
    )
    assert buckets == sorted(set(buckets))
