"""Model tests covering simulated customers, insufficient training data and data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.estimates import area_under_roc
from tests.support import (
    create_df,
    item,
    get_max_partition_rows,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)
from tillrank.analytics.segments import with_control_group
from tillrank.models.clusters import cluster_customers
from tillrank.models.lifetime_value import (
    fit_spend_model,
    fit_visit_model,
    predict_lifetime_values,
)
from tillrank.models.likelihood import log_gamma
from tillrank.models.outlook import predict_future_spend
from tillrank.models.recommendations import recommend
from tillrank.operators.lines import explode_line_items
from tillrank.plans.inputs import purchase_lines
from tillrank.plans.models import CUTOFF
from tillrank.schemas import PURCHASES_SCHEMA

METRICS_SCHEMA = (
    "customer_id string, days_diff int, frequency bigint, total_price double"
)


def test_log_gamma(spark):
    values = [0.001, 0.5, 1.0, 2.5, 40.0, 1e6]
    df = create_df(spark, [(value,) for value in values], "x double")
    actual = dict(collect_sorted_rows(df, "x", log_gamma(F.col("x"))))
    assert actual == pytest.approx(
        {value: math.lgamma(value) for value in values}, abs=1e-6
    )


def test_visit_model_recovers_parameters_from_simulated_data(spark):
    true_params = {"r": 2.0, "alpha": 60.0, "a": 1.5, "b": 8.0}
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(20_000):
        tenure_days = int(rng.integers(100, 700))
        visit_rate = rng.gamma(true_params["r"], 1 / true_params["alpha"])
        repeats_before_churn = (
            rng.geometric(rng.beta(true_params["a"], true_params["b"])) - 1
        )
        arrival_times = np.sort(
            rng.uniform(0, tenure_days, rng.poisson(visit_rate * tenure_days))
        )
        visit_times = arrival_times[:repeats_before_churn]
        rows.append(
            (
                len(visit_times),
                tenure_days,
                tenure_days - round(visit_times.max(initial=0)),
            )
        )
    summaries_df = create_df(
        spark, rows, "repeat_visits bigint, days_known int, days_diff int"
    )
    assert fit_visit_model(summaries_df) == pytest.approx(true_params, rel=0.15)


def test_spend_model_recovers_parameters_from_simulated_data(spark):
    true_params = {"p": 4.0, "q_excess": 3.0, "scale": 20.0}
    rng = np.random.default_rng(0)
    visit_counts = rng.integers(1, 12, 20_000)
    gamma_rates = rng.gamma(
        true_params["q_excess"] + 1, 1 / true_params["scale"], len(visit_counts)
    )
    spend = rng.gamma(true_params["p"] * visit_counts, 1 / gamma_rates)
    rows = zip(visit_counts.tolist(), spend.tolist(), strict=True)
    summaries_df = create_df(spark, rows, "paid_visits bigint, paid_spend double")
    assert fit_spend_model(summaries_df) == pytest.approx(true_params, rel=0.15)


def test_lifetime_value_predicts_holdout_spend_better_than_past_spend(spark, data_dirs):
    lines_df = purchase_lines(spark, data_dirs["medium"])
    holdout_df = lines_df.where(F.col("purchase_day") > CUTOFF).groupBy("customer_id")
    holdout_df = holdout_df.agg(F.sum("gross").alias("later_spend"))
    eval_pdf = (
        predict_lifetime_values(lines_df, CUTOFF)
        .join(holdout_df, "customer_id", "left")
        .toArrow()
        .to_pandas()
    )
    assert (
        area_under_roc(eval_pdf.active_probability, eval_pdf.later_spend.notna()) > 0.8
    )
    rank_correlations = (
        eval_pdf.drop(columns="customer_id").fillna(0).rank().corr().later_spend
    )
    assert rank_correlations.lifetime_value > rank_correlations.paid_spend + 0.2


def test_purchases_after_cutoff_do_not_leak_into_predictions(spark, data_dirs):
    lines_df = purchase_lines(spark, data_dirs["small"])
    columns = ("customer_id", "probability", "predicted_spend")
    with_future = collect_sorted_rows(predict_future_spend(lines_df, CUTOFF), *columns)
    without_future = collect_sorted_rows(
        predict_future_spend(lines_df.where(F.col("purchase_day") <= CUTOFF), CUTOFF),
        *columns,
    )
    assert without_future == [pytest.approx(row) for row in with_future]


@pytest.mark.parametrize(
    "days",
    [
        {"new": ["05/01/2024"]},
        {"loyal": ["01/01/2024", "05/01/2024"]},
        {"loyal": ["01/01/2024", "05/01/2024"], "gone": ["01/01/2024"]},
        {
            "loyal": ["01/01/2024", "05/01/2024"],
            "keen": ["01/01/2024", "04/01/2024", "05/01/2024"],
        },
    ],
    ids=["no examples", "one outcome", "equal features", "equal buyers"],
)
def test_predictions_are_valid_with_insufficient_training_data(spark, days):
    purchases = [
        (1, customer, day, [item(5.0)])
        for customer, dates in days.items()
        for day in dates
    ]
    predictions_df = predict_future_spend(
        explode_line_items(create_df(spark, purchases, PURCHASES_SCHEMA)),
        date(2024, 5, 28),
    )
    rows = collect_sorted_rows(predictions_df, "probability", "predicted_spend")
    assert len(rows) == len(days)
    assert all(
        0 <= probability <= 1 and 0 <= spend < 100 for probability, spend in rows
    )


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark):
    rows = [(f"c{n}", 5, 1, 10.0) for n in range(50)] + [
        ("big", 5, 1, 900.0),
        ("?", None, 1, 1.0),
    ]
    rows += [("refunded", 5, 1, -3.0), ("free", 5, 1, 0.0)]
    clustered_df = cluster_customers(create_df(spark, rows, METRICS_SCHEMA))
    clusters = dict(collect_sorted_rows(clustered_df, "customer_id", "cluster_no"))
    assert clusters == {
        "refunded": 1,
        "free": 1,
        **{f"c{n}": 2 for n in range(50)},
        "big": 3,
    }


def test_near_identical_customers_populate_all_clusters(spark):
    spend = [10.0] * 200 + [10.01, 10.02, 1e6]
    rows = [(f"c{n}", 5, 1, total) for n, total in enumerate(spend)]
    clustered_df = cluster_customers(create_df(spark, rows, METRICS_SCHEMA)).select(
        "total_price", "cluster_no"
    )
    assert collect_sorted_rows(clustered_df.distinct()) == [
        (10.0, 1),
        (10.01, 2),
        (10.02, 3),
        (1e6, 4),
    ]


def test_recommends_co_purchases_then_bestsellers_excluding_purchased_products(spark):
    baskets = [
        ("a", "tea pot"),
        ("b", "tea pot"),
        ("c", "tea"),
        *((customer, "soap") for customer in "defg"),
    ]
    baskets += [("all", "tea"), ("all", "pot"), ("all", "soap"), ("all", "rug")]
    purchases = [
        (1, customer, None, [item(1.0, name=name) for name in names.split()])
        for customer, names in baskets
    ]
    recommendations_df = recommend(
        create_df(spark, purchases, PURCHASES_SCHEMA), suggestions=5
    )
    assert collect_sorted_rows(
        recommendations_df.where("customer_id IN ('c', 'all')")
    ) == [
        ("c", 1, "pot"),
        ("c", 2, "soap"),
        ("c", 3, "rug"),
    ]


def test_control_group_depends_on_seed_not_partitioning(spark):
    customers = [(f"c{n}", "111") for n in range(100)]
    scored_df = create_df(spark, customers, "customer_id string, rfm_score string")

    def collect_control_group(df, seed):
        return collect_sorted_rows(
            with_control_group(df, 0.07, seed).where("in_control")
        )

    control_group = collect_control_group(scored_df, 1)
    assert len(control_group) == 7
    assert (
        control_group
        == collect_control_group(scored_df.repartition(3), 1)
        != collect_control_group(scored_df, 2)
    )


def test_lifetime_value_handles_dates_on_or_before_epoch(spark):
    dates_by_customer = {
        "old": ["06/01/1969"],
        "undated": ["01/01/1970"],
        "both": ["01/01/1970", "08/20/2024"],
    }
    purchases = [
        (1, customer, day, [item(5.0)])
        for customer, dates in dates_by_customer.items()
        for day in dates
    ]
    predictions_df = predict_lifetime_values(
        explode_line_items(create_df(spark, purchases, PURCHASES_SCHEMA))
    )
    columns = "customer_id", "repeat_visits", "days_known", "paid_spend"
    assert collect_sorted_rows(
        predictions_df.where("lifetime_value >= 0"), *columns
    ) == [
        ("both", 0, 6, 10.0),
        ("old", 0, 20_175, 5.0),
        ("undated", 0, 19_961, 5.0),
    ]


def test_recommendation_scores_sum_over_full_purchase_history(spark):
    baskets = [
        ("other", pair) for pair in ["sixth lid", "seventh lid"] * 2 + ["p0 mat"] * 2
    ]
    baskets += [
        (customer, f"p{n}")
        for customer in ("short", "long")
        for n in (1, 2, 3, 4, 5) * 2 + (0,)
    ]
    baskets += [("long", "sixth"), ("long", "seventh")]
    baskets += [("other", "sixth"), ("other", "seventh")] * 3
    purchases = [
        (1, customer, None, [item(1.0, name=name) for name in names.split()])
        for customer, names in baskets
    ]
    recommendations_df = recommend(
        create_df(spark, purchases, PURCHASES_SCHEMA), suggestions=1
    )
    # "mat" scores 2/14 from one purchased product; "lid" scores 2/16 from each of two.
    assert collect_sorted_rows(recommendations_df.where("customer_id != 'other'")) == [
        ("long", 1, "lid"),
        ("short", 1, "mat"),
    ]


def test_co_occurrence_is_independent_of_basket_position(spark):
    large_basket, small_basket = (
        [f"{prefix}{n:02}" for n in range(size)]
        for prefix, size in (("p", 70), ("q", 12))
    )
    baskets = [
        ("other", names)
        for names in (
            large_basket,
            large_basket,
            small_basket,
            small_basket,
            ["p00", "p69"],
        )
    ]
    baskets += [
        ("one", ["p00"]),
        ("two", ["q00"]),
        *((customer, ["soap"]) for customer in "abc"),
    ]
    purchases = [
        (1, customer, None, [item(1.0, name=name) for name in names])
        for customer, names in baskets
    ]
    actual = collect_sorted_rows(
        recommend(create_df(spark, purchases, PURCHASES_SCHEMA), suggestions=70)
    )
    assert [name for customer, _, name in actual if customer == "one"] == [
        "p69",
        *large_basket[1:-1],
        "soap",
    ]
    assert [name for customer, _, name in actual if customer == "two"][:12] == [
        *small_basket[1:],
        "soap",
    ]


def test_candidate_scores_are_partitioned_by_count_and_never_shuffled(spark):
    num_customers = 20_000
    product_names = [f"p{n:03}" for n in range(301)]
    purchases = [(1, "all", None, [item(1.0, name=name) for name in product_names])] * 2
    purchases += [
        (1, f"c{n}", None, [item(1.0, name=product_names[n % 250])])
        for n in range(num_customers)
    ]
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    recommendations_df = recommend(
        create_df(spark, purchases, PURCHASES_SCHEMA), suggestions=1
    )
    assert collect_sorted_rows(recommendations_df) == sorted(
        (f"c{n}", 1, "p000" if n % 250 else "p001") for n in range(num_customers)
    )
    # Each customer's single product contributes a score to the other 300 products.
    assert get_max_partition_rows(recommendations_df) * 300 < 600_000
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before < 2 * num_customers * 300
    )
