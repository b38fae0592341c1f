"""Brute-force invariant checks for plans that have no single exact result."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_table,
    run_duckdb_query,
    collect_sorted_rows,
    to_comparable_tuples,
)
from tillrank.plans import reports_sql, streams_sql
from tillrank.plans.inputs_sql import (
    AS_OF,
    CUTOFF,
    PURCHASE_LINES,
    PURCHASE_METRICS,
    PURCHASE_SCORES,
    metrics_sql,
)

LINES_THROUGH_CUTOFF = f"(FROM {PURCHASE_LINES} WHERE customer_id IS NOT NULL AND purchase_day <= {CUTOFF})"
LINES_AFTER_CUTOFF = (
    f"(FROM {PURCHASE_LINES} WHERE purchase_day BETWEEN {CUTOFF} + 1 AND {AS_OF})"
)
OUTCOMES = f"{metrics_sql(LINES_THROUGH_CUTOFF)} AS past LEFT JOIN {metrics_sql(LINES_AFTER_CUTOFF)} AS later USING (customer_id)"


def assert_columns_match(
    result_df: DataFrame, data_dir: Path, sql: str
) -> pd.DataFrame:
    """Assert an exact match on the columns selected by ``sql``.

    Returns the full result, except ``purchase_date``, as a pandas DataFrame.
    """
    expected = run_duckdb_query(data_dir, sql)
    assert_same_table(result_df.select(*expected.column_names), expected)
    return result_df.drop("purchase_date").toArrow().to_pandas()


def check_approximate_scores(result_df: DataFrame, data_dir: Path) -> None:
    expected_sql = (
        f"SELECT customer_id, purchase_date, total_price FROM {PURCHASE_SCORES}"
    )
    scores = assert_columns_match(result_df, data_dir, expected_sql).drop(
        columns="total_price"
    )
    metrics_query = (
        f"SELECT customer_id, days_diff, frequency, total_price FROM {PURCHASE_METRICS}"
    )
    metrics = run_duckdb_query(data_dir, metrics_query).to_pandas()
    scored = scores.merge(metrics, on="customer_id")
    buckets = {
        "days_diff": 5 - scored.recency_score,
        "frequency": scored.frequency_score,
        "total_price": scored.monetary_score,
    }
    for metric, bucket in buckets.items():
        values = np.sort(metrics[metric].dropna())
        rank_tolerance = math.ceil(len(values) / 1000) + 1
        assert (bucket[scored[metric].isna()] == 4).all()
        for k in (1, 2, 3) if len(values) else ():
            rank = math.ceil(k * len(values) / 4) - 1
            lower, upper = values.take(
                [rank - rank_tolerance, rank + rank_tolerance], mode="clip"
            )
            assert (bucket[scored[metric] <= lower] <= k).all()
            assert (bucket[scored[metric] > upper] > k).all()
            assert (
                not scored[metric][bucket <= k].max()
                >= scored[metric][bucket > k].min()
            )


def check_basket_quantiles(result_df: DataFrame, data_dir: Path) -> None:
    values_by_month = defaultdict(list)
    for month, value in to_comparable_tuples(
        run_duckdb_query(data_dir, reports_sql.BASKET_VALUES)
    ):
        values_by_month[month].append(value)
        values_by_month["all"].append(value)
    rows = collect_sorted_rows(result_df)
    assert [row[0] for row in rows] == sorted(values_by_month)
    for month, count, min_value, *quantiles, max_value in rows:
        values = np.sort(values_by_month[month])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        rank_tolerance = math.ceil(count / 200) + 1
        for percentile, estimate in zip((25, 50, 75, 99), quantiles, strict=True):
            rank = math.ceil(percentile * count / 100) - 1
            lower, upper = values.take(
                [rank - rank_tolerance, rank + rank_tolerance], mode="clip"
            )
            assert lower <= estimate <= upper


def check_active_customers(result_df: DataFrame, data_dir: Path) -> None:
    expected = sorted(
        to_comparable_tuples(
            run_duckdb_query(data_dir, reports_sql.EXACT_ACTIVE_CUSTOMERS)
        )
    )
    rows = collect_sorted_rows(result_df)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    exact_counts = np.array([row[2:] for row in expected])
    error = np.abs(np.array([row[2:] for row in rows]) - exact_counts)
    assert (error <= np.maximum(0.05 * exact_counts, 2)).all()


def check_heavy_customers(result_df: DataFrame, data_dir: Path) -> None:
    line_counts = dict(
        to_comparable_tuples(run_duckdb_query(data_dir, streams_sql.LINES_PER_CUSTOMER))
    )
    total_lines = sum(line_counts.values())
    rows = collect_sorted_rows(result_df)
    heavy_hitters = {
        customer
        for customer, count in line_counts.items()
        if count >= 0.002 * total_lines
    }
    assert heavy_hitters <= {customer for customer, _, _ in rows}
    for customer, estimate, total in rows:
        assert total == total_lines
        assert (
            line_counts[customer]
            >= 0.001 * total_lines
            >= abs(estimate - line_counts[customer])
        )


def check_control_sample(result_df: DataFrame, data_dir: Path) -> None:
    expected_sql = f"SELECT customer_id, rfm_score, total_price FROM {PURCHASE_SCORES}"
    assignments = assert_columns_match(result_df, data_dir, expected_sql)
    for _, segment in assignments.groupby("rfm_score"):
        assert segment.in_control.sum() == math.ceil(len(segment) / 10)
    for sort_keys in (["total_price", "customer_id"], ["customer_id"]):
        segments = assignments.sort_values(sort_keys, na_position="first").groupby(
            "rfm_score"
        )
        pct_ranks = ((segments.cumcount() + 0.5) / segments.transform("size"))[
            assignments.in_control
        ]
        assert abs(pct_ranks.sum() - len(pct_ranks) / 2) <= 1.5 * math.sqrt(
            len(pct_ranks)
        )


def check_clusters(result_df: DataFrame, data_dir: Path) -> None:
    non_null_sql = f"FROM {PURCHASE_SCORES} WHERE days_diff IS NOT NULL AND total_price IS NOT NULL"
    expected_sql = (
        f"SELECT customer_id, days_diff, frequency, total_price {non_null_sql}"
    )
    rows = assert_columns_match(result_df, data_dir, expected_sql)
    if rows.empty:
        return
    quartiles = run_duckdb_query(
        data_dir, f"SELECT customer_id, monetary_score {non_null_sql}"
    )
    rows = rows.merge(quartiles.to_pandas())
    log_metrics = np.log1p(
        rows[["days_diff", "frequency", "total_price"]].clip(lower=0)
    )
    features = ((log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)).fillna(0)
    centroids = features.groupby(rows.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4][: len(features.drop_duplicates())]
    assert centroids.total_price.is_monotonic_increasing

    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(rows)), rows.cluster_no - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    quartile_residuals = features - features.groupby(rows.monetary_score).transform(
        "mean"
    )
    assert assigned_sq_distances.sum() <= (quartile_residuals**2).to_numpy().sum()


def check_repeat_purchases(result_df: DataFrame, data_dir: Path) -> None:
    expected_sql = f"""
        SELECT customer_id, past.days_diff - 90 AS days_diff, past.frequency, past.total_price,
               later.frequency IS NOT NULL AS bought_again
        FROM {OUTCOMES}"""
    rows = assert_columns_match(result_df, data_dir, expected_sql)
    assert rows.probability.between(0, 1).all()
    if len(rows) >= 1000:
        labels = rows.bought_again
        assert area_under_roc(rows.probability, labels) >= area_under_roc(
            -rows.days_diff, labels
        )
        assert ((rows.probability - labels) ** 2).mean() < labels.var(ddof=0)


def check_future_spend(result_df: DataFrame, data_dir: Path) -> None:
    expected_sql = f"""
        SELECT customer_id, greatest(past.total_price, 0) AS past_spend,
               greatest(later.total_price, 0) AS actual_spend
        FROM {OUTCOMES}"""
    rows = assert_columns_match(result_df, data_dir, expected_sql)
    assert rows.predicted_spend.between(0, math.inf, inclusive="left").all()
    if len(rows) >= 1000:
        log_spend = np.log1p(rows.drop(columns="customer_id"))
        error = log_spend.predicted_spend - log_spend.actual_spend
        assert (error**2).mean() < log_spend.actual_spend.var(ddof=0)
        rank_correlation = log_spend.rank().corr().actual_spend
        assert rank_correlation.predicted_spend > rank_correlation.past_spend


def check_recommendations(result_df: DataFrame, data_dir: Path) -> None:
    def get_products_by_customer(lines_sql: str) -> dict[str, set[str]]:
        sql = f"SELECT customer_id, list(name) FROM {lines_sql} WHERE name IS NOT NULL GROUP BY ALL"
        return {
            customer: set(names)
            for customer, names in to_comparable_tuples(run_duckdb_query(data_dir, sql))
        }

    train = get_products_by_customer(LINES_THROUGH_CUTOFF)
    holdout = get_products_by_customer(LINES_AFTER_CUTOFF)
    recommendations = defaultdict(list)
    for customer, rank, name in collect_sorted_rows(result_df):
        recommendations[customer].append(name)
        assert rank == len(recommendations[customer])
    assert recommendations.keys() <= train.keys()

    buyer_counts = Counter(name for names in train.values() for name in names)
    by_popularity = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    n_evaluated = hits = baseline_hits = 0
    for customer, purchased in train.items():
        valid_recs = {
            name for name in recommendations[customer] if name in buyer_counts
        } - purchased
        assert (
            len(recommendations[customer])
            == len(valid_recs)
            == min(10, len(buyer_counts) - len(purchased))
        )
        if relevant := holdout.get(customer, set()) - purchased:
            baseline_recs = [
                name
                for name in by_popularity[: len(purchased) + 10]
                if name not in purchased
            ][:10]
            n_evaluated += 1
            hits += bool(relevant & valid_recs)
            baseline_hits += bool(relevant.intersection(baseline_recs))
    assert n_evaluated < 300 or hits > baseline_hits


def check_lifetime_values(result_df: DataFrame, data_dir: Path) -> None:
    expected_sql = f"""
        SELECT customer_id, count(DISTINCT purchase_day) - 1 AS repeat_visits,
               ({AS_OF} - min(purchase_day))::INTEGER AS days_known,
               ({AS_OF} - max(purchase_day))::INTEGER AS days_diff
        FROM (
            FROM {PURCHASE_LINES} WHERE customer_id IS NOT NULL AND purchase_day <= {AS_OF}
            QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY purchase_day = '1970-01-01') = 1
        )
        GROUP BY customer_id"""
    rows = assert_columns_match(result_df, data_dir, expected_sql)
    assert rows.active_probability.between(0, 1).all()
    assert rows.lifetime_value.between(0, math.inf, inclusive="left").all()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives
