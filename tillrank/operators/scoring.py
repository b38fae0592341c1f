"""Customer scoring from 1 to 4 on recency, frequency and monetary value (RFM).

A *population* is a set of customers ranked against one another: all customers, or those who share
a value of the column ``by``. Its *cut points* are the three quartiles of each metric. They are
observed values, never interpolated.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.scores import quartile_score, rfm_code
from tillrank.operators.joins import lookup_join
from tillrank.operators.lines import explode_line_items
from tillrank.operators.quantiles import column_quantiles, group_quantiles
from tillrank.operators.totals import customer_totals, drop_null_customers, with_metrics
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.schemas import SCORE_COLUMNS
from tillrank.storage import materialize

# Metric column -> (score column, whether higher is better).
METRICS = {
    "days_diff": ("recency_score", False),
    "frequency": ("frequency_score", True),
    "total_price": ("monetary_score", True),
}
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
CUT_POINTS_SCHEMA = "metric string, value_count bigint, q1 double, q2 double, q3 double"

# The three cut points of each metric that has at least one non-null value.
CutPoints = Mapping[str, Sequence[float | Column]]


def score_purchases(
    purchases: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score all customers with at least one line item as a single population.

    Args:
        purchases: Rows with ``customer_id``, a string ``purchase_date`` and the basket ``product``.
        rules: The as-of date, the date format and whether cut points are exact or approximate.

    Returns:
        One row per customer with their latest ``purchase_date``, ``total_price``, the three scores
        and the combined ``rfm_score`` code. Empty if there are no line items.
    """
    return score_lines(explode_line_items(purchases, rules.date_format), rules).select(
        *SCORE_COLUMNS
    )


def score_lines(lines: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Compute each customer's totals, metrics and scores with one pass over the line items."""
    return score_totals(materialize(customer_totals(lines), "totals"), rules)


def score_totals(totals: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add metrics and scores to the customer totals of one population."""
    return score_metrics(with_metrics(totals, rules.as_of), rules)


def score_metrics(metrics: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Score one population on the :data:`METRICS` columns present in the input.

    The input is scanned several times, so it should be materialized. The row with a null customer
    id contributes to the cut points but is excluded from the result.
    """
    cut_points = compute_cut_points(metrics, rules.rank_error)
    return apply_cut_points(drop_null_customers(metrics), cut_points, rules.null_score)


def score_populations(
    totals: DataFrame,
    by: str,
    rules: ScoringRules = DEFAULT_RULES,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Like :func:`score_totals`, but score each ``by`` population with its own exact cut points.

    Set ``few_groups`` only if the number of populations doesn't grow with the data.
    """
    metrics = with_metrics(totals, rules.as_of)
    unpivoted = metrics.unpivot(by, list(METRICS), "metric", "value")
    pivoted_quartiles = (
        group_quantiles(
            unpivoted, [by, "metric"], "value", QUARTILES, few_groups=few_groups
        )
        .groupBy(by)
        .pivot("metric", list(METRICS))
        .agg(*(F.max(q).alias(q) for q in QUARTILES))
    )
    cut_points = {
        metric: [F.col(f"{metric}_{q}") for q in QUARTILES] for metric in METRICS
    }
    joined = lookup_join(
        drop_null_customers(metrics), materialize(pivoted_quartiles, "cuts"), by
    )
    return apply_cut_points(joined, cut_points, rules.null_score).drop(
        *pivoted_quartiles.columns[1:]
    )


def compute_cut_points(metrics: DataFrame, rank_error: float = 0.0) -> CutPoints:
    """Compute one population's cut points.

    They are exact by default. A nonzero ``rank_error`` uses a single-pass approximate sketch.
    """
    columns = _get_metric_columns(metrics)
    probabilities = list(QUARTILES.values())
    if not rank_error:
        return column_quantiles(metrics, columns, probabilities)
    # Target half the allowed error to leave room for rank rounding in merged sketches.
    accuracy = math.ceil(2 / rank_error)
    estimates = metrics.agg(
        *(F.percentile_approx(name, probabilities, accuracy) for name in columns)
    ).first()
    return {
        name: cut_points
        for name, cut_points in zip(columns, estimates, strict=True)
        if cut_points
    }


def build_cut_points_table(metrics: DataFrame) -> DataFrame:
    """Build a table of one population's exact cut points for display or storage.

    The table follows :data:`CUT_POINTS_SCHEMA` and has one row per metric.
    """
    cut_points = compute_cut_points(metrics)

    def build_metric_struct(name: str) -> Column:
        quartile_values = zip_longest(QUARTILES, cut_points.get(name, ()))
        return F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("value_count"),
            *(F.lit(value).cast("double").alias(q) for q, value in quartile_values),
        )

    metric_structs = F.array(*map(build_metric_struct, _get_metric_columns(metrics)))
    return metrics.agg(metric_structs.alias("rows")).select(F.inline("rows"))


def read_cut_points(table: DataFrame) -> CutPoints:
    """Read cut points from the saved output of :func:`build_cut_points_table`."""
    rows = table.take(len(METRICS) + 1)
    cut_points = {row.metric: [row[q] for q in QUARTILES] for row in rows}
    if len(cut_points) < len(rows):
        raise ValueError(
            "the table holds a metric twice, so its cuts aren't of one population"
        )
    return cut_points


def apply_cut_points(
    metrics: DataFrame, cut_points: CutPoints, null_score: int | None = None
) -> DataFrame:
    """Add a score for each metric column, plus ``rfm_score`` if all three metrics are present."""
    scores = {}
    for name in _get_metric_columns(metrics):
        score_column, higher_is_better = METRICS[name]
        scores[score_column] = quartile_score(
            F.col(name), cut_points.get(name), higher_is_better, null_score
        )
    scored = metrics.withColumns(scores)
    return (
        scored.withColumn("rfm_score", rfm_code())
        if len(scores) == len(METRICS)
        else scored
    )


def _get_metric_columns(df: DataFrame) -> list[str]:
    return [name for name in METRICS if name in df.columns]
