"""Point-in-time RFM scoring. Line items without a valid date are excluded from all periods."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.money import (
    plus,
    sum_money,
    sum_gross_amounts,
    multiply_money,
    total_or_zero,
)
from tillrank.operators.lines import filter_by_date
from tillrank.operators.scoring import (
    CutPoints,
    apply_cut_points,
    compute_cut_points,
    score_metrics,
    score_populations,
    score_totals,
)
from tillrank.operators.totals import customer_totals, with_metrics
from tillrank.rules import DEFAULT_RULES, HORIZON_DAYS, ScoringRules
from tillrank.storage import materialize


def get_previous_month_ends(reference_date: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates before ``reference_date``, oldest first."""
    month_ends = [reference_date]
    for _ in range(months):
        month_ends.append(month_ends[-1].replace(day=1) - timedelta(days=1))
    return month_ends[:0:-1]


def compute_score_snapshots(
    lines: DataFrame,
    snapshot_dates: Sequence[date],
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute every customer's scores for each snapshot date (``as_of``) in a single pass.

    Each line item is aggregated once, into the first snapshot that includes it. These increments,
    at most one per customer and snapshot, are then accumulated and forward-filled.
    """
    snapshots = [F.lit(day) for day in sorted(set(snapshot_dates))]
    first_snapshot = F.coalesce(
        *(F.when(F.col("purchase_day") <= day, day) for day in snapshots)
    )
    increments = customer_totals(lines.withColumn("since", first_snapshot), ["since"])

    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("since")
    )
    valid_from = F.col("since")
    valid_to = F.col("until")
    running_totals = increments.select(
        "customer_id",
        valid_from,
        F.lead(valid_from).over(customer_window).alias("until"),
        F.max("last_day").over(customer_window).alias("last_day"),
        F.sum("frequency").over(customer_window).alias("frequency"),
        sum_money("spend", customer_window).alias("spend"),
    )
    covered_snapshots = F.filter(
        F.array(*snapshots),
        lambda day: (valid_from <= day) & (valid_to.isNull() | (day < valid_to)),
    )
    totals = running_totals.withColumn("as_of", F.explode(covered_snapshots)).drop(
        "since", "until"
    )
    scored = score_populations(
        materialize(totals, "totals"), "as_of", rules, few_groups=True
    )
    return with_metrics(scored, F.col("as_of"))


def compute_migration_matrix(
    lines: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute customer counts and spend per RFM score transition over the last ``horizon_days``.

    ``from_score`` is ``new`` for customers with no earlier purchases. ``share`` is relative to all
    customers with the same ``from_score``.
    """
    cutoff_date = rules.as_of - timedelta(horizon_days)
    day = F.col("purchase_day")
    totals = _aggregate_period_totals(
        lines, {"before": day <= cutoff_date, "after": day <= rules.as_of}
    )

    current_scores = score_totals(_select_period_totals(totals, "after"), rules)
    prior_cuts = compute_cut_points(
        with_metrics(_select_period_totals(totals, "before"), cutoff_date),
        rules.rank_error,
    )
    spend_delta = plus("after.spend", multiply_money("before.spend", -1))
    prior_totals = current_scores.select(
        F.col("rfm_score").alias("to_score"), spend_delta.alias("growth"), "before.*"
    )
    transitions = apply_cut_points(
        with_metrics(prior_totals, cutoff_date), prior_cuts, rules.null_score
    )

    from_score = F.when(F.col("last_day").isNull(), "new").otherwise(F.col("rfm_score"))
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("from_score")
    )
    return (
        transitions.groupBy(from_score.alias("from_score"), "to_score")
        .agg(
            F.count("*").alias("customers"),
            total_or_zero("growth").alias("period_spend"),
        )
        .select(
            "from_score", "to_score", "customers", share.alias("share"), "period_spend"
        )
    )


def backtest(
    lines: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score customers as of ``horizon_days`` ago and count subsequent buyers per segment.

    ``lift`` is the ratio of a segment's ``response_rate`` to that of all scored customers.
    """
    cutoff_date = rules.as_of - timedelta(horizon_days)
    day = F.col("purchase_day")
    periods = {
        "past": day <= cutoff_date,
        "outcome": (day > cutoff_date) & (day <= rules.as_of),
    }
    prior_totals = _select_period_totals(
        _aggregate_period_totals(lines, periods), "past"
    )
    segment_outcomes = (
        score_totals(prior_totals, replace(rules, as_of=cutoff_date))
        .groupBy("rfm_score")
        .agg(
            F.count("*").alias("customers"),
            F.count("outcome.last_day").alias("buyers"),
            total_or_zero("outcome.spend").alias("later_spend"),
        )
    )
    global_window = (
        Window.partitionBy()
    )  # A single partition is safe with at most 64 rows.
    response_rate = F.col("buyers") / F.col("customers")
    overall_rate = F.sum("buyers").over(global_window) / F.sum("customers").over(
        global_window
    )
    return segment_outcomes.select(
        "rfm_score",
        "customers",
        "buyers",
        response_rate.alias("response_rate"),
        F.try_divide(response_rate, overall_rate).alias("lift"),
        "later_spend",
    )


def compute_trailing_metrics(
    lines: DataFrame, as_of: date, lookback_days: int = 365
) -> DataFrame:
    """Compute customer metrics for scoring over the ``lookback_days`` ending on ``as_of``."""
    recent_lines = filter_by_date(lines, as_of - timedelta(lookback_days - 1), as_of)
    return with_metrics(materialize(customer_totals(recent_lines), "totals"), as_of)


def compare_saved_and_current_cuts(
    metrics: DataFrame, saved_cuts: CutPoints
) -> DataFrame:
    """Return each customer's RFM score under both previously saved and current cut points."""
    current_scores = score_metrics(metrics).withColumnRenamed(
        "rfm_score", "fresh_score"
    )
    return apply_cut_points(current_scores, saved_cuts).select(
        "customer_id",
        "days_diff",
        "frequency",
        "total_price",
        F.col("rfm_score").alias("frozen_score"),
        "fresh_score",
    )


def _aggregate_period_totals(
    lines: DataFrame, periods: Mapping[str, Column]
) -> DataFrame:
    """Materialize one row per customer, with a struct of totals for each period."""

    def build_totals_struct(in_period: Column) -> Column:
        return F.struct(
            F.max(F.when(in_period, F.col("purchase_day"))).alias("last_day"),
            F.count(F.when(in_period, F.col("customer_id"))).alias("frequency"),
            sum_gross_amounts(F.when(in_period, F.col("gross"))).alias("spend"),
        )

    period_aggs = (
        build_totals_struct(in_period).alias(name)
        for name, in_period in periods.items()
    )
    return materialize(lines.groupBy("customer_id").agg(*period_aggs), "totals")


def _select_period_totals(totals: DataFrame, period: str) -> DataFrame:
    """Flatten the period's totals into columns, keeping customers with a line item in it."""
    return totals.select("*", f"{period}.*").filter(F.col("last_day").isNotNull())
