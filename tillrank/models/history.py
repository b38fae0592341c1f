"""Point-in-time customer features and labels for the models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.money import sum_gross_amounts, total
from tillrank.operators.lines import filter_by_date
from tillrank.operators.totals import drop_null_customers

# Feature lookback windows, in days.
RECENT_DAYS = (30, 90, 180, 365)


def aggregate_daily_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate the line count (``lines``) and ``spend`` per customer and purchase day."""
    return (
        filter_by_date(drop_null_customers(lines))
        .groupBy("customer_id", "purchase_day")
        .agg(
            F.count("*").alias("lines"),
            sum_gross_amounts(F.col("gross")).alias("spend"),
        )
    )


def build_customer_histories(
    lines: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build features and labels per ``cutoff`` for each customer with a purchase by that date.

    The labels ``bought_again`` and ``later_spend`` cover the ``horizon_days`` days after the
    cutoff. Every other column depends only on purchases up to the cutoff.
    """
    age_days = F.datediff("cutoff", "purchase_day")
    in_history = age_days >= 0
    in_horizon = age_days.between(-horizon_days, -1)
    recent_visits = (
        F.count_if(in_history & (age_days < days)).alias(f"visits_{days}")
        for days in RECENT_DAYS
    )
    return (
        aggregate_daily_purchases(lines)
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(in_history, age_days)).alias("days_diff"),
            F.max(F.when(in_history, age_days)).alias("tenure"),
            F.sum(F.when(in_history, F.col("lines"))).alias("frequency"),
            total(F.when(in_history, F.col("spend"))).alias("total_price"),
            F.count_if(in_history).alias("visits"),
            *recent_visits,
            F.bool_or(in_horizon).alias("bought_again"),
            total(F.when(in_horizon, F.col("spend"))).alias("later_spend"),
        )
        .filter(F.col("visits") > 0)
    )


def feature_vector() -> Column:
    """Build the feature vector from the columns of :func:`build_customer_histories`."""
    recency = F.col("days_diff")
    visits = F.col("visits")
    tenure = F.col("tenure")
    # Visits missed at the customer's usual purchase rate, which is a churn signal.
    missed_visits = recency * (visits - 1) / (tenure - recency + RECENT_DAYS[0])
    features = [
        recency,
        tenure,
        visits,
        missed_visits,
        F.col("frequency") / visits,
        clip_spend("total_price") / visits,
        *(F.col(f"visits_{days}") for days in RECENT_DAYS),
    ]
    return array_to_vector(
        F.array(*map(F.log1p, features), (visits == 1).cast("double"))
    )


def clip_spend(spend_col: str) -> Column:
    """Replace negative spend (refunds) and nulls with zero."""
    return F.greatest(spend_col, F.lit(0.0))
