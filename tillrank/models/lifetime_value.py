"""Customer lifetime value from recency, frequency and spend.

Visits follow the BG/NBD model (Fader, Hardie and Lee, "Counting Your Customers the Easy Way",
2005): each customer has a purchase rate, gamma-distributed with ``r`` and ``alpha``, and a
probability of churning after each repeat visit, beta-distributed with ``a`` and ``b``. This variant
also allows churn after the first visit (Batislam, Denizel and Filiztekin, 2007), as is typical of
guest customers. Spend per visit follows the gamma-gamma model with ``p``, ``q`` and ``scale``
(Fader, Hardie and Lee, "RFM and CLV", 2005).
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.money import money_to_double, total_or_zero
from tillrank.models.history import aggregate_daily_purchases
from tillrank.models.likelihood import log_gamma, maximize_likelihood
from tillrank.rules import AS_OF
from tillrank.storage import materialize

# Sentinel that some point-of-sale systems write for an unknown date.
PLACEHOLDER_DATE = date(1970, 1, 1)


def predict_lifetime_values(
    lines: DataFrame,
    as_of: date = AS_OF,
    annual_discount: float = 0.1,
    placeholder_date: date | None = PLACEHOLDER_DATE,
) -> DataFrame:
    """Fit both models and predict lifetime value for each customer with a purchase by ``as_of``.

    Returns:
        The columns of :func:`summarize_visits`, plus ``active_probability``, the expected future
        ``discounted_visits``, the expected ``visit_value``, and the product of the last two,
        ``lifetime_value``.
    """
    summaries = materialize(
        summarize_visits(lines, as_of, placeholder_date), "summaries"
    )
    fitted_params = {**fit_visit_model(summaries), **fit_spend_model(summaries)}
    visits_if_active = _expected_visits_if_active(
        daily_discount=math.log1p(annual_discount) / 365
    )
    return (
        summaries.withColumns(
            {name: F.lit(value) for name, value in fitted_params.items()}
        )
        .withColumn("active_probability", 1 / (1 + F.exp(_churn_log_odds())))
        .withColumn("discounted_visits", F.col("active_probability") * visits_if_active)
        .withColumn("visit_value", _expected_visit_value())
        .withColumn("lifetime_value", F.col("discounted_visits") * F.col("visit_value"))
        .drop(*fitted_params)
    )


def summarize_visits(
    lines: DataFrame, as_of: date, placeholder_date: date | None
) -> DataFrame:
    """Aggregate the model inputs for each customer. A visit is a day with a purchase.

    ``days_known`` and ``days_diff`` are the days from the first and the last visit to ``as_of``.
    ``paid_visits`` counts the visits with a positive spend, and ``paid_spend`` sums that spend.

    Treating ``placeholder_date`` as a first visit would make a regular customer look inactive. Its
    spend is included, but it is used for tenure and recency only if the customer has no other date.
    """
    positive_spend = F.when(money_to_double("spend") > 0, F.col("spend"))
    day = F.col("purchase_day")
    valid_day = F.nullif(day, F.lit(placeholder_date).cast("date"))
    return (
        aggregate_daily_purchases(lines)
        .filter(day <= as_of)
        .groupBy("customer_id")
        .agg(
            F.greatest(F.count(valid_day) - 1, F.lit(0)).alias("repeat_visits"),
            F.datediff(F.lit(as_of), F.coalesce(F.min(valid_day), F.min(day))).alias(
                "days_known"
            ),
            F.datediff(F.lit(as_of), F.coalesce(F.max(valid_day), F.min(day))).alias(
                "days_diff"
            ),
            F.count(positive_spend).alias("paid_visits"),
            total_or_zero(positive_spend).alias("paid_spend"),
        )
    )


def fit_visit_model(summaries: DataFrame) -> dict[str, float]:
    """Fit ``r``, ``alpha``, ``a`` and ``b``, using one weighted row per distinct history."""
    history_counts = summaries.groupBy(
        "repeat_visits", "days_known", "days_diff"
    ).count()
    r, alpha, a, b, x = map(F.col, ("r", "alpha", "a", "b", "repeat_visits"))
    purchase_term = log_gamma(r + x) - log_gamma(r) + r * F.log(alpha)
    exposure_term = -(r + x) * F.log(alpha + F.col("days_known"))
    survival_term = (
        log_gamma(a + b)
        - log_gamma(b)
        + log_gamma(b + x + 1)
        - log_gamma(a + b + x + 1)
    )
    log_odds = _churn_log_odds()
    churn_term = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    log_likelihood = F.col("count") * (
        purchase_term + exposure_term + survival_term + churn_term
    )
    initial_params = {"r": 1.0, "alpha": 50.0, "a": 0.5, "b": 3.0}
    return maximize_likelihood(
        materialize(history_counts, "histories"), log_likelihood, initial_params
    )


def fit_spend_model(summaries: DataFrame) -> dict[str, float]:
    """Fit ``p``, ``scale`` and ``q_excess`` (q - 1, because a finite mean requires q > 1)."""
    paying_customers = summaries.filter(F.col("paid_visits") > 0)
    p, scale, visits, spend = map(F.col, ("p", "scale", "paid_visits", "paid_spend"))
    q, shape = F.col("q_excess") + 1, p * visits
    log_likelihood = (
        log_gamma(shape + q)
        - log_gamma(shape)
        - log_gamma(q)
        + q * F.log(scale)
        + shape * F.log(spend)
        - (shape + q) * F.log(scale + spend)
    )
    geometric_mean_spend = (
        paying_customers.agg(F.exp(F.avg(F.log(spend / visits)))).first()[0] or 1.0
    )
    initial_params = {"p": 2.0, "q_excess": 2.0, "scale": geometric_mean_spend}
    return maximize_likelihood(paying_customers, log_likelihood, initial_params)


def _churn_log_odds() -> Column:
    r, alpha, a, b, x = map(F.col, ("r", "alpha", "a", "b", "repeat_visits"))
    exposure = alpha + F.col("days_known")
    return F.log(a / (b + x)) + (r + x) * F.log(
        exposure / (exposure - F.col("days_diff"))
    )


def _expected_visit_value() -> Column:
    """Estimate spend per visit, shrunk to the population mean for customers with few visits."""
    p, scale, visits, spend = map(F.col, ("p", "scale", "paid_visits", "paid_spend"))
    return p * (scale + spend) / (p * visits + F.col("q_excess"))


def _expected_visits_if_active(daily_discount: float) -> Column:
    """Estimate discounted future visits from the customer's visit rate and dropout probability."""
    r, alpha, a, b, x = map(F.col, ("r", "alpha", "a", "b", "repeat_visits"))
    rate = (r + x) / (alpha + F.col("days_known"))
    dropout = a / (a + b + x + 1)
    return rate / (rate * dropout + daily_discount)
