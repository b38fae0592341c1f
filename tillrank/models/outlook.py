"""Predict each customer's near-term repeat purchase probability and spend.

The models train on the latest fully observed period: features as of one horizon before the cutoff,
and labels from then until the cutoff. No data after the cutoff leaks into the predictions, so they
can be evaluated against the later purchases returned alongside them. An unrepresentative training
period, such as one with a big sale, biases the predictions.
"""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.models.history import clip_spend, feature_vector, build_customer_histories
from tillrank.rules import HORIZON_DAYS
from tillrank.storage import materialize


def predict_repeat_probability(
    lines: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's history with the ``probability`` of a purchase within the horizon."""
    train_df, scoring_df = _build_train_and_scoring_sets(lines, cutoff, horizon_days)
    return _fit_predict_glm(
        train_df, F.col("bought_again"), "binomial", scoring_df, "probability"
    )


def predict_future_spend(
    lines: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's history with their ``predicted_spend`` over the horizon.

    Spend is zero-inflated and heavy-tailed, so purchase probability and buyers' log spend are
    modelled separately. The expectation is taken on the log scale and transformed back. This gives
    a typical spend that is suitable for ranking customers, but its sum underestimates revenue.
    """
    train_df, scoring_df = _build_train_and_scoring_sets(lines, cutoff, horizon_days)
    scoring_df = _fit_predict_glm(
        train_df, F.col("bought_again"), "binomial", scoring_df, "probability"
    )
    log_spend = F.log1p(clip_spend("later_spend"))
    scoring_df = _fit_predict_glm(
        train_df.filter("bought_again"), log_spend, "gaussian", scoring_df, "log_spend"
    )
    expected_log_spend = F.col("probability") * F.col("log_spend")
    return scoring_df.withColumn("predicted_spend", F.expm1(expected_log_spend)).drop(
        "log_spend"
    )


def _build_train_and_scoring_sets(
    lines: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    train_cutoff = cutoff - timedelta(horizon_days)
    histories = materialize(
        build_customer_histories(lines, [train_cutoff, cutoff], horizon_days),
        "histories",
    )
    return histories.filter(F.col("cutoff") == train_cutoff), histories.filter(
        F.col("cutoff") == cutoff
    )


def _fit_predict_glm(
    train_df: DataFrame,
    label: Column,
    family: str,
    scoring_df: DataFrame,
    prediction_col: str,
) -> DataFrame:
    """Fit a generalized linear model and add its predictions, clipped to the label range."""
    examples = train_df.select(
        feature_vector().alias("features"), label.cast("double").alias("label")
    )
    num_examples, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn(prediction_col, F.lit(min_label or 0.0))

    # Regularization has the weight of one example, which keeps the fit defined on tiny datasets.
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / num_examples, tol=1e-3, predictionCol=prediction_col
    ).fit(examples)
    predictions = model.transform(
        scoring_df.withColumn("features", feature_vector())
    ).drop("features")
    return predictions.withColumn(
        prediction_col,
        F.greatest(F.lit(min_label), F.least(F.lit(max_label), prediction_col)),
    )
