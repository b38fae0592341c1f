"""Customer clustering, forecasts and product recommendations.

Forecasts use a cutoff 90 days before the as-of date so they can be compared with actual outcomes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillrank.models.clusters import cluster_customers
from tillrank.models.history import clip_spend
from tillrank.models.lifetime_value import predict_lifetime_values
from tillrank.models.outlook import predict_future_spend, predict_repeat_probability
from tillrank.models.recommendations import recommend
from tillrank.operators.lines import filter_by_date, with_purchase_day
from tillrank.operators.scoring import METRICS
from tillrank.plans.inputs import purchase_lines, purchase_metrics
from tillrank.rules import AS_OF, HORIZON_DAYS
from tillrank.sources.tables import read_table

CUTOFF = AS_OF - timedelta(HORIZON_DAYS)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    clustered = cluster_customers(purchase_metrics(spark, data_dir))
    return clustered.select("customer_id", *METRICS, "cluster_no")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted 90-day repeat purchase probability and actual outcome."""
    predictions = predict_repeat_probability(purchase_lines(spark, data_dir), CUTOFF)
    return predictions.select("customer_id", *METRICS, "bought_again", "probability")


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the 90 days after the cutoff."""
    return predict_future_spend(purchase_lines(spark, data_dir), CUTOFF).select(
        "customer_id",
        clip_spend("total_price").alias("past_spend"),
        clip_spend("later_spend").alias("actual_spend"),
        "predicted_spend",
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer that they had not purchased as of the cutoff."""
    purchases = with_purchase_day(read_table(spark, data_dir, "purchases"))
    return recommend(filter_by_date(purchases, last=CUTOFF))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each customer is currently active, and their discounted future value."""
    return predict_lifetime_values(purchase_lines(spark, data_dir))
