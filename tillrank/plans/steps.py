"""Individual scoring steps, for debugging how a customer's RFM code was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.functions.dates import midnight_utc
from tillrank.functions.money import money_to_double
from tillrank.functions.scores import SCORE_DIGIT_COLUMNS, rfm_code
from tillrank.operators.joins import join_on_customer
from tillrank.operators.lines import with_row_ids
from tillrank.operators.scoring import METRICS, score_metrics
from tillrank.operators.totals import customer_totals, drop_null_customers, with_metrics
from tillrank.plans.inputs import purchase_lines, purchase_metrics
from tillrank.sources.tables import read_table


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase a unique row ID, as source transaction IDs can be null or duplicated."""
    return with_row_ids(
        read_table(spark, data_dir, "purchases").select(
            "transaction_id",
            "customer_id",
            "purchase_date",
            F.array_size("product.quantity").alias("item_count"),
        )
    )


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase line items with their transaction ID, parsed date and rounded amount."""
    return purchase_lines(spark, data_dir, names=True).select(
        "transaction_id",
        "item_no",
        "name",
        "price",
        "quantity",
        "customer_id",
        midnight_utc("purchase_day").alias("purchase_date"),
        money_to_double("amount").alias("amount"),
    )


def customer_monetary_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend without rounding line amounts to cents."""
    lines = drop_null_customers(purchase_lines(spark, data_dir))
    return with_metrics(customer_totals(lines, rounded=False)).select(
        "customer_id", "total_price"
    )


def customer_frequency_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's line items that have a non-null transaction ID."""
    lines = drop_null_customers(purchase_lines(spark, data_dir))
    return customer_totals(lines, counted="transaction_id").select(
        "customer_id", "frequency"
    )


def score_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's days since last purchase from 4 (most recent) to 1 (least recent)."""
    return score_metrics(
        purchase_metrics(spark, data_dir).select("customer_id", "days_diff")
    )


def score_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's line item count from 1 (lowest) to 4 (highest)."""
    return score_metrics(
        purchase_metrics(spark, data_dir).select("customer_id", "frequency")
    )


def score_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's spend from 1 (lowest) to 4 (highest)."""
    return score_metrics(
        purchase_metrics(spark, data_dir).select("customer_id", "total_price")
    )


def join_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three separately scored metrics on customer ID and add the combined RFM code."""
    metrics = purchase_metrics(spark, data_dir)
    scored_dfs = [
        score_metrics(metrics.select("customer_id", metric)) for metric in METRICS
    ]
    rfm_score = rfm_code().alias("rfm_score")
    return join_on_customer(scored_dfs).select(
        "customer_id", *METRICS, *SCORE_DIGIT_COLUMNS, rfm_score
    )
