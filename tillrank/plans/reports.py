"""Reports on segments, customers, revenue and products."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import customers, products, revenue, segments
from tillrank.operators.baskets import build_basket_itemsets
from tillrank.operators.lines import extract_visits
from tillrank.plans.inputs import purchase_lines, purchase_metrics, scored_customers
from tillrank.sinks.exports import overwrite_export
from tillrank.sinks.tables import SnapshotTable
from tillrank.sources.tables import read_table
from tillrank.storage import new_scratch_folder


def rfm_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, line items and spend over a cube of the three RFM scores."""
    return segments.build_segment_cube(scored_customers(spark, data_dir))


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each RFM segment."""
    return segments.get_top_spenders(scored_customers(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by buyer count in each RFM segment, with their lift."""
    lines = purchase_lines(spark, data_dir, names=True)
    return segments.get_top_products(scored_customers(spark, data_dir), lines)


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lapsed top spenders for a win-back campaign."""
    lines = purchase_lines(spark, data_dir, names=True)
    audience = segments.find_lapsed_top_spenders(
        scored_customers(spark, data_dir), lines
    )
    return overwrite_export(audience, new_scratch_folder(spark, "audience"))


def segment_control_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored customers, flagging a random 10% of each segment as a control group."""
    assignments = segments.with_control_group(scored_customers(spark, data_dir))
    return assignments.select("customer_id", "rfm_score", "total_price", "in_control")


def metric_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact percentile rank on each metric."""
    return customers.compute_percentile_ranks(purchase_metrics(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total spend from the top N% of customers, for N from 1 to 100."""
    return customers.compute_spend_concentration(purchase_metrics(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(purchase_lines(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between each customer's purchases and flag overdue customers."""
    return customers.purchase_gaps(
        extract_visits(read_table(spark, data_dir, "purchases"))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, items, buyers and revenue by day, month and year, with a grand total."""
    return revenue.compute_revenue_by_period(purchase_lines(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of basket value, per month and overall."""
    return revenue.estimate_basket_quantiles(read_table(spark, data_dir, "purchases"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-, 30- and 365-day active customers from stored sketches."""
    sketches = SnapshotTable(
        new_scratch_folder(spark, "sketches"), revenue.DAILY_SKETCHES_SCHEMA
    )
    sketches.replace(
        revenue.build_daily_sketches(
            extract_visits(read_table(spark, data_dir, "purchases"))
        )
    )
    return revenue.estimate_active_customers(sketches.read())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose price is an outlier relative to the product's median price."""
    output_columns = (
        "transaction_id",
        "item_no",
        "customer_id",
        "name",
        "price",
        "quantity",
    )
    lines = purchase_lines(spark, data_dir, names=True).select(*output_columns)
    return products.find_price_outliers(lines).select(*output_columns, "median_price")


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five products most often co-purchased with each product."""
    return products.find_co_purchased_products(
        build_basket_itemsets(read_table(spark, data_dir, "purchases"))
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets after deduplicating purchase rows."""
    purchases = read_table(spark, data_dir, "purchases").distinct()
    return products.find_frequent_itemsets(build_basket_itemsets(purchases))
