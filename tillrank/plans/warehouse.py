"""Warehouse maintenance plans: loading the sales mart and enforcing data retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.functions.dates import parse_day
from tillrank.jobs.retention import RETENTION_DAYS, RETENTION_TABLES, CustomerRecords
from tillrank.jobs.sales_mart import SalesMart
from tillrank.rules import AS_OF, ScoringRules
from tillrank.sources.tables import read_table
from tillrank.storage import new_scratch_folder

FIRST_LOAD_THROUGH = date(2024, 5, 28)


def load_sales_mart(
    spark: SparkSession, data_dir: str, first_load_through: date = FIRST_LOAD_THROUGH
) -> DataFrame:
    """Load a new mart in two batches split by date and return its facts joined to their dimensions."""
    purchases = read_table(spark, data_dir, "purchases")
    in_first_load = (
        parse_day(F.col("purchase_date")) <= first_load_through
    ).eqNullSafe(True)
    mart = SalesMart(new_scratch_folder(spark, "sales-mart"))
    mart.load(purchases.filter(in_first_load), 1)
    mart.load(purchases.filter(~in_first_load), 2)
    return mart.read()


def purge_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Purge lapsed customers and return the before and after row counts per table and customer."""
    store = CustomerRecords(new_scratch_folder(spark, "records"), ScoringRules(as_of))
    store.start_from(
        {name: read_table(spark, data_dir, name) for name in RETENTION_TABLES}
    )
    return store.purge(
        read_table(spark, data_dir, "topic_messages"), retention_days
    ).report
