"""Per-customer totals and the metrics derived from them.

Totals (``last_day``, ``frequency``, ``spend``) are a maximum, a count and a sum. They are partially
aggregated before the shuffle, so even a heavily skewed customer shuffles only one row per task.
Totals from separate inputs can also be merged without rereading those inputs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import midnight_utc, utc_day
from tillrank.functions.money import (
    money_to_double,
    sum_money,
    sum_gross_amounts,
    unrounded_sum,
)
from tillrank.operators.joins import lookup_join
from tillrank.rules import AS_OF


def customer_totals(
    lines: DataFrame,
    by: Sequence[str] = (),
    *,
    counted: str = "customer_id",
    rounded: bool = True,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate line items per customer within each population defined by ``by``.

    Args:
        counted: The column whose non-null values are counted for ``frequency``. Lines with a null
            customer id form one group, whose frequency is therefore 0 by default.
        rounded: Whether each line is rounded to cents before it is added to ``spend``.
        more: Additional aggregates to compute in the same pass.
    """
    if rounded:
        spend = sum_gross_amounts(F.col("gross"))
    else:
        spend = unrounded_sum(F.col("quantity"), F.col("price"))
    return lines.groupBy(*by, "customer_id").agg(
        F.max("purchase_day").alias("last_day"),
        F.count(counted).alias("frequency"),
        spend.alias("spend"),
        *more,
    )


def order_totals(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Compute customer totals from normalized order, line item and product tables.

    Line items are aggregated per order before the join to ``orders``, so large orders don't skew it.
    """
    priced_lines = lookup_join(
        lineitem, part.withColumnRenamed("p_partkey", "l_partkey"), "l_partkey"
    )
    per_order = priced_lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("lines"),
        sum_gross_amounts(F.col("l_quantity") * F.col("p_retailprice")).alias("spend"),
    )
    return merge_totals(
        per_order.join(orders, "o_orderkey").select(
            F.col("o_custkey").cast("string").alias("customer_id"),
            utc_day("o_orderdate").alias("last_day"),
            F.when(F.isnull("o_custkey"), 0)
            .otherwise(F.col("lines"))
            .alias("frequency"),
            "spend",
        )
    )


def merge_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial totals into one row per customer within each ``by`` group."""
    return totals.groupBy(*by, "customer_id").agg(
        F.max("last_day").alias("last_day"),
        F.sum("frequency").alias("frequency"),
        sum_money("spend").alias("spend"),
    )


def with_metrics(totals: DataFrame, as_of: date | Column = AS_OF) -> DataFrame:
    """Add ``purchase_date``, ``days_diff`` (negative after ``as_of``) and ``total_price``."""
    return totals.withColumns(
        {
            "purchase_date": midnight_utc("last_day"),
            "days_diff": F.datediff(F.lit(as_of), "last_day"),
            "total_price": money_to_double("spend"),
        }
    )


def drop_null_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id``. An empty string is treated as a valid id."""
    return df.filter(F.col("customer_id").isNotNull())
