"""Clean purchases so that duplicates, invalid dates and missing prices don't affect scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.money import sum_money, multiply_money
from tillrank.operators.lines import with_basket_metrics, with_purchase_day
from tillrank.rules import DEFAULT_RULES, ScoringRules


def validate_purchases(
    purchases: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Trim customer ids, deduplicate and tag each invalid purchase with a rejection ``reason``.

    Identical rows are merged. ``copies`` is the number of purchases they represent: 1 if they have
    a transaction id, and otherwise their row count, since they may be separate purchases.
    """
    trimmed = purchases.withColumn("customer_id", F.trim("customer_id"))
    copies = F.when(F.col("transaction_id").isNull(), F.count("*")).otherwise(1)
    deduplicated = trimmed.groupBy(*purchases.columns).agg(copies.alias("copies"))
    reason = (
        F.when(F.nullif(F.col("customer_id"), F.lit("")).isNull(), "no_customer")
        .when(F.col("purchase_day").isNull(), "bad_date")
        .when(F.col("purchase_day") > rules.as_of, "future_date")
        .when(F.col("basket_total").isNull(), "no_amount")
    )
    enriched = with_basket_metrics(with_purchase_day(deduplicated, rules.date_format))
    return enriched.withColumn("reason", reason)


def purchase_totals(validated_purchases: DataFrame) -> DataFrame:
    """Aggregate valid purchases per customer. ``frequency`` counts purchases, not items."""
    return (
        validated_purchases.filter(F.col("reason").isNull())
        .groupBy("customer_id")
        .agg(
            F.max("purchase_day").alias("last_day"),
            F.sum("copies").alias("frequency"),
            sum_money(multiply_money("basket_total", F.col("copies"))).alias("spend"),
        )
    )
