"""Product reports: price outliers and market basket analysis.

``baskets`` is the result of :func:`tillrank.operators.baskets.build_basket_itemsets`.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.operators.baskets import frequent_sets
from tillrank.operators.cooccurrence import top_companions
from tillrank.operators.joins import lookup_join
from tillrank.operators.quantiles import group_quantiles
from tillrank.storage import materialize


def find_price_outliers(lines: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return line items priced over ``factor`` times above or below the product's exact median."""
    price = F.col("price")
    median = F.col("median_price")
    valid_lines = lines.filter(
        F.col("name").isNotNull() & (price > 0) & (price < math.inf)
    )
    medians = group_quantiles(
        valid_lines, ["name"], "price", {"median_price": 0.5}, step=1e-4
    )
    return lookup_join(
        valid_lines, materialize(medians.select("name", median), "medians"), "name"
    ).filter((price > median * factor) | (price * factor < median))


def find_co_purchased_products(
    baskets: DataFrame, k: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return the top ``k`` co-purchased products for each product, by shared basket count.

    ``confidence`` is the share of the product's baskets that also contain ``companion``. ``lift``
    is the confidence divided by the support of ``companion`` across all baskets.
    """
    product_counts = (
        baskets.select(F.explode("names").alias("name")).groupBy("name").count()
    )
    product_counts = materialize(product_counts, "products")
    confidence = F.col("baskets") / F.col("with_name")
    companion_support = F.col("with_companion") / baskets.select(F.count("*")).scalar()
    pairs = top_companions(baskets, k, min_baskets).join(
        product_counts.toDF("name", "with_name"), "name"
    )
    companion_counts = product_counts.toDF("companion", "with_companion")
    return lookup_join(pairs, companion_counts, "companion", costly_rows=True).select(
        "name",
        "companion_rank",
        "companion",
        "baskets",
        confidence.alias("confidence"),
        (confidence / companion_support).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset is frequent if it appears in at least ``min_baskets`` baskets and its support is at
    least ``1 / support_denominator``. The relative threshold caps the number of frequent products
    at ``support_denominator`` times the mean basket size, regardless of the basket count or the
    maximum basket size.
    """
    basket_count = max(baskets.count(), 1)
    min_support_count = max(
        min_baskets, math.ceil(Fraction(basket_count, support_denominator))
    )
    itemsets = frequent_sets(baskets, min_support_count).filter(
        F.array_size("items") >= 2
    )
    return itemsets.select(
        F.array_join("items", " | ").alias("itemset"),
        F.array_size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )
