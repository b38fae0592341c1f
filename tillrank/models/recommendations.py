"""Product recommendations using item-to-item collaborative filtering.

Each purchased product contributes to its neighbours' scores, so no customer is scored against the
whole catalogue. Neighbours come from exact co-occurrence counts, which are tiled for long baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrank.operators.baskets import build_basket_itemsets
from tillrank.operators.cooccurrence import top_companions
from tillrank.operators.joins import fits_broadcast, lookup_join
from tillrank.operators.ordered import with_global_running_aggregates, top_k
from tillrank.operators.totals import drop_null_customers
from tillrank.session import estimate_num_partitions
from tillrank.storage import materialize

# Added to a product's sales when computing neighbour weights, to down-weight rare products.
_SHRINKAGE = 10


def recommend(
    purchases: DataFrame, suggestions: int = 10, min_weight: float = 0.02
) -> DataFrame:
    """Return the top ``suggestions`` products that each customer has not purchased.

    Two products co-occur when they are in the same basket, regardless of position. A neighbour's
    weight is the fraction of a product's sales in which they co-occur. Pairs seen only once or
    weighted below ``min_weight`` are dropped as noise. A candidate's score sums these weights over
    the customer's whole history. Purchased products are excluded before ranking. Popularity (number
    of buyers) breaks ties and backfills any remaining slots, so only a customer who has bought
    nearly everything gets fewer suggestions.
    """
    identified_purchases = drop_null_customers(purchases)
    baskets = build_basket_itemsets(identified_purchases)
    customer_products = _count_customer_products(
        identified_purchases, baskets.agg(F.sum(F.array_size("names"))).first()[0] or 0
    )
    catalogue = _build_catalogue(customer_products)
    product_lookup = catalogue.select("name", "product_no")

    neighbours = _with_neighbours(baskets, catalogue, min_weight)
    purchased_marker = F.struct(
        "product_no", F.lit(None).cast("double").alias("weight")
    )
    # Add ``suggestions`` bestsellers for a customer's first product, plus one more per product.
    # This leaves enough fallback candidates however many of them the customer has purchased.
    last_rank = F.col("place") + suggestions
    bestsellers = F.transform(
        F.sequence(F.when(F.col("place") == 1, 1).otherwise(last_rank), last_rank),
        lambda product_no: F.struct(
            product_no.alias("product_no"), F.lit(0.0).alias("weight")
        ),
    )
    candidates = F.concat(
        F.coalesce("neighbours", F.array()), F.array(purchased_marker), bestsellers
    )
    candidate_scores = (
        _join_neighbours(customer_products, neighbours, suggestions)
        .select("customer_id", "count", F.inline(candidates))
        .select(
            "customer_id",
            "product_no",
            (F.col("count") * F.col("weight")).alias("score"),
        )
    )

    # A purchased product is identified by its marker row, which has a null score.
    unpurchased = (
        candidate_scores.groupBy("customer_id", "product_no")
        .agg(F.sum("score").alias("score"), F.bool_or(F.isnull("score")).alias("owned"))
        .filter("NOT owned")
    )
    order_by = [F.desc("score"), "product_no"]
    top_candidates = top_k(
        unpurchased, ["customer_id"], order_by, suggestions, "suggestion_rank"
    )
    recommendations = lookup_join(
        top_candidates, product_lookup, "product_no", costly_rows=True
    )
    return recommendations.select("customer_id", "suggestion_rank", "name")


def _count_customer_products(purchases: DataFrame, num_lines: int) -> DataFrame:
    """Return the basket ``count`` per customer and product; ``num_lines`` is the sum of the counts.

    Repartition first: keys rarely repeat within a scan task, so map-side aggregation would hold
    nearly all of the task's input in memory.
    """
    name = F.explode(F.array_distinct("product.name")).alias("name")
    purchased_items = purchases.select("customer_id", name).filter(F.isnotnull("name"))
    repartitioned = purchased_items.repartition(
        estimate_num_partitions(purchases.sparkSession, num_lines),
        *purchased_items.columns
    )
    return materialize(
        repartitioned.groupBy(*purchased_items.columns).count(), "bought"
    )


def _join_neighbours(
    customer_products: DataFrame, neighbours: DataFrame, suggestions: int
) -> DataFrame:
    """Join each customer's products to their ``neighbours`` and add a 1-based index, ``place``.

    Each product explodes into many candidates, so partitions sized by input would be too large.
    Repartition by customer based on the estimated candidate count, so that the exploded rows need
    no further shuffle.
    """
    candidates_per_product = F.col("buyers") * (
        F.zeroifnull(F.array_size("neighbours")) + 2
    )
    num_candidates = neighbours.agg(F.sum(candidates_per_product)).first()[0] or 0
    num_candidates += (
        suggestions
        * customer_products.agg(F.approx_count_distinct("customer_id")).first()[0]
    )
    num_partitions = estimate_num_partitions(
        customer_products.sparkSession, num_candidates
    )
    if fits_broadcast(neighbours):
        joined = lookup_join(
            customer_products.repartition(num_partitions, "customer_id"),
            neighbours,
            "name",
        )
    else:
        joined = lookup_join(customer_products, neighbours, "name").repartition(
            num_partitions, "customer_id"
        )
    customer_window = Window.partitionBy("customer_id").orderBy("product_no")
    return joined.withColumn("place", F.row_number().over(customer_window))


def _build_catalogue(customer_products: DataFrame) -> DataFrame:
    """Compute each product's ``buyers``, ``sales`` and ``product_no`` (1 has the most buyers)."""
    products = customer_products.groupBy("name").agg(
        (-F.count("*")).alias("obscurity"), F.sum("count").alias("sales")
    )
    ranked = with_global_running_aggregates(
        products, ["obscurity", "name"], {"product_no": (F.sum, F.lit(1))}
    )
    buyers = (-F.col("obscurity")).alias("buyers")
    return materialize(
        ranked.select("name", buyers, "sales", "product_no"), "catalogue"
    )


def _with_neighbours(
    baskets: DataFrame, catalogue: DataFrame, min_weight: float
) -> DataFrame:
    """Add each product's weighted ``neighbours`` to the catalogue."""
    pairs = top_companions(baskets, k=None, min_baskets=2).withColumnRenamed(
        "companion", "other"
    )
    pairs = materialize(pairs, "pairs")
    weight = (F.col("baskets") / (F.col("sales") + _SHRINKAGE)).alias("weight")
    weighted_pairs = (
        lookup_join(pairs, catalogue, "name")
        .select("name", "other", weight)
        .filter(F.col("weight") >= min_weight)
    )
    neighbour_lists = (
        lookup_join(
            weighted_pairs,
            catalogue.select(F.col("name").alias("other"), "product_no"),
            "other",
        )
        .groupBy("name")
        .agg(F.collect_list(F.struct("product_no", "weight")).alias("neighbours"))
    )
    return materialize(
        catalogue.join(neighbour_lists, "name", "left").drop("sales"), "neighbours"
    )
