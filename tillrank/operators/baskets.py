"""Basket itemsets and frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.operators.joins import lookup_join
from tillrank.operators.lines import with_row_ids
from tillrank.session import get_shuffle_partitions
from tillrank.storage import materialize

_SLICE = 128


def build_basket_itemsets(purchases: DataFrame) -> DataFrame:
    """Materialize a table with a ``basket_id`` and the sorted, distinct ``names`` of each basket.

    Baskets with no product names are dropped.
    """
    names = F.sort_array(F.array_compact(F.array_distinct("product.name")))
    baskets = with_row_ids(purchases.select(names.alias("names")), "basket_id")
    return materialize(baskets.filter(F.array_size("names") > 0), "baskets")


def frequent_sets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets (sorted ``items``) with a ``baskets`` count of at least ``min_baskets``.

    Uses Apriori (Agrawal and Srikant, 1994): each pass extends the frequent itemsets by one
    frequent item. A pass counts with map-side aggregation, and reads only the baskets that
    contained a frequent itemset in the previous pass. MLlib's FP-growth would instead build one
    in-memory tree from all baskets that contain a product.
    """

    def count_frequent_itemsets(df: DataFrame) -> DataFrame:
        counts = df.groupBy("items").agg(F.sum("copies").alias("baskets"))
        return materialize(
            counts.filter(F.col("baskets") >= min_baskets), "frequent-sets"
        )

    basket_items = baskets.select("basket_id", F.explode("names").alias("name"))
    levels = [
        count_frequent_itemsets(
            basket_items.withColumns({"items": F.array("name"), "copies": F.lit(1)})
        )
    ]
    frequent_items = levels[0].select(F.col("items")[0].alias("name"))

    # A projected basket is a frequent prefix (``items``) in a group of identical baskets. Its suffix
    # (``rest``) lists the later items that keep the prefix frequent; any two form a candidate.
    projected_baskets = _merge_duplicate_baskets(
        lookup_join(basket_items, frequent_items, "name", "left_semi")
        .groupBy("basket_id")
        .agg(F.sort_array(F.collect_list("name")).alias("rest"))
        .withColumns({"items": F.array().cast("array<string>"), "copies": F.lit(1)})
    )
    while not projected_baskets.isEmpty():
        candidates = _generate_candidates(projected_baskets)
        levels.append(count_frequent_itemsets(candidates))
        prefix = F.slice("items", 1, F.array_size("items") - 1).alias("items")
        projected_baskets = _merge_duplicate_baskets(
            lookup_join(candidates, levels[-1], "items", "left_semi")
            .select("holder", "copies", prefix, F.element_at("items", -1).alias("name"))
            .groupBy("holder", "copies", "items")
            .agg(F.sort_array(F.collect_list("name")).alias("rest"))
        )
    return reduce(DataFrame.union, levels)


def _generate_candidates(projected_baskets: DataFrame) -> DataFrame:
    """Extend ``items`` with each pair from ``rest``, keeping the row's id and dropping ``rest``.

    Long suffixes are split into slices, and the slice pairs are spread over all shuffle partitions.
    """
    suffix_size = F.array_size("rest")
    base_cols = ["holder", "copies", "items"]
    short_suffixes = projected_baskets.filter(suffix_size <= _SLICE).withColumn(
        "seconds", F.col("rest")
    )
    sliced_suffixes = (
        projected_baskets.filter(suffix_size > _SLICE)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), suffix_size, F.lit(_SLICE)))
        )
        .withColumn(
            "second", F.explode(F.sequence("first", suffix_size, F.lit(_SLICE)))
        )
        .select(
            *base_cols,
            *(
                F.slice("rest", F.col(start_col), _SLICE)
                for start_col in ("first", "second")
            )
        )
        .toDF(*base_cols, "rest", "seconds")
        .repartition(
            get_shuffle_partitions(projected_baskets.sparkSession),
            "holder",
            "rest",
            "seconds",
        )
    )
    return (
        short_suffixes.unionByName(sliced_suffixes)
        .withColumn("first", F.explode("rest"))
        .withColumn("second", F.explode("seconds"))
        .filter("first < second")
        .select(
            *base_cols[:2], F.concat("items", F.array("first", "second")).alias("items")
        )
    )


def _merge_duplicate_baskets(projected_baskets: DataFrame) -> DataFrame:
    extendable = projected_baskets.filter(F.array_size("rest") >= 2)
    deduplicated = extendable.groupBy("items", "rest").agg(
        F.sum("copies").alias("copies")
    )
    return materialize(with_row_ids(deduplicated, "holder"), "holders")
