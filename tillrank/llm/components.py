"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.llm.corpus import materialize_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges from ``high`` to a smaller ``low``.

    The root is the component's smallest node, and has no output row. Neighbours are only aggregated
    to their minimum, never collected, and adaptive execution splits skewed keys when that minimum
    is joined back.
    """
    while True:
        edges = materialize_stage(edges.distinct(), "links")
        endpoints = F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("lower")),
            F.struct(
                F.col("low").alias("node"), F.lit(None).cast("long").alias("lower")
            ),
        )
        nodes = materialize_stage(
            edges.select(F.inline(endpoints))
            .groupBy("node")
            .agg(F.min("lower").alias("root"), F.count("*").alias("degree"))
            .filter(F.isnotnull("root")),
            "nodes",
        )
        # Converged to a star forest once every node with a smaller neighbour has degree 1.
        if (nodes.agg(F.max("degree")).first()[0] or 1) == 1:
            return nodes.select("node", "root")

        min_neighbours = nodes.select(F.col("node").alias("low"), "root")
        large_star = edges.join(min_neighbours, "low", "left").select(
            "high", F.coalesce("root", "low").alias("low")
        )
        small_star = large_star.join(
            large_star.groupBy("high").agg(F.min("low").alias("root")), "high"
        )
        new_high = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = small_star.select(new_high.alias("high"), F.col("root").alias("low"))
