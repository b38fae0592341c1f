"""Reports on segments: groups of customers with the same RFM score, of which there are at most 64.

``scored`` is the result of :func:`tillrank.operators.scoring.score_lines`. Segment sizes can be
heavily skewed, so this module never sorts or collects an entire segment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.money import money_to_double, sum_gross_amounts, total
from tillrank.functions.ranks import ceil_share
from tillrank.functions.scores import SCORE_DIGIT_COLUMNS
from tillrank.operators.joins import lookup_join
from tillrank.operators.ordered import with_running_aggregates, top_k
from tillrank.operators.quantiles import group_quantiles
from tillrank.storage import materialize


def build_segment_cube(scored: DataFrame) -> DataFrame:
    """Build a cube of metrics over the R, F and M scores. Rolled-up dimensions are shown as 0."""
    cube = (
        scored.cube(*SCORE_DIGIT_COLUMNS)
        .agg(
            F.count("*").alias("customers"),
            F.sum("frequency").alias("line_count"),
            total("spend").alias("total_price"),
            F.avg("days_diff").alias("mean_days"),
        )
        .fillna(0, SCORE_DIGIT_COLUMNS)
    )
    exploded = scored.select(*SCORE_DIGIT_COLUMNS, "total_price")
    for score_col in SCORE_DIGIT_COLUMNS:
        exploded = exploded.withColumn(
            score_col, F.explode(F.array(score_col, F.lit(0)))
        )
    medians = group_quantiles(
        exploded,
        SCORE_DIGIT_COLUMNS,
        "total_price",
        {"median_spend": 0.5},
        few_groups=True,
    )

    # A global window is safe with at most 125 rows. The maximum count is the grand total.
    share = F.col("customers") / F.max("customers").over(Window.partitionBy())
    return cube.join(F.broadcast(medians), list(SCORE_DIGIT_COLUMNS), "left").select(
        *SCORE_DIGIT_COLUMNS,
        "customers",
        share.alias("customer_share"),
        "line_count",
        "total_price",
        "mean_days",
        "median_spend",
    )


def get_top_spenders(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend in each segment, excluding null totals."""
    spenders = scored.filter(F.col("total_price").isNotNull())
    top_spenders = top_k(
        spenders, ["rfm_score"], [F.desc("total_price"), "customer_id"], k, "spend_rank"
    )
    return top_spenders.join(_count_segment_customers(spenders), "rfm_score").select(
        "rfm_score",
        "spend_rank",
        "customer_id",
        "purchase_date",
        "total_price",
        "segment_customers",
    )


def get_top_products(scored: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by buyer count in each segment.

    ``lift`` is the share of the segment that bought a product divided by the share of all
    customers who did.
    """
    customer_segments = scored.select("customer_id", "rfm_score")
    segment_products = materialize(
        _aggregate_product_spend(lines)
        .join(customer_segments, "customer_id")
        .groupBy("rfm_score", "name")
        .agg(F.count("*").alias("buyers"), total("product_spend").alias("revenue")),
        "segment-products",
    )
    buyer_counts = segment_products.groupBy("name").agg(
        F.sum("buyers").alias("all_buyers")
    )
    segment_share = F.col("buyers") / F.col("segment_customers")
    overall_share = F.col("all_buyers") / scored.select(F.count("*")).scalar()
    return (
        top_k(
            segment_products,
            ["rfm_score"],
            [F.desc("buyers"), "name"],
            k,
            "product_rank",
        )
        .join(_count_segment_customers(scored), "rfm_score")
        .join(buyer_counts, "name")
        .withColumn("lift", segment_share / overall_share)
        .select("rfm_score", "product_rank", "name", "buyers", "revenue", "lift")
    )


def find_lapsed_top_spenders(
    scored: DataFrame,
    lines: DataFrame,
    monetary_scores: Sequence[int] = (4,),
    recency_scores: Sequence[int] = (1, 2),
) -> DataFrame:
    """Return lapsed high-value customers, each with their top product by spend.

    Customers with a null total or date are excluded because their scores only reflect missing data.
    """
    audience = materialize(
        scored.dropna(subset=["total_price", "purchase_date"])
        .filter(F.col("monetary_score").isin(*monetary_scores))
        .filter(F.col("recency_score").isin(*recency_scores)),
        "audience",
    )
    product_lines = lines.select("customer_id", "name", "gross")
    audience_lines = lookup_join(
        product_lines, audience.select("customer_id"), "customer_id", "left_semi"
    )
    product_spend = _aggregate_product_spend(audience_lines).dropna(
        subset="product_spend"
    )
    product_spend = product_spend.withColumn(
        "product_spend", money_to_double("product_spend")
    )
    top_products = top_k(
        product_spend, ["customer_id"], [F.desc("product_spend"), "name"], 1, "rank"
    )
    return audience.join(top_products, "customer_id", "left").select(
        "customer_id",
        "rfm_score",
        "days_diff",
        "total_price",
        F.col("name").alias("top_product"),
        F.col("product_spend").alias("top_product_spend"),
    )


def with_control_group(
    scored: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``in_control``, true for exactly ``ceil(share * n)`` of a segment's n customers.

    Customers with the lowest hash of seed and ID are selected, so the stratified sample is unbiased
    and independent of row order and cluster size.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    sampling_hash = F.xxhash64(F.lit(seed), "customer_id")
    ranked = with_running_aggregates(
        scored,
        ["rfm_score"],
        F.struct(sampling_hash, "customer_id"),
        {"position": (F.sum, F.lit(1))},
        block=F.shiftright(sampling_hash, 54),
        overall=True,
    )
    in_control = F.col("position") <= ceil_share(F.col("position_overall"), share)
    return ranked.select(*scored.columns, in_control.alias("in_control"))


def _count_segment_customers(scored: DataFrame) -> DataFrame:
    """Count customers per segment. The result has at most 64 rows, so it is safe to broadcast."""
    return F.broadcast(
        scored.groupBy("rfm_score").agg(F.count("*").alias("segment_customers"))
    )


def _aggregate_product_spend(lines: DataFrame) -> DataFrame:
    """Sum spend by customer and product, so the product count bounds the rows per customer."""
    return (
        lines.dropna(subset=["customer_id", "name"])
        .groupBy("customer_id", "name")
        .agg(sum_gross_amounts(F.col("gross")).alias("product_spend"))
    )
