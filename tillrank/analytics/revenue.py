"""Revenue, basket values and active customers over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.dates import format_year_month
from tillrank.functions.money import (
    money_to_double,
    sum_money,
    sum_gross_amounts,
    total,
)
from tillrank.operators.lines import with_basket_metrics, with_purchase_day
from tillrank.rules import DATE_FORMAT

DAILY_SKETCHES_SCHEMA = "purchase_day date, purchase_count bigint, buyers binary"

BASKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def compute_revenue_by_period(lines: DataFrame) -> DataFrame:
    """Roll up purchases, items, revenue and exact distinct buyers by day, month, year and overall.

    Purchases without a valid date are grouped under ``undated``. Each buyer is counted on their
    first purchase day in a period, which makes the distinct count additive across days like the
    other metrics. The window that finds those days has at most one row per day in each partition,
    which bounds its size.
    """
    count_aggs = [
        F.sum(name).alias(name) for name in ("purchase_count", "line_count", "units")
    ]
    customer_daily_totals = lines.groupBy("customer_id", "purchase_day").agg(
        F.count_if(F.col("item_no") == 1).alias("purchase_count"),
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        sum_gross_amounts(F.col("gross")).alias("spend"),
    )

    # Map each grain to the day's period label, or null if the grain doesn't apply.
    day = F.col("purchase_day").cast("string")
    period_labels = {
        "day": day,
        "month": F.substring(day, 1, 7),
        "year": F.substring(day, 1, 4),
        "undated": F.when(day.isNull(), "undated"),
        "all": F.lit("all"),
    }
    customer_window = Window.partitionBy("customer_id").orderBy("purchase_day")
    first_day_flags = {
        f"buyers_{grain}": F.isnotnull("customer_id")
        & ~label.eqNullSafe(F.lag(label).over(customer_window))
        for grain, label in period_labels.items()
    }
    daily_totals = (
        customer_daily_totals.withColumns(first_day_flags)
        .groupBy("purchase_day")
        .agg(
            *count_aggs,
            sum_money("spend").alias("spend"),
            *(F.count_if(c).alias(c) for c in first_day_flags),
        )
    )

    period_structs = (
        F.struct(
            F.lit(grain).alias("grain"),
            label.alias("period_name"),
            F.col(f"buyers_{grain}").alias("buyers"),
        )
        for grain, label in period_labels.items()
    )
    return (
        daily_totals.select("*", F.inline(F.array(*period_structs)))
        .dropna(subset="period_name")
        .groupBy("grain", "period_name")
        .agg(
            *count_aggs,
            total("spend").alias("revenue"),
            F.sum("buyers").alias("customers"),
        )
    )


def estimate_basket_quantiles(
    purchases: DataFrame, date_format: str = DATE_FORMAT, accuracy: int = 1000
) -> DataFrame:
    """Estimate basket value quantiles per month and overall (``all``).

    The relative rank error is ``1 / accuracy``.
    """
    baskets = with_basket_metrics(with_purchase_day(purchases, date_format)).select(
        money_to_double("basket_total").alias("value"),
        F.explode(
            F.when(
                F.col("purchase_day").isNotNull(),
                F.array(format_year_month(F.col("purchase_day")), F.lit("all")),
            )
        ).alias("purchase_month"),
    )
    quantiles = F.percentile_approx("value", list(BASKET_QUANTILES.values()), accuracy)
    return (
        baskets.groupBy("purchase_month")
        .agg(
            F.count("value").alias("baskets"),
            F.min("value").alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(BASKET_QUANTILES)),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("baskets") > 0)
    )


def build_daily_sketches(visits: DataFrame, precision: int = 14) -> DataFrame:
    """Build daily purchase counts and buyer HyperLogLog sketches with ``2**precision`` buckets."""
    # Hash the IDs first, because the sketch ignores empty strings.
    return visits.groupBy("purchase_day").agg(
        F.count("*").alias("purchase_count"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), precision).alias("buyers"),
    )


def estimate_active_customers(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Estimate rolling distinct buyers from daily sketches, for each window size in days.

    A naive one-year window would need 365 sketch merges per day. Instead, dates are split into
    blocks of the window size. Each window is then a suffix of one block plus a prefix of the next,
    and one cumulative union in each direction yields all prefixes and suffixes.
    """
    day = F.unix_date("purchase_day")
    window_size = F.col("span")

    def make_scan_entry(
        position: Column, direction: int, sketch: Column | None, is_output: bool
    ) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.floor(position / window_size).alias("stretch"),
            (position * direction).alias("position"),
            F.lit(sketch).cast("binary").alias("sketch"),
            F.lit(is_output).alias("answers"),
        )

    scan_entries = F.array(
        make_scan_entry(day, 1, F.col("buyers"), is_output=True),
        make_scan_entry(day, -1, F.col("buyers"), is_output=False),
        make_scan_entry(day - window_size + 1, -1, None, is_output=True),
    )
    cumulative_window = Window.partitionBy("span", "direction", "stretch").orderBy(
        "position"
    )
    partial_sketches = (
        sketches.withColumn("span", F.explode(F.lit(list(window_sizes))))
        .select("purchase_day", "purchase_count", "span", F.inline(scan_entries))
        .withColumn("sketch", F.hll_union_agg("sketch", True).over(cumulative_window))
        .filter("answers")
    )
    return partial_sketches.groupBy("purchase_day", "purchase_count").agg(
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(window_size == n, F.col("sketch")), True)
            ).alias(f"active_{n}d")
            for n in window_sizes
        )
    )
