"""Customer reports: percentile ranks, spend concentration, cohort retention and purchase gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.money import (
    money_to_double,
    make_money,
    plus,
    sum_gross_amounts,
    multiply_money,
    total,
)
from tillrank.functions.ranks import get_range_bucket, integer_divide
from tillrank.operators.joins import lookup_join
from tillrank.operators.lines import filter_by_date
from tillrank.operators.ordered import with_running_aggregates
from tillrank.operators.totals import drop_null_customers
from tillrank.rules import AS_OF
from tillrank.storage import materialize


def compute_percentile_ranks(metrics: DataFrame) -> DataFrame:
    """Compute, per customer and metric, the exact share of customers who rank the same or lower.

    Ranks are computed over distinct values, so tied customers need only one row.
    """
    ranking_metrics = drop_null_customers(metrics).select(
        "customer_id",
        (-F.col("days_diff")).cast("double").alias("recency"),
        F.col("frequency").cast("double"),
        F.col("total_price").alias("monetary"),
    )
    metric_names = ranking_metrics.columns[1:]
    unpivoted = ranking_metrics.unpivot("customer_id", metric_names, "metric", "merit")
    value_counts = unpivoted.dropna(subset="merit").groupBy("metric", "merit").count()
    ranked = with_running_aggregates(
        value_counts,
        ["metric"],
        F.col("merit"),
        {"rank": (F.sum, F.col("count"))},
        overall=True,
    )
    join_key = F.struct("metric", "merit").alias("key")
    percentiles = ranked.select(
        join_key, (F.col("rank") / F.col("rank_overall")).alias("share")
    )
    return (
        lookup_join(
            unpivoted.select("customer_id", join_key),
            materialize(percentiles, "shares"),
            "key",
            "left",
        )
        .groupBy("customer_id")
        .pivot("key.metric", metric_names)
        .max("share")
        .withColumnsRenamed({name: f"{name}_pct" for name in metric_names})
    )


def compute_spend_concentration(totals: DataFrame) -> DataFrame:
    """Compute cumulative spend for the top 1, 2, ... 100 percent of customers with positive spend.

    Customers with equal spend occupy a contiguous range of ranks. Each range emits a row for every
    percentage whose cutoff rank falls within it.
    """
    spend = money_to_double("spend")
    tie_count = F.col("count")
    spend_aggs = {
        field: (F.sum, multiply_money("spend", tie_count)[field])
        for field in ("exact", "excess")
    }
    rank_ranges = with_running_aggregates(
        drop_null_customers(totals).filter(spend > 0).groupBy("spend").count(),
        [],
        F.struct(-spend, -F.col("spend.exact")),
        {"rank": (F.sum, tie_count), **spend_aggs},
        block=get_range_bucket(-spend),
        overall=True,
    )
    rank = F.col("rank")
    total_customers = F.col("rank_overall")
    first_percent = integer_divide((rank - tie_count) * 100, total_customers) + 1
    last_percent = integer_divide(rank * 100, total_customers)
    cutoff_rank = integer_divide(F.col("top_percent") * total_customers + 99, 100)
    cumulative_spend = money_to_double(
        plus(
            make_money(*map(F.col, spend_aggs)),
            multiply_money("spend", cutoff_rank - rank),
        )
    )
    total_spend = money_to_double(
        make_money(*(F.col(f"{field}_overall") for field in spend_aggs))
    )
    return (
        rank_ranges.filter(first_percent <= last_percent)
        .withColumn("top_percent", F.explode(F.sequence(first_percent, last_percent)))
        .select(
            F.col("top_percent").cast("int"),
            cutoff_rank.alias("customers"),
            cumulative_spend.alias("spend"),
            (cumulative_spend / total_spend).alias("spend_share"),
            spend.alias("min_spend"),
        )
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Lines are aggregated by month first, so the number of months bounds each window partition.
    """
    monthly_spend = (
        filter_by_date(drop_null_customers(lines))
        .groupBy("customer_id", F.trunc("purchase_day", "month").alias("month"))
        .agg(sum_gross_amounts(F.col("gross")).alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def purchase_gaps(visits: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Summarize the gaps between purchase days for each customer with at least two such days.

    A customer is overdue when the time since their last purchase exceeds their longest gap.
    Purchases are deduplicated by day first, so the number of days bounds each window partition,
    even for a skewed key such as a shared account.
    """
    distinct_days = visits.filter(F.col("purchase_day") <= as_of).distinct()
    customer_window = Window.partitionBy("customer_id")
    gap = F.datediff(
        "purchase_day",
        F.lag("purchase_day").over(customer_window.orderBy("purchase_day")),
    )
    in_upper_half = F.row_number().over(customer_window.orderBy("gap")) * 2 >= F.count(
        "*"
    ).over(customer_window)
    return (
        distinct_days.withColumn("gap", gap)
        .dropna(subset="gap")
        .withColumn("in_upper_half", in_upper_half)
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).cast("int").alias("purchase_days"),
            F.avg("gap").alias("mean_gap"),
            F.min(F.when(F.col("in_upper_half"), F.col("gap"))).alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.datediff(F.lit(as_of), F.max("purchase_day")).alias("days_since"),
        )
        .withColumn("is_overdue", F.col("days_since") > F.col("longest_gap"))
    )
