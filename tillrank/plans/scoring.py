"""RFM scores and intermediate metrics computed from the purchase history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.analytics import periods
from tillrank.jobs.batch_scoring import clean_and_score_purchases, write_snapshots
from tillrank.operators.archive import from_archive_rows
from tillrank.operators.scoring import (
    CUT_POINTS_SCHEMA,
    METRICS,
    build_cut_points_table,
    read_cut_points,
    score_populations,
    score_purchases,
    score_totals,
)
from tillrank.operators.totals import (
    customer_totals,
    drop_null_customers,
    order_totals,
    with_metrics,
)
from tillrank.plans.inputs import purchase_lines, purchase_metrics
from tillrank.rules import AS_OF, HORIZON_DAYS, ScoringRules
from tillrank.schemas import SCORE_COLUMNS
from tillrank.sinks.tables import SnapshotTable
from tillrank.sources.tables import read_table
from tillrank.storage import materialize, new_scratch_folder


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's three RFM scores and combined RFM code using exact quartiles."""
    return score_purchases(read_table(spark, data_dir, "purchases"))


def rfm_scores_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute RFM scores using approximate quartiles, with bounded relative rank error."""
    rules = ScoringRules(rank_error=rank_error)
    return score_purchases(read_table(spark, data_dir, "purchases"), rules)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last purchase date, recency in days, line item count and spend."""
    totals = customer_totals(drop_null_customers(purchase_lines(spark, data_dir)))
    return with_metrics(totals).select("customer_id", "purchase_date", *METRICS)


def metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartile cut points for each RFM metric, or nulls if it has no values."""
    return build_cut_points_table(purchase_metrics(spark, data_dir))


def rfm_from_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from normalized order, line item and product tables."""
    tables = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem", "part")
    )
    return score_totals(materialize(order_totals(*tables), "totals")).select(
        *SCORE_COLUMNS
    )


def rfm_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute RFM scores from the raw archive, for use when topic messages have expired."""
    return score_purchases(
        from_archive_rows(read_table(spark, data_dir, "raw_archive"))
    )


def rfm_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated, valid purchases, counting purchases instead of items for frequency."""
    purchases = read_table(spark, data_dir, "purchases")
    scores = clean_and_score_purchases(
        purchases, new_scratch_folder(spark, "quarantine")
    )
    purchase_count = F.col("frequency").alias("purchase_count")
    return scores.select(*SCORE_COLUMNS[:2], purchase_count, *SCORE_COLUMNS[2:])


def rfm_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores with each product's buyers as a separate population."""
    lines = purchase_lines(spark, data_dir, names=True).dropna(subset="name")
    totals = materialize(customer_totals(lines, ["name"]), "totals")
    return score_populations(totals, "name").select("name", *SCORE_COLUMNS)


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Write point-in-time score snapshots for the previous ``months`` month ends."""
    purchases = read_table(spark, data_dir, "purchases")
    month_ends = periods.get_previous_month_ends(AS_OF, months)
    return write_snapshots(
        purchases, month_ends, new_scratch_folder(spark, "snapshots")
    )


def score_with_frozen_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trailing year with both current cut points and those saved 90 days earlier."""
    lines = purchase_lines(spark, data_dir)
    cuts_table = SnapshotTable(new_scratch_folder(spark, "cuts"), CUT_POINTS_SCHEMA)
    cuts_table.replace(
        build_cut_points_table(
            periods.compute_trailing_metrics(lines, AS_OF - timedelta(HORIZON_DAYS))
        )
    )
    frozen_cuts = read_cut_points(cuts_table.read())
    return periods.compare_saved_and_current_cuts(
        periods.compute_trailing_metrics(lines, AS_OF), frozen_cuts
    )


def score_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer transitions between RFM segments over the last 90 days."""
    return periods.compute_migration_matrix(purchase_lines(spark, data_dir))


def rfm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the RFM segments from 90 days ago against subsequent purchases."""
    return periods.backtest(purchase_lines(spark, data_dir))
