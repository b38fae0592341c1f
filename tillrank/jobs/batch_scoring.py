"""Batch jobs that score stored purchases and write the results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.analytics.periods import compute_score_snapshots
from tillrank.operators.cleaning import purchase_totals, validate_purchases
from tillrank.operators.lines import explode_line_items
from tillrank.operators.scoring import score_totals
from tillrank.operators.stored_scores import current_scores
from tillrank.operators.totals import customer_totals
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.schemas import PURCHASES_SCHEMA, SCORE_COLUMNS, SCORES_SCHEMA
from tillrank.sinks.exports import overwrite_date_partitions
from tillrank.sinks.tables import AppendTable, SnapshotTable
from tillrank.sources.json_files import Layout, read_purchase_files
from tillrank.storage import Folder, materialize

REJECTED_PURCHASES_SCHEMA = f"{PURCHASES_SCHEMA}, copies bigint, reason string"


def score_json_files(
    spark: SparkSession,
    folder: str,
    rules: ScoringRules = DEFAULT_RULES,
    layout: Layout = "mixed",
) -> DataFrame:
    """Score the purchases in a folder of JSON files.

    Unlike in message scoring, amounts aren't rounded to cents, and a line item counts toward
    frequency only if its purchase has a transaction id.
    """
    line_items_df = explode_line_items(
        read_purchase_files(spark, folder, layout), rules.date_format
    )
    totals_df = customer_totals(line_items_df, counted="transaction_id", rounded=False)
    return score_totals(materialize(totals_df, "totals"), rules).select(*SCORE_COLUMNS)


def clean_and_score_purchases(
    purchases_df: DataFrame,
    quarantine_folder: Folder,
    rules: ScoringRules = DEFAULT_RULES,
    write_id: str | None = None,
) -> DataFrame:
    """Score valid purchases, using the purchase count as ``frequency``, and quarantine the rest."""
    validated_df = validate_purchases(purchases_df, rules)
    is_rejected = F.col("reason").isNotNull()
    # Only quarantined rows need their baskets; scoring uses the precomputed totals.
    pruned_df = validated_df.withColumn(
        "product", F.when(is_rejected, F.col("product"))
    )
    materialized_df = materialize(pruned_df, "screened")
    AppendTable(quarantine_folder, REJECTED_PURCHASES_SCHEMA).append(
        materialized_df.filter(is_rejected), write_id
    )
    return score_totals(materialize(purchase_totals(materialized_df), "totals"), rules)


def write_snapshots(
    purchases_df: DataFrame,
    snapshot_dates: Sequence[date],
    table_folder: Folder,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each date's score snapshot to an ``as_of=<date>`` partition and return the table.

    Rerunning a date overwrites only that date's partition.
    """
    snapshots_df = compute_score_snapshots(
        explode_line_items(purchases_df, rules.date_format), snapshot_dates, rules
    )
    overwrite_date_partitions(
        snapshots_df.select("as_of", *SCORE_COLUMNS),
        table_folder,
        "as_of",
        snapshot_dates,
    )
    stored_df = table_folder.spark.read.schema(f"{SCORES_SCHEMA}, as_of date").parquet(
        table_folder.path
    )
    return stored_df.select("as_of", *SCORE_COLUMNS)


class CurrentScores:
    """A table with one score row per customer, upserted on each run.

    Each row also records its RFM code before the last merge (``previous_score``) and that merge's
    ``outcome``: ``inserted``, ``kept``, ``changed`` or ``refreshed`` (updated with the same code).
    """

    def __init__(self, folder: Folder) -> None:
        self._table = SnapshotTable(
            folder, f"{SCORES_SCHEMA}, previous_score string, outcome string"
        )

    def take_over(self, stored_scores_df: DataFrame) -> None:
        """Initialize from each customer's latest valid row in the append-only score table."""
        audit_columns = {
            "previous_score": F.lit(None).cast("string"),
            "outcome": F.lit("inserted"),
        }
        self._table.start_from(
            current_scores(stored_scores_df).withColumns(audit_columns)
        )

    def merge(self, scores_df: DataFrame, run_id: str | None = None) -> None:
        """Upsert scores by customer, replacing matched rows in full. No rows are deleted."""
        score_struct = F.struct(*SCORE_COLUMNS[1:])
        existing_df = self.read().select("customer_id", score_struct.alias("old"))
        old, new = F.col("old"), F.col("new")
        outcome = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "kept")
            .when(old["rfm_score"] == new["rfm_score"], "refreshed")
            .otherwise("changed")
        )
        merged_df = (
            existing_df.join(
                scores_df.select("customer_id", score_struct.alias("new")),
                "customer_id",
                "full",
            )
            .withColumn("current", F.coalesce(new, old))
            .select(
                "customer_id",
                "current.*",
                old["rfm_score"].alias("previous_score"),
                outcome.alias("outcome"),
            )
        )
        self._table.replace(merged_df, run_id)

    def read(self) -> DataFrame:
        return self._table.read()
