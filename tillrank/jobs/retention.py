"""Data retention job that deletes customers who have been inactive beyond the retention period.

Activity in any source retains a customer in every table, so the tables are updated atomically. If
the job failed after purging only the history, a rerun could no longer determine that the customer's
scores and undated archive rows must also be deleted.
"""

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import parse_day
from tillrank.operators.joins import lookup_join
from tillrank.operators.messages import NULL_SENTINEL, parse_messages
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.sinks.tables import SnapshotSet
from tillrank.storage import Folder, materialize, temporary_scratch

logger = logging.getLogger(__name__)

RETENTION_DAYS = 365

RETENTION_TABLES = ("purchases", "raw_archive", "stored_scores")


class PurgeResult(NamedTuple):
    """The result of a purge.

    Attributes:
        report: One row per ``table_name`` and ``customer_id`` (including null) present before the
            purge, with ``last_activity``, ``rows_before`` and ``rows_after``.
        left_to_delete: Paths of superseded versions written by other runs. They may still contain
            purged customers, so the erasure is incomplete until their owner deletes them.
    """

    report: DataFrame
    left_to_delete: list[str]


class CustomerRecords:
    """Manages the purchase history, raw archive and stored scores tables in one folder."""

    def __init__(self, folder: Folder, rules: ScoringRules = DEFAULT_RULES) -> None:
        self.tables = SnapshotSet(folder)
        self.rules = rules

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialize the store with full copies of :data:`RETENTION_TABLES`, if it is empty."""
        if not self.tables.parts():
            self.tables.replace({name: tables[name] for name in RETENTION_TABLES})

    def purge(
        self, messages_df: DataFrame, retention_days: int = RETENTION_DAYS
    ) -> PurgeResult:
        """Rewrite the tables without inactive customers and delete this run's superseded versions.

        A customer's last activity is their latest valid date in the history, the archive or
        ``messages_df``, regardless of basket contents. If it is more than ``retention_days`` before
        the as-of date, the customer is inactive and all their rows are deleted, including undated
        ones. Rows without a customer id and customers without a valid date are retained. The tables
        are not rewritten if no stored customer is inactive.
        """
        if retention_days < 0:
            raise ValueError(
                f"retention_days must not be negative, but is {retention_days}"
            )
        customers_df = materialize(self._customers(messages_df), "customers")
        cutoff_date = self.rules.as_of - timedelta(retention_days)
        with temporary_scratch(messages_df.sparkSession):
            self._erase(customers_df, cutoff_date)

        paths_to_delete = self.tables.delete_own_superseded()
        for path in paths_to_delete:
            logger.warning(
                "%s is from another run; delete it to complete the erasure", path
            )
        return PurgeResult(self._report(customers_df), paths_to_delete)

    def _customers(self, messages_df: DataFrame) -> DataFrame:
        """Aggregate each stored customer's last activity and row counts per table in one shuffle."""
        message_activity_df = parse_messages(messages_df).select(
            "customer_id", "purchase_date"
        )
        activity_df = self._stored_rows().unionByName(
            message_activity_df, allowMissingColumns=True
        )
        purchase_date = parse_day(F.col("purchase_date"), self.rules.date_format)
        return (
            activity_df.groupBy("customer_id")
            .agg(
                F.max(F.when(F.isnotnull("customer_id"), purchase_date)).alias(
                    "last_activity"
                ),
                _count_rows_per_table().alias("before"),
            )
            .filter(F.array_max("before") > 0)
        )

    def _stored_rows(self) -> DataFrame:
        """Union all tables as ``table_name``, ``customer_id`` and ``purchase_date``.

        Score rows have a null ``purchase_date``.
        """
        customer_id = F.col("customer_id")
        purchase_date = F.col("purchase_date")
        columns_by_table = {
            "purchases": (customer_id, purchase_date),
            "raw_archive": (F.nullif(customer_id, F.lit(NULL_SENTINEL)), purchase_date),
            "stored_scores": (customer_id, F.lit(None).cast("string")),
        }
        table_dfs = (
            self.tables.read(name).select(F.lit(name), *columns_by_table[name])
            for name in RETENTION_TABLES
        )
        return reduce(DataFrame.union, table_dfs).toDF(
            "table_name", "customer_id", "purchase_date"
        )

    def _erase(self, customers_df: DataFrame, cutoff_date: date) -> None:
        inactive_ids_df = customers_df.filter(
            F.col("last_activity") < cutoff_date
        ).select("customer_id")
        inactive_ids_df = materialize(inactive_ids_df, "lapsed")
        if inactive_ids_df.isEmpty():
            return
        # In the archive, the sentinel represents null rather than a customer with that id.
        archive_ids_df = inactive_ids_df.filter(F.col("customer_id") != NULL_SENTINEL)
        retained_tables = {}
        for name in RETENTION_TABLES:
            table_df = self.tables.read(name)
            delete_ids_df = archive_ids_df if name == "raw_archive" else inactive_ids_df
            retained_tables[name] = lookup_join(
                table_df, delete_ids_df, "customer_id", "left_anti"
            ).select(*table_df.columns)
        self.tables.replace(retained_tables)

    def _report(self, customers_df: DataFrame) -> DataFrame:
        """Report pre-purge row counts alongside the counts read back from the stored tables."""
        grouped = self._stored_rows().groupBy(F.col("customer_id").alias("kept_id"))
        counts_df = grouped.agg(_count_rows_per_table().alias("after"))
        count_structs = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.col("before")[index].alias("rows_before"),
                F.zeroifnull(F.col("after")[index]).alias("rows_after"),
            )
            for index, name in enumerate(RETENTION_TABLES)
        )
        return (
            customers_df.join(
                counts_df, F.col("customer_id").eqNullSafe(F.col("kept_id")), "left"
            )
            .select("customer_id", "last_activity", F.inline(F.array(*count_structs)))
            .filter("rows_before > 0")
            .select(
                "table_name",
                "customer_id",
                "last_activity",
                "rows_before",
                "rows_after",
            )
        )


def _count_rows_per_table() -> Column:
    """Aggregate row counts into an array with one element per table in :data:`RETENTION_TABLES`."""
    return F.array(
        *(F.count_if(F.col("table_name") == name) for name in RETENTION_TABLES)
    )
