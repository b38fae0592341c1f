"""Streaming jobs that enrich and alert on individual purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import utc_day
from tillrank.functions.money import money_to_double, make_money, sum_money
from tillrank.operators.joins import lookup_join
from tillrank.operators.lines import with_basket_metrics, with_purchase_day
from tillrank.operators.messages import parse_messages
from tillrank.operators.ordered import with_running_aggregates, coarse_block_id
from tillrank.operators.stored_scores import current_scores
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.schemas import MONEY_TYPE
from tillrank.sinks.tables import AppendTable, SnapshotTable
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, materialize
from tillrank.streaming.job import Batch, TopicJob

TAGGED_PURCHASES_SCHEMA = (
    "msg_offset bigint, customer_id string, basket_total double, rfm_score string, "
    "days_away int, is_comeback boolean"
)
ALERTS_SCHEMA = (
    "customer_id string, msg_offset bigint, published_at timestamp, running_spend double, "
    "purchase_count bigint"
)
BALANCES_SCHEMA = f"customer_id string, spend {MONEY_TYPE}, purchases bigint"

_MIN_OFFSET_SENTINEL = -(2**63)


class ScoreTaggingJob(TopicJob):
    """Enriches each purchase with its customer's stored RFM score and flags reactivated customers.

    Args:
        stored_scores: Contents of the SQL score table. Deduplicated once to one row per customer;
            the result is broadcast only if it is small enough.
    """

    def __init__(
        self,
        topic: Topic,
        folder: Folder,
        stored_scores: DataFrame,
        rules: ScoringRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(topic, folder, rules)
        last_day = utc_day("purchase_date").alias("last_day")
        score_lookup = current_scores(stored_scores).select(
            "customer_id", "rfm_score", last_day
        )
        self.codes = materialize(score_lookup, "codes")
        self.tagged = AppendTable(folder / "tagged", TAGGED_PURCHASES_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        purchases = with_purchase_day(parse_messages(messages), self.rules.date_format)
        return (
            with_basket_metrics(purchases)
            .filter(F.col("item_count") > 0)
            .withColumn("basket_total", money_to_double("basket_total"))
            .select("msg_offset", "customer_id", "purchase_day", "basket_total")
        )

    def store(self, batch: Batch) -> None:
        days_away = F.datediff("purchase_day", "last_day")
        is_comeback = (F.col("rfm_score").startswith("1") & (days_away > 0)).eqNullSafe(
            True
        )
        enriched = lookup_join(
            batch.rows, self.codes, "customer_id", "left", costly_rows=True
        )
        tagged = enriched.withColumns(
            {"days_away": days_away, "is_comeback": is_comeback}
        )
        self.tagged.append(tagged, batch.write_id)


class SpendAlertsJob(TopicJob):
    """Alerts once per customer, on the first message where streamed spend exceeds a threshold.

    Later refunds do not retract an alert or allow a second one. No alerts are emitted if the
    threshold is ``None``.

    Spend accumulates in ``msg_offset`` order, so all of a customer's messages must be in the same
    Kafka partition. Kafka does not guarantee ordering across partitions. If a customer's messages
    span partitions, balances are still correct, but an alert may reference a different message
    because each batch is read partition by partition.
    """

    def __init__(self, topic: Topic, folder: Folder, threshold: float | None) -> None:
        super().__init__(topic, folder)
        self.threshold = threshold
        self.balances = SnapshotTable(folder / "balances", BALANCES_SCHEMA)
        self.alerts = AppendTable(folder / "alerts", ALERTS_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        return with_basket_metrics(parse_messages(messages)).select(
            "customer_id",
            "msg_offset",
            "published_at",
            F.col("basket_total").alias("spend"),
            F.lit(1).alias("purchases"),
        )

    def store(self, batch: Batch) -> None:
        # Balances are written last, so a retry after a partial failure uses the previous balances.
        if self.balances.holds(batch.write_id):
            return
        balances = self.balances.read()
        purchases = materialize(batch.rows, "purchases").dropna(
            subset=["customer_id", "spend"]
        )
        crossings = self._first_crossings(balances, purchases)
        new_alerts = crossings.join(self.alerts.read(), "customer_id", "left_anti")
        self.alerts.append(new_alerts, batch.write_id)

        combined = balances.unionByName(purchases.select(*balances.columns))
        agg_exprs = sum_money("spend").alias("spend"), F.sum("purchases").alias(
            "purchases"
        )
        self.balances.replace(
            combined.groupBy("customer_id").agg(*agg_exprs), batch.write_id
        )

    def _first_crossings(self, balances: DataFrame, purchases: DataFrame) -> DataFrame:
        """Return each customer's first purchase in the batch with running spend above threshold."""
        batch_customers = purchases.select("customer_id").distinct()
        opening_balances = balances.join(batch_customers, "customer_id", "left_semi")
        combined = purchases.unionByName(
            opening_balances.withColumn("msg_offset", F.lit(_MIN_OFFSET_SENTINEL)),
            allowMissingColumns=True,
        )
        running_totals = with_running_aggregates(
            combined,
            ["customer_id"],
            F.col("msg_offset"),
            {
                "exact": (F.sum, F.col("spend.exact")),
                "excess": (F.sum, F.col("spend.excess")),
                "purchase_count": (F.sum, F.col("purchases")),
            },
            block=coarse_block_id(F.col("msg_offset")),
        ).withColumn(
            "running_spend",
            money_to_double(make_money(F.col("exact"), F.col("excess"))),
        )
        alert_struct = F.struct(
            "msg_offset", "published_at", "running_spend", "purchase_count"
        )
        return (
            running_totals.filter(F.col("published_at").isNotNull())
            .filter(F.col("running_spend") > F.lit(self.threshold))
            .groupBy("customer_id")
            .agg(F.min_by(alert_struct, "msg_offset").alias("first"))
            .select("customer_id", "first.*")
        )
