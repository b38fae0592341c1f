"""The sales mart: a line-item fact table with customer and product dimensions.

All three tables are append-only. A load writes new dimension members before its facts, so readers
never see an orphaned foreign key, and a load that failed at any point can safely be rerun.

When a dimension is too large to broadcast, the members with the most facts are still broadcast.
Only the remaining members' facts are shuffled for the join: once on load, and once per read.
Columns that can be added after the customer shuffle are kept out of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.money import gross_to_money, money_to_double
from tillrank.operators.joins import partial_broadcast_join, filter_new_keys
from tillrank.operators.lines import explode_line_items
from tillrank.operators.ordered import with_global_running_aggregates
from tillrank.rules import DATE_FORMAT
from tillrank.sinks.tables import AppendTable
from tillrank.storage import Folder, materialize, temporary_scratch

FACTS_SCHEMA = (
    "load_no int, transaction_id bigint, item_no int, purchase_day date, customer_key bigint, "
    "product_key bigint, quantity int, price double, amount double"
)


class Dimension:
    """A dimension that maps each distinct value of a string ``column`` to a stable surrogate key.

    The table holds ``<subject>_key``, the natural key, and the first load in ``<subject>_load``.
    Null is a regular member. Surrogate keys start at 1 without gaps, ordered by load and then value.
    """

    def __init__(self, folder: Folder, subject: str, column: str) -> None:
        self.key = f"{subject}_key"
        self.column = column
        self.load = f"{subject}_load"
        self.table = AppendTable(
            folder, f"{self.key} bigint, {column} string, {self.load} int"
        )

    def tally(self, df: DataFrame, facts_per_row: Column) -> DataFrame:
        """Materialize the distinct natural keys in ``df``, each with its ``count`` of facts."""
        fact_counts = df.groupBy(self.column).agg(F.sum(facts_per_row).alias("count"))
        return materialize(fact_counts.withColumn("_member", self._identity()), "texts")

    def add_members(self, fact_counts: DataFrame, load_no: int) -> None:
        """Append the new members in a :meth:`tally` result, assigning the next surrogate keys."""
        members = self._members()
        new_members = materialize(
            filter_new_keys(fact_counts.drop("count"), members, "_member"),
            "new-members",
        )
        if new_members.isEmpty():
            return
        max_key = members.agg(F.max(self.key)).first()[0] or 0
        numbered = with_global_running_aggregates(
            new_members, ["_member"], {"place": (F.sum, F.lit(1))}
        )
        self.table.append(
            numbered.withColumns(
                {self.key: F.col("place") + max_key, self.load: F.lit(load_no)}
            )
        )

    def to_keys(self, df: DataFrame, fact_counts: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys.

        The ``fact_counts`` of ``df`` must already have been passed to :meth:`add_members`.
        """
        key_lookup = self._members().select("_member", self.key)
        with_join_key = df.withColumn("_member", self._identity()).drop(self.column)
        return partial_broadcast_join(
            with_join_key, key_lookup, "_member", fact_counts
        ).drop("_member")

    def with_members(self, facts: DataFrame, source_facts: DataFrame) -> DataFrame:
        """Join each fact to its member's natural key and first load number.

        Key frequencies are computed from ``source_facts``, the same facts before any join.
        """
        key_counts = source_facts.groupBy(self.key).count()
        return partial_broadcast_join(
            facts, self.table.read(), self.key, key_counts, costly_counts=True
        )

    def _members(self) -> DataFrame:
        return self.table.read().withColumn("_member", self._identity())

    def _identity(self) -> Column:
        """Build a non-null join key that distinguishes null from any string, even an empty one."""
        return F.coalesce(F.concat(F.lit("="), F.col(self.column)), F.lit(""))


class SalesMart:
    """A star schema of ``facts``, ``customers`` and ``products`` tables stored in one folder."""

    def __init__(self, folder: Folder, date_format: str = DATE_FORMAT) -> None:
        self.date_format = date_format
        self.facts = AppendTable(folder / "facts", FACTS_SCHEMA)
        self.customers = Dimension(folder / "customers", "customer", "customer_id")
        self.products = Dimension(folder / "products", "product", "name")

    def load(self, purchases: DataFrame, load_no: int) -> None:
        """Append new dimension members and one fact per line item, even a null or duplicate one.

        Rerunning a completed ``load_no`` is a no-op. ``purchases`` is scanned several times, each
        time for only the columns that one table needs, and must not change during the load.
        """
        write_id = f"load{load_no}"
        if self.facts.holds(write_id):
            return
        with temporary_scratch(purchases.sparkSession):
            item_count = F.array_size("product.price")
            customer_counts = self.customers.tally(
                purchases.filter(item_count > 0), item_count
            )
            self.customers.add_members(customer_counts, load_no)
            product_names = purchases.select(F.explode("product.name").alias("name"))
            product_counts = self.products.tally(product_names, F.lit(1))
            self.products.add_members(product_counts, load_no)

            line_items = explode_line_items(
                purchases, self.date_format, names=True
            ).select(
                "transaction_id",
                "purchase_day",
                "customer_id",
                "item_no",
                "quantity",
                "price",
                "name",
            )
            keyed_items = self.customers.to_keys(
                self.products.to_keys(line_items, product_counts), customer_counts
            )
            amount = money_to_double(gross_to_money(F.col("quantity") * F.col("price")))
            facts = keyed_items.withColumns(
                {"load_no": F.lit(load_no), "amount": amount}
            )
            self.facts.append(facts, write_id)

    def read(self) -> DataFrame:
        """Return all facts joined to their customer and product, with each member's first load."""
        # Shuffle data compresses better when columns that repeat together are adjacent.
        purchase_columns = ["load_no", "customer_key", "purchase_day", "transaction_id"]
        item_columns = ["item_no", "product_key", "price", "quantity", "amount"]
        facts = self.facts.read().select(*purchase_columns, *item_columns)
        with_customers = self.customers.with_members(facts, facts)
        return self.products.with_members(with_customers, facts).select(
            "load_no",
            "transaction_id",
            "item_no",
            "purchase_day",
            *self.customers.table.schema.names,
            *self.products.table.schema.names,
            "quantity",
            "price",
            "amount",
        )
