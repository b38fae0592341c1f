"""Parse purchases and explode them into line items."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import parse_day
from tillrank.functions.json_text import prevent_inlining, parse_basket
from tillrank.functions.money import gross_to_money, basket_total
from tillrank.rules import DATE_FORMAT


def parse_purchases(records: DataFrame) -> DataFrame:
    """Parse the id and basket from string columns. The id must be an integer, quoted or not."""
    raw_id = F.col("transaction_id")
    parsed_id = F.when(raw_id.rlike(r"\A-?\d+\z"), raw_id.try_cast("bigint"))
    return with_parsed_basket(records.withColumn("transaction_id", parsed_id))


def with_parsed_basket(records: DataFrame) -> DataFrame:
    """Parse ``product`` from a JSON string."""
    return records.withColumn(
        "product", prevent_inlining(parse_basket(F.col("product")))
    )


def with_purchase_day(
    purchases: DataFrame, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Add ``purchase_day``, parsed from ``purchase_date``; null if the date is invalid."""
    return purchases.withColumn(
        "purchase_day", parse_day(F.col("purchase_date"), date_format)
    )


def with_basket_metrics(purchases: DataFrame) -> DataFrame:
    """Add ``item_count`` and the exact ``basket_total``; both are null if the basket is null."""
    return purchases.withColumns(
        {
            "item_count": F.array_size("product"),
            "basket_total": basket_total(F.col("product")),
        }
    )


def with_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Prepend a unique id column without a shuffle. Ids have gaps and differ between runs."""
    return df.select(F.monotonically_increasing_id().alias(id_col), "*")


def explode_line_items(
    purchases: DataFrame, date_format: str = DATE_FORMAT, *, names: bool = False
) -> DataFrame:
    """Explode baskets to one row per item, including null items. Empty or null baskets are dropped.

    The basket ``product`` is replaced by ``item_no`` (1-based), ``price``, ``quantity``, ``gross``
    (price times quantity) and the rounded ``amount``. Other columns are preserved, and
    ``purchase_day`` is added.

    Item names are most of a basket's bytes and Spark can't prune them from an exploded array, so
    they are read, as ``name``, only if ``names`` is true.
    """
    fields = ["name", "price", "quantity"] if names else ["price", "quantity"]
    items = F.arrays_zip(*(F.col("product")[field].alias(field) for field in fields))
    purchases = with_purchase_day(purchases, date_format)
    passthrough_cols = [column for column in purchases.columns if column != "product"]
    gross = F.col("item.quantity") * F.col("item.price")
    return purchases.select(
        *passthrough_cols, F.posexplode(items).alias("position", "item")
    ).select(
        *passthrough_cols,
        (F.col("position") + 1).alias("item_no"),
        "item.*",
        gross.alias("gross"),
        gross_to_money(gross).alias("amount"),
    )


def filter_by_date(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep rows with a non-null ``purchase_day``, from ``first`` to ``last`` inclusive if given."""
    day = F.col("purchase_day")
    df = df.withColumn("purchase_day", prevent_inlining(day)).filter(day.isNotNull())
    df = df.filter(day >= first) if first else df
    return df.filter(day <= last) if last else df


def extract_visits(purchases: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Select ``customer_id`` and ``purchase_day`` from non-empty purchases where neither is null."""
    visits = purchases.filter(
        F.isnotnull("customer_id") & (F.array_size("product.quantity") > 0)
    )
    return filter_by_date(
        with_purchase_day(visits, date_format).select("customer_id", "purchase_day")
    )
