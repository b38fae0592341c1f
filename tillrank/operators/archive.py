"""The raw archive schema: basket, customer and date as three non-null string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.json_text import to_compact_json
from tillrank.operators.lines import with_parsed_basket
from tillrank.operators.messages import NULL_SENTINEL

_TEXT_FIELDS = ("customer_id", "purchase_date")


def to_archive_rows(purchases: DataFrame) -> DataFrame:
    """Convert purchases to archive rows. All columns are in the key, so nulls become sentinels."""
    return purchases.select(
        F.coalesce(to_compact_json("product"), F.lit("null")).alias("product"),
        *(
            F.coalesce(F.col(name), F.lit(NULL_SENTINEL)).alias(name)
            for name in _TEXT_FIELDS
        ),
    )


def from_archive_rows(archive: DataFrame) -> DataFrame:
    """Convert archive rows back to purchases; the inverse of :func:`to_archive_rows`."""
    nullable_cols = {
        name: F.nullif(F.col(name), F.lit(NULL_SENTINEL)) for name in _TEXT_FIELDS
    }
    return with_parsed_basket(archive.withColumns(nullable_cols))
