"""Shared test helpers for Spark sessions, test data and result comparison."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillrank.session import build_session
from tillrank.sources.tables import TABLE_SCHEMAS


def start_session(checkpoint_dir: Path) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Fail on implicit cross joins caused by a missing join condition.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the DataFrame's largest partition."""
    with_partition_id_df = df.select(F.spark_partition_id().alias("task"), "*")
    return max(
        Counter(
            partition_id
            for partition_id, *_ in collect_sorted_rows(with_partition_id_df)
        ).values()
    )


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, interpreting naive timestamps as UTC."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def item(price, quantity=1, name="pen") -> dict:
    return {"name": name, "price": price, "quantity": quantity}


def make_message(
    offset, customer_id, *items, key=None, day=20, bought="08/01/2024"
) -> tuple:
    """Build a valid message published on `day` of August 2024. The key defaults to the offset."""
    value = {
        "customer_id": customer_id,
        "purchase_date": bought,
        "product": list(items),
    }
    return make_raw_message(offset, json.dumps(value).encode(), key=key, day=day)


def make_raw_message(offset, value, *, key=None, day=20) -> tuple:
    return (
        offset,
        datetime(2024, 8, day, 12),
        str(offset if key is None else key).encode(),
        value,
    )


def to_comparable_tuples(table: pa.Table) -> list[tuple]:
    """Convert rows to comparable tuples, with timestamps as naive UTC and NaN as a string."""

    def normalize_value(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, selecting only `columns` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return sorted(
        to_comparable_tuples(table.cast(pa.schema(utc_fields))), key=_row_sort_key
    )


def run_duckdb_query(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a small relative tolerance for doubles."""
    expected_types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        for data_type in expected.schema.types
    ]
    assert actual_df.columns == expected.column_names
    assert to_arrow_schema(actual_df.schema).types == expected_types

    actual_counts = Counter(collect_sorted_rows(actual_df))
    expected_counts = Counter(to_comparable_tuples(expected))
    extra_rows = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing_rows = sorted(
        (expected_counts - actual_counts).elements(), key=_row_sort_key
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:5]}, missing {missing_rows[:5]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def _row_sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float):
            return "float", float(f"{value:.9g}")
        if value is None or isinstance(value, (list, dict)):
            return "", repr(value)
        return type(value).__name__, value

    return [value_sort_key(value) for value in row]
