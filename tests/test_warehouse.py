"""Tests for the sales mart and data retention, with hand-calculated expected results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    item,
    make_message,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)
from tillrank.cli import main
from tillrank.jobs.retention import CustomerRecords
from tillrank.jobs.sales_mart import SalesMart
from tillrank.operators.joins import fits_broadcast
from tillrank.schemas import PURCHASES_SCHEMA, RAW_ARCHIVE_SCHEMA, TOPIC_MESSAGES_SCHEMA
from tillrank.session import session_settings

FIRST_LOAD = [
    (1, "bo", "01/02/2024", [item(1.005, 1, "pen"), None]),
    (2, None, "01/03/2024", [item(2.0, 3, "")]),
    (3, "no items", "01/03/2024", []),
]
SECOND_LOAD = [
    (4, "", "junk", [item(1.0, 2, "ink")]),
    (4, "", "junk", [item(1.0, 2, "ink")]),
    (None, "bo", "06/01/2024", [item(None, 1, "pen")]),
]
EXPECTED_MART_ROWS = [
    (1, 1, 1, date(2024, 1, 2), 2, "bo", 1, 3, "pen", 1, 1, 1.005, 1.01),
    (1, 1, 2, date(2024, 1, 2), 2, "bo", 1, 1, None, 1, None, None, None),
    (1, 2, 1, date(2024, 1, 3), 1, None, 1, 2, "", 1, 3, 2.0, 6.0),
    (2, None, 1, date(2024, 6, 1), 2, "bo", 1, 3, "pen", 1, 1, None, None),
    (2, 4, 1, None, 3, "", 2, 4, "ink", 2, 2, 1.0, 2.0),
    (2, 4, 1, None, 3, "", 2, 4, "ink", 2, 2, 1.0, 2.0),
]


def snapshot_parquet_files(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*.parquet")}


def read_customer_ids_on_disk(root: Path) -> set[str | None]:
    ids_per_file = (
        pq.read_table(path)["customer_id"].to_pylist()
        for path in snapshot_parquet_files(root)
    )
    return set().union(*ids_per_file)


def fail(*_):
    raise OSError("the storage is gone")


def test_mart_loads_are_append_only_and_idempotent_across_failures(
    spark, folder, tmp_path, monkeypatch
):
    first_df, second_df = (
        create_df(spark, rows, PURCHASES_SCHEMA) for rows in (FIRST_LOAD, SECOND_LOAD)
    )
    mart = SalesMart(folder)
    mart.load(first_df, 1)
    files_after_first_load = snapshot_parquet_files(tmp_path)

    monkeypatch.setattr(mart.facts, "append", fail)
    with pytest.raises(OSError, match="gone"):
        mart.load(second_df, 2)
    assert collect_sorted_rows(mart.read()) == EXPECTED_MART_ROWS[:3]

    restarted_mart = SalesMart(folder)
    restarted_mart.load(second_df, 2)
    files_after_second_load = snapshot_parquet_files(tmp_path)
    assert files_after_first_load.items() <= files_after_second_load.items()
    assert collect_sorted_rows(restarted_mart.read()) == EXPECTED_MART_ROWS
    assert not {"customer_id", "name"} & set(restarted_mart.facts.read().columns)

    restarted_mart.load(first_df, 1)
    restarted_mart.load(second_df, 2)
    assert snapshot_parquet_files(tmp_path) == files_after_second_load


def test_large_customer_join_avoids_product_name_shuffle_and_sort_merge(
    spark, folder, capsys
):
    fact_count, id_col = 40_000, F.col("id")
    product_name = F.sha2((id_col % 499).cast("string"), 512).alias("name")
    line_item = F.struct(
        product_name, F.lit(1.005).alias("price"), F.lit(1).alias("quantity")
    )
    purchases_df = spark.range(fact_count).select(
        id_col.alias("transaction_id"),
        F.sha2((id_col % 10_000).cast("string"), 256).alias("customer_id"),
        F.lit("01/02/2024").alias("purchase_date"),
        F.array(line_item).alias("product"),
    )
    broadcast_mart = SalesMart(folder / "broadcast")
    shuffle_mart = SalesMart(folder / "shuffled")
    broadcast_mart.load(purchases_df, 1)
    # The product dimension fits under this broadcast threshold; the customer dimension does not.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        shuffle_mart.load(purchases_df, 1)
        shuffle_bytes_before = get_shuffle_write_bytes(spark)
        result_df = shuffle_mart.read()
        rows = collect_sorted_rows(result_df)
        result_df.explain()
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 64 * fact_count
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert len(rows) == fact_count
    assert rows == collect_sorted_rows(broadcast_mart.read())


def test_hot_customer_facts_are_not_shuffled_when_dimension_exceeds_broadcast_threshold(
    spark, folder
):
    fact_count = 200_000
    one_time_customer_count = 4_000
    id_col = F.col("id")
    hot_customer_id = (id_col % 1_000).cast("string")
    line_item = F.expr("named_struct('name', 'pen', 'price', 1.5d, 'quantity', 2)")
    purchases_df = spark.range(fact_count, numPartitions=4).select(
        F.xxhash64(id_col).alias("transaction_id"),
        F.when(id_col < one_time_customer_count, F.sha2(id_col.cast("string"), 256))
        .otherwise(F.nullif(hot_customer_id, F.lit("0")))
        .alias("customer_id"),
        F.lit("01/02/2024").alias("purchase_date"),
        F.array(line_item).alias("product"),
    )
    mart = SalesMart(folder)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}):
        mart.load(purchases_df, 1)
        assert not fits_broadcast(mart.customers.table.read())
        actual = mart.read().select("transaction_id", "customer_id").toArrow()
    # A single shuffle of just the transaction IDs would write eight bytes per fact row.
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 8 * fact_count
    expected = purchases_df.select(*actual.column_names).toArrow()
    assert (
        actual.sort_by("transaction_id").columns
        == expected.sort_by("transaction_id").columns
    )


def test_load_mart_command_loads_purchases(spark, folder):
    create_df(spark, FIRST_LOAD, PURCHASES_SCHEMA).write.parquet((folder / "new").path)
    main(
        [
            "load-mart",
            (folder / "new").path,
            "--folder",
            (folder / "mart").path,
            "--load-no",
            "1",
        ]
    )
    assert (
        collect_sorted_rows(SalesMart(folder / "mart").read()) == EXPECTED_MART_ROWS[:3]
    )


@pytest.fixture
def records(spark, folder) -> CustomerRecords:
    """Return a seeded store. The inclusive retention cutoff is 08/27/2023, 365 days before the as-of date."""
    purchases = [
        (1, "gone", "08/26/2023", [item(1.0)]),
        (1, "gone", "08/26/2023", [item(1.0)]),
        (2, "gone", "2024-08-01", None),
        (3, "border", "08/27/2023", []),
        (4, "in topic", "01/01/1970", None),
        (5, "in archive", "01/01/2020", None),
        (6, None, "01/01/2020", None),
        (7, "None", "01/01/2020", None),
        (8, "", "01/01/2020", None),
    ]
    archive = [
        ("null", "gone", "None"),
        ("null", "in archive", "01/01/2030"),
        ("null", "None", "08/01/2024"),
    ]
    scores = [(1, "gone", "08/01/2024"), (2, "undated", "01/01/2020")]
    store = CustomerRecords(folder)
    store.start_from(
        {
            "purchases": create_df(spark, purchases, PURCHASES_SCHEMA),
            "raw_archive": create_df(spark, archive, RAW_ARCHIVE_SCHEMA),
            "stored_scores": create_df(
                spark,
                scores,
                "transaction_id bigint, customer_id string, purchase_date string",
            ),
        }
    )
    return store


@pytest.fixture
def messages(spark):
    rows = [
        make_message(1, "in topic"),
        make_message(2, "never stored", bought="01/01/2020"),
    ]
    return create_df(spark, rows, TOPIC_MESSAGES_SCHEMA)


def test_purge_deletes_inactive_customers_from_all_files(records, messages, tmp_path):
    report_df, undeleted_paths = records.purge(messages)
    assert collect_sorted_rows(report_df) == [
        ("purchases", None, None, 1, 1),
        ("purchases", "", date(2020, 1, 1), 1, 0),
        ("purchases", "None", date(2020, 1, 1), 1, 0),
        ("purchases", "border", date(2023, 8, 27), 1, 1),
        ("purchases", "gone", date(2023, 8, 26), 3, 0),
        ("purchases", "in archive", date(2030, 1, 1), 1, 1),
        ("purchases", "in topic", date(2024, 8, 1), 1, 1),
        ("raw_archive", None, None, 1, 1),
        ("raw_archive", "gone", date(2023, 8, 26), 1, 0),
        ("raw_archive", "in archive", date(2030, 1, 1), 1, 1),
        ("stored_scores", "gone", date(2023, 8, 26), 1, 0),
        ("stored_scores", "undated", None, 1, 1),
    ]
    assert undeleted_paths == []
    assert not {"gone", ""} & read_customer_ids_on_disk(tmp_path)
    assert collect_sorted_rows(records.tables.read("stored_scores")) == [
        (2, "undated", "01/01/2020")
    ]

    files_after_purge = snapshot_parquet_files(tmp_path)
    assert records.purge(messages).report.filter("rows_after != rows_before").isEmpty()
    assert snapshot_parquet_files(tmp_path) == files_after_purge


def test_failed_purge_leaves_tables_unchanged_and_removes_staged_files(
    records, messages, tmp_path, monkeypatch
):
    files_before_purge = snapshot_parquet_files(tmp_path)
    monkeypatch.setattr(records.tables, "adopt", fail)
    with pytest.raises(OSError, match="gone"):
        records.purge(messages)
    assert snapshot_parquet_files(tmp_path) == files_before_purge


def test_purge_reports_but_does_not_delete_files_from_other_runs(
    records, messages, folder, tmp_path
):
    files_before_purge = snapshot_parquet_files(tmp_path)
    orphaned_staging = folder.staging()
    orphaned_staging.create()
    reopened_store = CustomerRecords(folder)
    undeleted_paths = reopened_store.purge(messages).left_to_delete
    assert undeleted_paths == [(folder / "00000001-start").path, orphaned_staging.path]
    assert files_before_purge.items() <= snapshot_parquet_files(tmp_path).items()
    assert (
        reopened_store.tables.read("purchases").filter("customer_id = 'gone'").isEmpty()
    )


def test_purge_command_fails_if_stale_files_remain(
    records, messages, folder, tmp_path_factory
):
    messages_path = str(tmp_path_factory.mktemp("sent") / "messages")
    messages.write.parquet(messages_path)
    with pytest.raises(SystemExit, match="00000001-start"):
        main(
            [
                "purge",
                "--folder",
                folder.path,
                "--messages",
                messages_path,
                "--retention-days",
                "364",
            ]
        )
    retained_customers = collect_sorted_rows(
        records.tables.read("purchases"), "customer_id"
    )
    assert retained_customers == [(None,), ("in archive",), ("in topic",)]
