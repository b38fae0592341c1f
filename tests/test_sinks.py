"""Tests for table sinks, exports and scratch storage."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillrank import storage
from tillrank.operators.stored_scores import cast_scores_to_string, parse_stored_scores
from tillrank.plans.inputs import JDBC_URL_SETTING, embedded_database, new_score_table
from tillrank.schemas import SCORE_COLUMNS, SCORES_SCHEMA, STORED_SCORES_SCHEMA
from tillrank.sinks.exports import overwrite_date_partitions, overwrite_export
from tillrank.sinks.jdbc import Transaction, transaction
from tillrank.sinks.score_table import FolderScoreTable, JdbcScoreTable, write_scores
from tillrank.sinks.tables import AppendTable, SnapshotTable

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)

# Depending on its collation, a database may treat the first three customer IDs as equal.
SCORE_ROWS = [
    ("A", datetime(2024, 8, 25), 12345678.9, 4, 4, 3, "443"),
    ("a", datetime(2024, 8, 25), 12345678.9, 4, 4, 3, "443"),
    ("a ", datetime(2024, 8, 25), 12345678.9, 4, 4, 3, "443"),
    ("🌿" * 255, None, None, 1, 1, 4, "114"),
]


def append_failing_row(df, column: str):
    """Union the DataFrame with a copy that raises an error when `column` is evaluated."""
    return df.union(df.withColumn(column, F.raise_error(F.lit("made to fail"))))


@pytest.fixture
def database(spark):
    with embedded_database(spark, "test") as url:
        yield url


@pytest.fixture(params=["jdbc", "folder"])
def score_table(request, spark, folder):
    if request.param == "folder":
        return FolderScoreTable(folder / "scores")
    return JdbcScoreTable(spark, request.getfixturevalue("database"))


def test_append_is_idempotent_per_write_id(spark, folder):
    table = AppendTable(folder, "id bigint")
    assert table.read().isEmpty()
    for write_id in ("one", "one", None, None):
        table.append(spark.range(1), write_id)
    assert table.read().count() == 3


def test_failed_append_writes_no_rows_and_can_be_retried(spark, folder):
    table = AppendTable(folder, "id bigint")
    with pytest.raises(SPARK_JOB_ERRORS):
        table.append(append_failing_row(spark.range(3), "id"), "one")
    assert table.read().isEmpty()
    table.append(spark.range(3), "one")
    assert table.read().count() == 3


def test_start_from_rejects_initialized_table(spark, folder):
    table = SnapshotTable(folder, "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(RuntimeError, match="already"):
        table.start_from(spark.range(5))


def test_append_rejects_path_traversal_in_write_id(spark, folder):
    with pytest.raises(ValueError, match="write id"):
        AppendTable(folder, "id bigint").append(spark.range(1), "../elsewhere")


def test_upsert_replaces_whole_rows_and_ignores_replayed_write(spark, folder):
    schema = "key string, value int"
    table = SnapshotTable(folder, schema)
    initial_df = create_df(spark, [("a", 1), ("b", 2)], schema)
    table.upsert(initial_df, "key", "one")
    table.upsert(create_df(spark, [("b", None), ("c", 3)], schema), "key", "two")
    table.upsert(initial_df, "key", "one")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 3)]
    assert collect_sorted_rows(table.read_previous()) == [("a", 1), ("b", 2)]


def test_export_is_overwritten_only_on_success(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    overwrite_export(spark.range(5), folder)
    assert collect_sorted_rows(overwrite_export(spark.range(1), folder)) == [(0,)]
    with pytest.raises(SPARK_JOB_ERRORS):
        overwrite_export(append_failing_row(spark.range(2), "id"), folder)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "current"))) == [(0,)]
    assert (tmp_path / "notes.txt").exists()


def test_partition_overwrite_replaces_only_specified_dates(spark, folder):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    schema = "value string, day date"
    initial_df = create_df(spark, [("old", day1), ("old", day2), ("old", day3)], schema)
    overwrite_date_partitions(initial_df, folder, "day", [day1, day2, day3])
    overwrite_date_partitions(
        create_df(spark, [("new", day2)], schema), folder, "day", [day2, day3]
    )
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == [
        ("new", day2),
        ("old", day1),
    ]


def test_scores_round_trip_and_oversized_ids_are_quarantined(
    spark, score_table, folder
):
    oversized_row = ("x" * 256, None, 1.0, 1, 1, 1, "111")
    write_scores(
        create_df(spark, [*SCORE_ROWS, oversized_row], SCORES_SCHEMA),
        score_table,
        folder / "aside",
    )
    stored_df = score_table.read()
    assert stored_df.dtypes == create_df(spark, [], STORED_SCORES_SCHEMA).dtypes
    assert ("2024-08-25 00:00:00", "1.23456789E7") in collect_sorted_rows(
        stored_df, *SCORE_COLUMNS[1:3]
    )
    assert (
        collect_sorted_rows(parse_stored_scores(stored_df), *SCORE_COLUMNS)
        == SCORE_ROWS
    )
    assert collect_sorted_rows(AppendTable(folder / "aside", SCORES_SCHEMA).read()) == [
        oversized_row
    ]


def test_score_append_is_idempotent_and_assigns_ids_above_existing_rows(
    spark, score_table
):
    existing_row = (2**40, None, "", "n/a", "9", None, "", None)
    score_table.restore(create_df(spark, [existing_row], STORED_SCORES_SCHEMA))
    for write_id in ("monday", "monday", "tuesday"):
        score_table.append(
            cast_scores_to_string(create_df(spark, SCORE_ROWS, SCORES_SCHEMA)), write_id
        )
    first_row, *appended_rows = collect_sorted_rows(score_table.read())
    assert first_row == existing_row
    assert (
        len(appended_rows)
        == len({row[0] for row in appended_rows})
        == 2 * len(SCORE_ROWS)
    )


def test_jdbc_read_balances_partitions_with_sparse_ids(spark, database):
    row_ids = [1, *range(10**10, 10**10 + 97), 2**62]
    table = JdbcScoreTable(spark, database, connections=4)
    table.restore(
        create_df(
            spark, [(row_id, *[None] * 7) for row_id in row_ids], STORED_SCORES_SCHEMA
        )
    )
    assert collect_sorted_rows(table.read(), "transaction_id") == [
        (row_id,) for row_id in row_ids
    ]
    partition_counts_df = (
        table.read().groupBy(F.spark_partition_id().alias("task")).count()
    )
    assert collect_sorted_rows(partition_counts_df) == [
        (0, 25),
        (1, 25),
        (2, 25),
        (3, 24),
    ]


def test_jdbc_append_deduplicates_rows_from_task_retries(spark, database):
    table = JdbcScoreTable(spark, database)
    scores_df = cast_scores_to_string(create_df(spark, SCORE_ROWS, SCORES_SCHEMA))
    table.append(scores_df.union(scores_df))
    assert table.read().count() == len(SCORE_ROWS)


def test_failed_jdbc_append_rolls_back(spark, database, monkeypatch):
    table = JdbcScoreTable(spark, database)
    scores_df = cast_scores_to_string(create_df(spark, SCORE_ROWS, SCORES_SCHEMA))
    with pytest.raises(SPARK_JOB_ERRORS):
        table.append(
            append_failing_row(scores_df.repartition(2), "total_price"), "monday"
        )

    original_run = Transaction.run

    def fail_after_copy(self, sql):
        original_run(self, sql)
        if "SELECT DISTINCT" in sql:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "run", fail_after_copy)
        table.append(scores_df, "monday")
    assert table.read().isEmpty()

    table.append(scores_df, "monday")
    assert table.read().count() == len(SCORE_ROWS)
    with transaction(spark, database, {}) as txn:
        assert (
            txn.number("SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'") == 2
        )


def test_jdbc_append_retry_copies_only_uncommitted_buckets(
    spark, database, monkeypatch
):
    table = JdbcScoreTable(spark, database, connections=3, transaction_rows=50)
    score_rows = [(f"c{i:03d}", *SCORE_ROWS[0][1:]) for i in range(300)]
    scores_df = cast_scores_to_string(create_df(spark, score_rows, SCORES_SCHEMA))
    original_run = Transaction.run

    def fail_on_third_bucket(self, sql):
        if "('monday', 2, 7)" in sql:
            raise ConnectionError
        original_run(self, sql)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "run", fail_on_third_bucket)
        table.append(scores_df, "monday")
    assert 0 < table.read().count() < len(score_rows)

    table.append(scores_df.union(scores_df), "monday")
    assert collect_sorted_rows(table.read(), "customer_id") == [
        row[:1] for row in score_rows
    ]


def test_copy_statement_uses_mysql_casts_and_quoting(spark):
    table = JdbcScoreTable(spark, "jdbc:mysql://db.example/shop")
    assert table.copy_statement("stage", ["rfm_score"], 1, 2) == (
        "INSERT INTO rfm_scores (rfm_score) SELECT rfm_score FROM (SELECT DISTINCT "
        "CAST(`rfm_score` AS CHAR(255)) AS rfm_score, `row_hash` AS row_hash FROM stage "
        f"WHERE `row_hash` BETWEEN 0 AND {2**63 - 1}) AS staged"
    )


def test_mysql_table_has_auto_increment_key_and_seven_varchar_columns(spark):
    table = JdbcScoreTable(spark, "jdbc:mysql://db.example/shop")
    key_definition, *column_definitions = table.definitions()["rfm_scores"].split(", ")
    assert key_definition == "transaction_id BIGINT AUTO_INCREMENT PRIMARY KEY"
    assert column_definitions == [f"{name} VARCHAR(255)" for name in SCORE_COLUMNS]


def test_jdbc_table_hides_credentials_and_rejects_sql_injection_in_name(spark):
    # Dummy password for testing only.
    table = JdbcScoreTable(
        spark, "jdbc:x?password=made-up", properties={"password": "made-up"}
    )
    assert "made-up" not in repr(table)
    with pytest.raises(ValueError, match="table name"):
        JdbcScoreTable(spark, "jdbc:x", "scores; SELECT 1")


def test_plans_use_jdbc_url_from_session_config(spark, database):
    spark.conf.set(JDBC_URL_SETTING, database)
    try:
        with new_score_table(spark) as table:
            assert table.url == database
    finally:
        spark.conf.unset(JDBC_URL_SETTING)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_uses_folder_table_instead_of_embedded_database(
    spark, monkeypatch, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with new_score_table(spark) as table:
        assert isinstance(table, FolderScoreTable)


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = storage.materialize(spark.range(3), "test").inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


def test_temporary_scratch_cleans_up_only_its_own_tables(spark):
    retained_df = storage.materialize(spark.range(3), "lasting")
    with storage.temporary_scratch(spark):
        temp_folder = storage.new_scratch_folder(spark, "passing")
        temp_folder.create()
    assert not temp_folder.exists()
    assert retained_df.count() == 3


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert storage.new_scratch_folder(spark, "test").path.startswith("file://")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.new_scratch_folder(spark, "test")
