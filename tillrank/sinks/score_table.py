"""The append-only score table: an auto-increment row id and the seven score columns as strings."""

import logging
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.operators.stored_scores import cast_scores_to_string, fits_column_width
from tillrank.schemas import (
    SCORE_COLUMNS,
    SCORES_SCHEMA,
    STORED_SCORES_SCHEMA,
    STORED_COLUMN_WIDTH,
)
from tillrank.sinks.jdbc import Transaction, transaction
from tillrank.sinks.tables import AppendTable, resolve_write_id
from tillrank.storage import Folder

logger = logging.getLogger(__name__)

ROW_ID_COLUMN = "transaction_id"


class ScoreTable(Protocol):
    """A table with the schema :data:`tillrank.schemas.STORED_SCORES_SCHEMA`."""

    def create(self) -> None:
        """Create the table if it doesn't exist. Writes also create it automatically."""

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append string-typed rows with ids above all existing ones, unless already committed."""

    def restore(self, stored_scores: DataFrame) -> None:
        """Populate a new table from a dump of another, preserving the row ids."""

    def read(self) -> DataFrame:
        """Return all rows as stored."""


def write_scores(
    scores: DataFrame,
    table: ScoreTable,
    quarantine_folder: Folder,
    write_id: str | None = None,
) -> None:
    """Append one run's scores to the table, quarantining rows that exceed its column width."""
    AppendTable(quarantine_folder, SCORES_SCHEMA).append(
        scores.filter(~fits_column_width()), write_id
    )
    table.append(cast_scores_to_string(scores.filter(fits_column_width())), write_id)


class _Dialect(NamedTuple):
    """Database-specific syntax and settings. The defaults follow standard SQL."""

    identity: str = "GENERATED BY DEFAULT AS IDENTITY"
    restart_identity: str = f"ALTER COLUMN {ROW_ID_COLUMN} RESTART WITH"
    text_cast: str = "VARCHAR"
    row_after: str = "OFFSET {} ROWS FETCH FIRST ROW ONLY"
    width: int = STORED_COLUMN_WIDTH
    quote: str = '"'
    properties: Mapping[str, str] = {}


_DIALECTS = {
    "mysql": _Dialect(
        identity="AUTO_INCREMENT",
        restart_identity="AUTO_INCREMENT =",
        text_cast="CHAR",
        row_after="LIMIT 1 OFFSET {}",
        quote="`",
        # Without these, the connector sends batches row by row and buffers entire result sets.
        properties={"rewriteBatchedStatements": "true", "useCursorFetch": "true"},
    ),
    # Derby measures string length in UTF-16 code units, and one character may need two.
    "derby": _Dialect(width=2 * STORED_COLUMN_WIDTH),
}


@dataclass(frozen=True)
class JdbcScoreTable:
    """A score table backed by MySQL or a database with standard SQL identity columns.

    Spark's JDBC writer commits each task separately, so a lost executor or a retried job would
    create duplicates. Instead, tasks write to a staging table whose rows are bucketed by hash.
    Concurrent transactions each copy one bucket's distinct rows to the score table and record the
    commit in ``<name>_writes``. A retry with the same write id and rows copies only the missing
    buckets. Until all buckets are committed, readers can see part of a multi-bucket write.

    Attributes:
        properties: Connection properties, such as ``user`` and ``password``.
        connections: Maximum number of concurrent read or write connections.
        transaction_rows: Approximate maximum number of rows copied per transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = "rfm_scores"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    transaction_rows: int = 50_000

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"not a plain table name: {self.name!r}")

    def create(self) -> None:
        with self._database() as txn:
            for name, columns in self.definitions().items():
                if not txn.has_table(name):
                    txn.run(f"CREATE TABLE {name} ({columns})")

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        self._insert(df.select(*SCORE_COLUMNS), resolve_write_id(write_id))

    def restore(self, stored_scores: DataFrame) -> None:
        self._insert(stored_scores.select(ROW_ID_COLUMN, *SCORE_COLUMNS), "restore")
        with self._database() as txn:
            max_id = txn.number(f"SELECT MAX({ROW_ID_COLUMN}) FROM {self.name}")
            txn.run(
                f"ALTER TABLE {self.name} {self._dialect.restart_identity} {max_id + 1}"
            )

    def read(self) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.name,
            predicates=self._even_ranges(),
            properties=self._spark_options,
        )
        df = df.toDF(*map(str.lower, df.columns))
        return df.select(F.col(ROW_ID_COLUMN).cast("bigint"), *SCORE_COLUMNS)

    def definitions(self) -> dict[str, str]:
        """Return the column DDL for the score table and its commit log, keyed by table name."""
        score_ddl = ", ".join(
            f"{column} VARCHAR({self._dialect.width})" for column in SCORE_COLUMNS
        )
        return {
            self.name: f"{ROW_ID_COLUMN} BIGINT {self._dialect.identity} PRIMARY KEY, {score_ddl}",
            self._writes: (
                "write_id VARCHAR(128), bucket INT, buckets INT, PRIMARY KEY (write_id, bucket)"
            ),
        }

    def copy_statement(
        self, staging_table: str, columns: list[str], bucket: int, num_buckets: int
    ) -> str:
        """Build the SQL that copies the distinct staged rows in one equal-width hash bucket."""

        def select_expr(column: str) -> str:
            expr = self._quoted(column)
            if column in SCORE_COLUMNS:
                expr = (
                    f"CAST({expr} AS {self._dialect.text_cast}({self._dialect.width}))"
                )
            return f"{expr} AS {column}"

        column_list = ", ".join(columns)
        select_list = ", ".join(
            select_expr(column) for column in [*columns, "row_hash"]
        )
        start, end = (
            2**64 * boundary // num_buckets - 2**63 for boundary in (bucket, bucket + 1)
        )
        return (
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} "
            f"FROM (SELECT DISTINCT {select_list} FROM {staging_table} "
            f"WHERE {self._quoted('row_hash')} BETWEEN {start} AND {end - 1}) AS staged"
        )

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(
            self.url.removeprefix("jdbc:").partition(":")[0], _Dialect()
        )

    @property
    def _spark_options(self) -> dict[str, str]:
        return {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            **self._dialect.properties,
            **self.properties,
        }

    @property
    def _writes(self) -> str:
        return f"{self.name}_writes"

    def _insert(self, df: DataFrame, write_id: str) -> None:
        self.create()
        from_clause = f"FROM {self._writes} WHERE write_id = '{write_id}'"
        with self._database() as txn:
            num_buckets = txn.number(f"SELECT MAX(buckets) {from_clause}")
            committed_buckets = set(txn.numbers(f"SELECT bucket {from_clause}"))
        if num_buckets and len(committed_buckets) == num_buckets:
            logger.info("table %s already holds write %s", self.name, write_id)
            return

        staging_table = f"{self.name}_staging_{uuid.uuid4().hex[:12]}"

        def commit_bucket(bucket: int) -> None:
            log_entry = f"'{write_id}', {bucket}, {num_buckets}"
            with self._database() as txn:
                txn.run(f"INSERT INTO {self._writes} VALUES ({log_entry})")
                txn.run(
                    self.copy_statement(staging_table, df.columns, bucket, num_buckets)
                )

        try:
            # Collations may ignore padding or case; the hash keeps such ids distinct.
            df.withColumn("row_hash", F.xxhash64(*df.columns)).write.jdbc(
                self.url, staging_table, properties=self._spark_options
            )
            with self._database() as txn:
                staged_count = txn.number(f"SELECT COUNT(*) FROM {staging_table}")
                num_buckets = num_buckets or staged_count // self.transaction_rows + 1
                if num_buckets > 1:
                    row_hash = self._quoted("row_hash")
                    txn.run(
                        f"CREATE INDEX {staging_table}_hash ON {staging_table} ({row_hash})"
                    )
            with ThreadPoolExecutor(self.connections) as pool:
                list(
                    pool.map(
                        commit_bucket,
                        sorted(set(range(num_buckets)) - committed_buckets),
                    )
                )
            logger.info(
                "table %s took write %s in %d parts", self.name, write_id, num_buckets
            )
        finally:
            with self._database() as txn:
                if txn.has_table(staging_table):
                    txn.run(f"DROP TABLE {staging_table}")

    def _quoted(self, column: str) -> str:
        return f"{self._dialect.quote}{column}{self._dialect.quote}"

    def _even_ranges(self) -> list[str]:
        """Build partition predicates that split the existing rows evenly across connections.

        Row ids have gaps, so Spark's equal-width ranges could assign nearly all rows to one task.
        The boundaries are found by paging through the primary key index instead.
        """
        with self._database() as txn:
            num_rows, min_id, max_id = (
                txn.number(f"SELECT {aggregate}({ROW_ID_COLUMN}) FROM {self.name}")
                for aggregate in ("COUNT", "MIN", "MAX")
            )
            partition_size = num_rows // self.connections + 1
            boundaries = [min_id]
            while len(boundaries) * partition_size < num_rows:
                from_clause = (
                    f"FROM {self.name} WHERE {ROW_ID_COLUMN} >= {boundaries[-1]}"
                )
                offset_clause = f"ORDER BY {ROW_ID_COLUMN} {self._dialect.row_after.format(partition_size)}"
                boundaries.append(
                    txn.number(f"SELECT {ROW_ID_COLUMN} {from_clause} {offset_clause}")
                )
        ranges = pairwise([*boundaries, max_id + 1])
        return [
            f"{ROW_ID_COLUMN} BETWEEN {start} AND {end - 1}" for start, end in ranges
        ]

    def _database(self) -> AbstractContextManager[Transaction]:
        return transaction(self.spark, self.url, self.properties)


class FolderScoreTable:
    """A score table backed by Parquet files, for customer volumes too large for a database."""

    def __init__(self, folder: Folder) -> None:
        self._table = AppendTable(folder, STORED_SCORES_SCHEMA)

    def create(self) -> None:
        self._table.folder.create()

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        max_id = self.read().agg(F.max(ROW_ID_COLUMN)).first()[0] or 0
        df_with_ids = df.withColumn(
            ROW_ID_COLUMN, F.monotonically_increasing_id() + (max_id + 1)
        )
        self._table.append(df_with_ids, write_id)

    def restore(self, stored_scores: DataFrame) -> None:
        self._table.start_from(stored_scores)

    def read(self) -> DataFrame:
        return self._table.read()
