"""Document keys and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.session import session_settings
from tillrank.storage import materialize, new_scratch_folder, temporary_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns that identify a document and define its sort order in the corpus.
DOC_KEY_COLUMNS = ["rank", "tag"]
NULL_SORT_KEY = 2**63 - 1

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def id_to_sort_key(id_column: str) -> Column:
    """Convert an id column to a sort key that orders nulls last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_SORT_KEY))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Compute :data:`DOC_KEY_COLUMNS` and nest all original columns in the struct ``row``."""
    return docs.select(
        id_to_sort_key("doc_id").alias("rank"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"),
        F.struct("*").alias("row"),
    )


def row_text() -> Column:
    """Return the text of a :func:`with_document_key` row, with null as an empty string."""
    return F.coalesce("row.text", F.lit(""))


def row_text_bytes() -> Column:
    """Return the text of a :func:`with_document_key` row as UTF-8 bytes, aliased to ``text``."""
    return row_text().cast("binary").alias("text")


def join_findings(
    documents: DataFrame, findings: DataFrame, keep_text: bool = True
) -> DataFrame:
    """Left join findings to :func:`with_document_key` rows, without sorting the texts.

    ``findings`` must have at most one row per document key.
    """
    if not keep_text:
        documents = documents.withColumn("row", F.col("row").dropFields("text"))
    return documents.join(findings.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")


def merge_result_columns(df: DataFrame, results: Column) -> DataFrame:
    """Flatten ``row`` and append the fields of ``results``, replacing columns of the same name."""
    structs_df = df.select("row", results.alias("results"))
    columns = {
        name.lower(): F.col(struct_name)[name].alias(name)
        for struct_name in structs_df.columns
        for name in structs_df.schema[struct_name].dataType.names
    }
    return structs_df.select(*columns.values())


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def materialize_stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in the shared folder and clean up its shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, label)


@contextmanager
def only_result(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves one result; delete the block's other scratch tables on exit."""
    path = new_scratch_folder(spark, label).path

    def save_result(df: DataFrame) -> DataFrame:
        with session_settings(spark, _MATERIALIZE_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with temporary_scratch(spark):
        yield save_result
