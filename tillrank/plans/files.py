"""Plans for reading and scoring a folder of JSON purchase files."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillrank.jobs.batch_scoring import score_json_files
from tillrank.operators.lines import explode_line_items
from tillrank.plans.inputs import unpack_export_files
from tillrank.sources.json_files import (
    iter_field_paths,
    infer_schema,
    read_json_texts,
    read_purchase_files,
)


def json_files_to_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the baskets in the JSON files into line items, keeping the transaction id."""
    purchases = read_purchase_files(spark, unpack_export_files(spark, data_dir))
    return explode_line_items(purchases, names=True).select(
        "transaction_id", "name", "price", "quantity", "customer_id", "purchase_date"
    )


def rfm_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers in the files, using unrounded spend and counting transaction ids as frequency."""
    return score_json_files(spark, unpack_export_files(spark, data_dir)).select(
        "customer_id",
        "purchase_date",
        "total_price",
        "recency_score",
        "monetary_score",
        "frequency_score",
        "rfm_score",
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path in the JSON files with its inferred type."""
    schema = infer_schema(
        read_json_texts(spark, unpack_export_files(spark, data_dir), "lines")
    )
    output_schema = pa.schema({"field_path": pa.string(), "field_type": pa.string()})
    field_paths = pa.array(iter_field_paths(schema), pa.struct(output_schema))
    return spark.createDataFrame(pa.Table.from_struct_array(field_paths))
