"""Read folders of JSON purchase files.

A file is either JSON Lines, with a record or an array of records on each line, or a single
multiline array of records. Malformed lines are skipped.
"""

import re
from collections.abc import Iterator
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tillrank.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    prevent_inlining,
    is_json,
    parse_json,
)
from tillrank.operators.joins import lookup_join
from tillrank.operators.lines import parse_purchases
from tillrank.schemas import RAW_RECORD_SCHEMA
from tillrank.session import session_settings
from tillrank.sources.json_arrays import extract_array_elements, find_array_files

Layout = Literal["lines", "arrays", "mixed"]

# Maps the type names Spark reports for variants to the types used to read JSON files.
_TYPE_REPLACEMENTS = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VARIANT": "STRING",
    "VOID": "STRING",
}
_QUOTED_NAME_OR_TYPE = re.compile(
    r"`[^`]*`|\b(OBJECT|DECIMAL|VARIANT|VOID)\b(?!:)(?:\([\d,]+\))?"
)


def read_purchase_files(
    spark: SparkSession, folder: str, layout: Layout = "mixed"
) -> DataFrame:
    """Read typed purchases from a folder of JSON files. Fields of the wrong type become null."""
    return parse_purchases(read_records(spark, folder, RAW_RECORD_SCHEMA, layout))


def read_records(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    layout: Layout = "mixed",
) -> DataFrame:
    """Read one row per JSON record in a folder, inferring the schema if none is given.

    Setting ``layout`` to ``lines`` or ``arrays`` skips the scan that detects each file's layout.
    """
    json_df = read_json_texts(spark, folder, layout)
    if schema is None:
        schema = infer_schema(json_df)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return _parse_records(json_df, schema).select("record.*")


def read_json_texts(
    spark: SparkSession, folder: str, layout: Layout = "mixed"
) -> DataFrame:
    """Read raw JSON into ``value``, with one row per line or per element of a multiline array.

    All files are read line by line and can be split across tasks; none is loaded whole.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    if layout == "lines":
        return lines_df
    indexed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    if layout == "arrays":
        return extract_array_elements(indexed_df)
    array_files_df = find_array_files(indexed_df)
    if array_files_df is None:
        return lines_df
    elements_df = extract_array_elements(
        lookup_join(indexed_df, array_files_df, "file", "left_semi")
    )
    return (
        lookup_join(indexed_df, array_files_df, "file", "left_anti")
        .select("value")
        .union(elements_df)
    )


def infer_schema(json_df: DataFrame) -> StructType:
    """Infer the narrowest schema that fits every record from :func:`read_json_texts`.

    Fields with incompatible types or only null values become strings. Integers are ``bigint``,
    widened to ``double`` when mixed with other numbers.
    """
    records_df = _parse_records(json_df, MapType(StringType(), VariantType()))
    schema_agg = F.schema_of_variant_agg(F.to_variant_object("record"))
    settings = {**ALLOW_DUPLICATE_KEYS_CONF, "spark.sql.caseSensitive": "true"}
    with session_settings(json_df.sparkSession, settings):
        merged_schema = records_df.agg(schema_agg).first()[0]
    if not merged_schema.startswith("OBJECT"):
        return StructType()
    ddl = _QUOTED_NAME_OR_TYPE.sub(
        lambda match: _TYPE_REPLACEMENTS.get(match[1], match[0]), merged_schema
    )
    return StructType.fromDDL(ddl)


def iter_field_paths(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield each field path in a nested schema, such as ``product[].price``, with its type name."""
    if path is not None:
        is_nested = isinstance(data_type, (StructType, ArrayType))
        yield path, data_type.typeName() if is_nested else data_type.simpleString()
    if isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        prefix = "" if path is None else f"{path}."
        for field in data_type:
            yield from iter_field_paths(field.dataType, prefix + field.name)


def _parse_records(json_df: DataFrame, record_type: DataType) -> DataFrame:
    """Parse single records and arrays of records into ``record`` rows, dropping any other input."""
    # Spark's parser stops after the first value. Wrapping in brackets lets it detect trailing text.
    text = F.col("value")
    is_array = text.rlike(r"\A\s*\[")
    bracketed = F.concat(F.lit("["), text, F.lit("]"))
    array_json = F.when(~is_array, bracketed).when(is_json(text), text)
    records = prevent_inlining(parse_json(array_json, ArrayType(record_type)))
    return (
        json_df.select(is_array.alias("is_array"), records.alias("records"))
        .filter(F.col("is_array") | (F.array_size("records") == 1))
        .filter(F.forall("records", F.isnotnull))
        .select(F.explode("records").alias("record"))
    )
