"""JSON parsing and serialization expressions that never raise, regardless of the input data."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillrank.schemas import BASKET_TYPE, MESSAGE_SCHEMA, RAW_MESSAGE_SCHEMA

# By default, Spark accepts single quotes and parses a price of "NaN" as a number.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string. Possessive quantifiers avoid a stack overflow on long input.
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# JSON allows duplicate object keys, but Spark's variant type rejects them by default.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def parse_json(text: Column, schema: ArrayType | str, **options: str) -> Column:
    """Parse strict JSON with an explicit schema."""
    return F.from_json(text, schema, {**STRICT_JSON_OPTIONS, **options})


def parse_basket(text: Column) -> Column:
    """Parse an array of items or a single item into a basket, returning null for other input.

    A price or quantity of the wrong JSON type becomes null; the item's other fields are preserved.
    """
    return parse_json(text, BASKET_TYPE)


def parse_purchase(text: Column) -> Column:
    """Parse a message value using :data:`tillrank.schemas.MESSAGE_SCHEMA`.

    Returns null if the value is not a JSON object. Nearly all messages match the schema and are
    parsed once. The rest are reparsed with every field as a string, which distinguishes malformed
    JSON from an item with a type mismatch and handles single-object or string-encoded baskets.
    """

    def parse_and_apply(
        source: Column, schema: str, handler: Callable[[Column], Column]
    ) -> Column:
        # "misfit" is the corrupt record column. Binding the record to a lambda argument ensures
        # that it is parsed only once.
        record = parse_json(
            source, f"{schema}, misfit string", columnNameOfCorruptRecord="misfit"
        )
        return F.transform(F.array(record), handler)[0]

    def handle_raw_record(raw_record: Column) -> Column:
        purchase = raw_record.dropFields("misfit").withField(
            "product", parse_basket(raw_record["product"])
        )
        return F.when(raw_record["misfit"].isNull(), purchase)

    def handle_typed_record(typed_record: Column) -> Column:
        fallback = parse_and_apply(
            typed_record["misfit"], RAW_MESSAGE_SCHEMA, handle_raw_record
        )
        return F.when(
            typed_record["misfit"].isNull(), typed_record.dropFields("misfit")
        ).otherwise(fallback)

    return parse_and_apply(text, MESSAGE_SCHEMA, handle_typed_record)


def to_compact_json(value: Column | str) -> Column:
    """Serialize a value as compact JSON, including null fields at every nesting level."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def strict_json_array_length(text: Column) -> Column:
    """Return the length of a JSON array, or null for other input. Stricter than the built-in."""
    return F.array_size(parse_json(text, "array<string>"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return strict_json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(
        1
    )


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a string, the only JSON type that casts to binary."""
    return value.try_cast("binary").isNotNull()


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    return (
        F.when(is_json_string(value), "string")
        .when(F.is_variant_null(value), "null")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.cast("string").isin("true", "false"), "boolean")
        .otherwise("number")
    )


def prevent_inlining(expression: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into downstream filters.

    Predicate pushdown inlines projected expressions, so a filter on parsed JSON would reparse the
    text for every field it references. A generator blocks the pushdown, even if it emits one row.
    """
    return F.explode(F.array(expression))
