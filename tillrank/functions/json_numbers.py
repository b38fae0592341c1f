"""Preserve JSON numeric literals that Spark's parser would otherwise reformat or round."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillrank.functions.json_text import JSON_STRING_PATTERN

# Prefix that identifies quoted numbers. Randomized so that producers cannot spoof it.
_NUMBER_MARKER = uuid.uuid4().hex[-15:]
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def quote_numbers(text: Column) -> Column:
    """Encode numbers in JSON arrays and objects as prefixed strings. Invalid JSON stays invalid."""
    next_number_pattern = (
        rf'\G((?:{JSON_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    )
    return F.regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(text: Column) -> Column:
    """Restore the numeric literals encoded by :func:`quote_numbers`."""
    return F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]++)"', "$1")


def extract_quoted_number(value: Column) -> Column:
    """Return the original literal of a parsed quoted number, or null for any other string."""
    return F.when(
        value.startswith(_NUMBER_MARKER),
        F.substr(value, F.lit(len(_NUMBER_MARKER) + 1)),
    )


def format_shortest_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. 1.5, 10000000.0, 1e+16 or 1.5e-05."""

    def normalize_notation(scientific: Column) -> Column:
        padded = scientific.try_cast("decimal(38, 21)").cast("string")
        fixed_point = F.regexp_replace(padded, r"(?<!\.)0+$", "")
        return (
            F.when(value == 0, value.cast("string"))
            .when((F.abs(value) >= 1e-4) & (F.abs(value) < 1e16), fixed_point)
            .otherwise(F.replace(scientific, F.lit("Infinity"), F.lit("inf")))
        )

    candidates = F.array(
        *(F.format_string(f"%.{precision}e", value) for precision in range(17))
    )
    return F.transform(
        F.filter(candidates, lambda x: x.cast("double") == value), normalize_notation
    )[0]
