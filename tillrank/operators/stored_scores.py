"""Conversion and validation for the string-typed schema of the SQL score table."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import utc_day
from tillrank.functions.scores import SCORE_DIGIT_COLUMNS
from tillrank.schemas import SCORE_COLUMNS, STORED_COLUMN_WIDTH

# Required formats for stored strings. Some databases append ".0" to timestamps.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.0)?\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_RFM_CODE_PATTERN = r"\A[1-4]{3}\z"
_SCORE_DIGITS = ("1", "2", "3", "4")


def cast_scores_to_string(scores: DataFrame) -> DataFrame:
    """Cast the score columns to strings, preserving nulls."""
    midnight = F.concat(utc_day("purchase_date").cast("string"), F.lit(" 00:00:00"))
    return scores.withColumn("purchase_date", midnight).select(
        *(F.col(name).cast("string") for name in SCORE_COLUMNS)
    )


def fits_column_width() -> Column:
    """Check that a score row fits the table's column width. Only the customer id can exceed it."""
    return F.length("customer_id") <= STORED_COLUMN_WIDTH


def parse_stored_scores(stored_scores: DataFrame) -> DataFrame:
    """Parse stored strings into typed columns and add ``is_valid``.

    The table can be edited manually, so values that don't match the expected format become null. A
    row is valid if it has a customer id, three scores and an RFM code equal to their concatenation.
    """
    raw_timestamp = F.col("purchase_date")
    raw_price = F.col("total_price")
    raw_code = F.col("rfm_score")
    timestamp = F.concat(F.substring(raw_timestamp, 1, 19), F.lit("Z")).try_cast(
        "timestamp"
    )
    price = raw_price.try_cast("double")
    is_valid_code = raw_code.rlike(_RFM_CODE_PATTERN)
    digit_checks = (
        F.col(name) == F.substring(raw_code, i, 1)
        for i, name in enumerate(SCORE_DIGIT_COLUMNS, 1)
    )
    is_valid = reduce(
        and_, digit_checks, F.col("customer_id").isNotNull() & is_valid_code
    )
    return stored_scores.withColumns(
        {
            "purchase_date": F.when(raw_timestamp.rlike(_TIMESTAMP_PATTERN), timestamp),
            "total_price": F.when(
                raw_price.rlike(_NUMBER_PATTERN) & (F.abs(price) < math.inf), price
            ),
            **{
                c: F.when(F.col(c).isin(*_SCORE_DIGITS), F.col(c).try_cast("int"))
                for c in SCORE_DIGIT_COLUMNS
            },
            "rfm_score": F.when(is_valid_code, raw_code),
            "is_valid": is_valid.eqNullSafe(True),
        }
    )


def get_valid_scores(stored_scores: DataFrame) -> DataFrame:
    """Parse the stored scores and return only the valid rows."""
    return parse_stored_scores(stored_scores).filter("is_valid").drop("is_valid")


def current_scores(stored_scores: DataFrame) -> DataFrame:
    """Return each customer's latest valid row by ``transaction_id``, with typed columns."""
    latest_row = F.max_by(
        F.struct("transaction_id", *SCORE_COLUMNS[1:]), "transaction_id"
    )
    return (
        get_valid_scores(stored_scores)
        .groupBy("customer_id")
        .agg(latest_row.alias("newest"))
        .select("customer_id", "newest.*")
    )
