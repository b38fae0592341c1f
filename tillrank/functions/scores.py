"""Expressions for quartile scores (1 to 4) and the combined three-digit RFM code."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DIGIT_COLUMNS = ("recency_score", "frequency_score", "monetary_score")


def quartile_score(
    value: Column,
    cut_points: Sequence[float | Column] | None,
    higher_is_better: bool = True,
    null_score: int | None = None,
) -> Column:
    """Score a value against three quartile cut points, each an inclusive upper bound.

    Unlike with ``ntile``, ties always get the same score. If the value or the cut points are
    missing, the last bucket applies. ``null_score``, if set, overrides this for null values.
    """
    # Null cut points would constant-fold the score, making a join on the RFM code a cross join.
    q1, q2, q3 = cut_points or [-math.inf] * 3
    bucket = (
        F.when(value <= q1, 1).when(value <= q2, 2).when(value <= q3, 3).otherwise(4)
    )
    score = bucket if higher_is_better else 5 - bucket
    return (
        score
        if null_score is None
        else F.when(value.isNull(), null_score).otherwise(score)
    )


def rfm_code() -> Column:
    """Concatenate the recency, frequency and monetary score columns, e.g. ``"411"``."""
    return F.concat(*(F.col(name).cast("string") for name in SCORE_DIGIT_COLUMNS))
