"""Configuration for RFM scoring."""

from dataclasses import dataclass
from datetime import date

# Reference date for recency, and the purchase date format used by producers.
AS_OF = date(2024, 8, 26)
DATE_FORMAT = "MM/dd/yyyy"

# Prediction horizon for backtests and models.
HORIZON_DAYS = 90


@dataclass(frozen=True)
class ScoringRules:
    """Settings for computing RFM scores from purchases.

    Attributes:
        as_of: Reference date for recency. It shifts values and cut points equally, so it never
            changes a score.
        date_format: Spark datetime pattern for purchase dates. Non-matching values parse to null.
        null_score: Score assigned to a null metric. By default a null metric falls in the last
            bucket, which is the worst recency score but the *best* monetary score.
        rank_error: Zero for exact quartiles; otherwise the relative error allowed in the rank of
            a cut point, as a fraction of the customer count.
    """

    as_of: date = AS_OF
    date_format: str = DATE_FORMAT
    null_score: int | None = None
    rank_error: float = 0.0

    def __post_init__(self) -> None:
        if self.null_score not in (None, 1, 2, 3, 4):
            raise ValueError(f"null_score must be from 1 to 4, not {self.null_score}")
        if not 0 <= self.rank_error < 1:
            raise ValueError(
                f"rank_error must be at least 0 and below 1, not {self.rank_error}"
            )


DEFAULT_RULES = ScoringRules()
