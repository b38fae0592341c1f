"""Recency, frequency and monetary (RFM) scoring of customers on Apache Spark."""

from tillrank.operators.scoring import score_purchases
from tillrank.rules import ScoringRules

__all__ = ["ScoringRules", "score_purchases"]
