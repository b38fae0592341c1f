"""Models trained on recency, frequency and monetary (RFM) metrics."""
