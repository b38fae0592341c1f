"""Structured Streaming jobs that process a topic's available messages, checkpoint and stop."""
