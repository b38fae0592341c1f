"""Idempotent output sinks. A failed write can be retried without duplicating rows."""
