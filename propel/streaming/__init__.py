"""Structured Streaming versions of the purchase ingest and the monthly target."""
