"""Readers for the input tables, validated ingest and table writers."""
