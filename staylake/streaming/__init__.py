"""Structured Streaming jobs that keep clean tables and rollups current."""
