"""Structured Streaming jobs over the staging table."""
