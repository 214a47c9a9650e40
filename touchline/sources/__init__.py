"""Readers and writers: staging tables, CSV deliveries and model tables."""
