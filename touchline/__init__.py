"""Normalise flat match records into a dimensional model and analyse it on Spark."""

__version__ = "0.1.0"
