"""Spark ingestion, keyed tables and analytics for stock trades and forum discussion."""

__version__ = "0.1.0"
