"""Advertising funnel analytics on Spark: ingestion, rollups, alerts, reports and models."""

__version__ = "0.1.0"
