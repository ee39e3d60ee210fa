"""Ingestion, lookup and analysis of advertising events on Apache Spark."""

__version__ = "0.1.0"
