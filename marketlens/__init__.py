"""Ingest, storage and analysis of periodic market snapshots on Apache Spark."""

__version__ = "0.1.0"
