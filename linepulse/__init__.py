"""Batch and streaming analytics for broadband session accounting records (CDRs) on Apache Spark."""

__version__ = "0.1.0"
