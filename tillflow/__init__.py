"""Batch and streaming analytics for sales, payments, server logs and metrics on Apache Spark."""

__version__ = "0.1.0"
