"""Loyalty, order, delivery and recipe analytics for food businesses, on Apache Spark."""

__version__ = "0.1.0"
