"""Reconciliation of card cash deposits on Spark: requests, wallet credits,
limit top-ups and the partner bank's daily report."""

__version__ = "0.1.0"
