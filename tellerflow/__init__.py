"""Tellerflow: payment transactions from channel feeds to a star schema, on Spark."""

__version__ = "0.1.0"
