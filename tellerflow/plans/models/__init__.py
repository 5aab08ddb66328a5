"""Scoring and forecasting models, trained with Spark ML or DataFrame aggregations."""
