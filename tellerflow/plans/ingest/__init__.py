"""Ingest channel feeds and buffered records into the operational tables."""
