"""Approximate queries with stated error bounds, using compact sketches that can be persisted and merged."""
