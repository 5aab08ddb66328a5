"""Streaming services.

Each service stores its checkpoint and outputs in one folder, and resumes from there without losing or
duplicating rows. None sets a watermark, so late-arriving payments are never dropped.
"""
