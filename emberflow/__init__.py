"""Spark jobs for a fire department's incident feed.

Loads the feed incrementally with keyed upserts (batch or Structured
Streaming), stages coded and geographic fields, builds a star schema, checks
keys and references, and publishes marts and reports.
"""

__version__ = "0.1.0"
