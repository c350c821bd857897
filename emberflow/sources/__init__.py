"""Readers of stored tables and of the landed JSON feed."""
