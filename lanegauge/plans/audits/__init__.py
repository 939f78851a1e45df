"""Queries that audit the source tables, the metrics build and the metrics load."""
