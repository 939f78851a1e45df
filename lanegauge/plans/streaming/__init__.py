"""Queries that replay full source tables through the streaming pipelines."""
