"""Queries that build the daily metrics and their stages."""
