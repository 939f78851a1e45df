"""Queries for the dashboard, its drill-down and its downloads."""
