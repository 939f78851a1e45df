"""Queries over uploaded CSV files."""
