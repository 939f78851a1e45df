"""Queries that run the write jobs and return their persisted output."""
