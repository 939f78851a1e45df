"""Queries on individual parcels, their delivery attempts and data arrival latency."""
