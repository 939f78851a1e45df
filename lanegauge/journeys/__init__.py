"""Parcel-level and attempt-level analysis of the data underlying the daily metrics."""
