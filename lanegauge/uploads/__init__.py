"""Validate user-uploaded CSV files and compute their impact on the dataset."""
