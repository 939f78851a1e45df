"""Batch jobs that write to stored tables. Each can be safely interrupted and rerun."""
