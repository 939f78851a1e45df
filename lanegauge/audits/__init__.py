"""Audits for data that the metrics and reports silently drop, misattribute or double-count."""
