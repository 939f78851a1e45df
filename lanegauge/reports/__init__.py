"""Dashboard reporting: metric loading, rollups, drill-downs and exports.

Every report takes the output of ``cleaning.clean_metrics``. Reports sum the stored daily
counts without deduplicating rows, and compute each rate as a ratio of sums.
"""
