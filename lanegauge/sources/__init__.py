"""Read source tables and write results as Parquet and CSV."""
