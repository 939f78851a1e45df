"""Aggregate shipment and task facts into daily counts per city, seller and payment type."""

from pathlib import Path


def get_sql_template_path(name: str) -> str:
    """Return the URI of a Spark SQL template that ships with the library for analysts to copy."""
    return f"file:{Path(__file__).resolve().parent.as_posix()}/editable/{name}.sql"
