r"""Column expressions for splitting CSV text into records and cells.

Spark's CSV reader applies one header to many files and silently repairs malformed quoting. These
expressions allow each upload to be validated against its own header and rejected if truncated.

Cells are delimited by commas and records by LF or CRLF. A leading quote starts a quoted cell, in
which commas and line breaks are literal and quotes are escaped by doubling. Quotes elsewhere are
literal. All quantifiers are possessive, so matching takes linear time and constant stack space
regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_CELL = rf'(?>"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_RECORD = rf"{_BYTE_ORDER_MARK}({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_REST_OF_RECORD = (
    rf'\A{_QUOTED_CONTENT}"?+{_UNQUOTED_CONTENT}(?:,{_CELL})*+(?:\r?\n|\z)'
)
_CLOSED_TEXT = rf"\A{_CLOSED_CELL}(?:(?:,|\r?\n){_CLOSED_CELL})*+\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping empty lines and any leading byte-order mark."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def has_closed_quotes(text: Column) -> Column:
    """Check that all quoted cells are closed. ``text`` must start at a record boundary."""
    return ~text.contains('"') | text.rlike(_CLOSED_TEXT)


def extract_record_remainder(text: Column) -> Column:
    """Extract the rest of the current record from text that starts inside a quoted cell."""
    return regexp_extract(text, _REST_OF_RECORD, 0)


def _split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def count_cells(record: Column) -> Column:
    """Count the cells in a record, splitting it only if it contains quotes."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_split_raw_cells(record))).otherwise(
        comma_count + 1
    )


def _unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape the doubled quotes inside them."""
    content = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(content, suffix)).otherwise(cell)


def parse_cells(record: Column) -> Column:
    """Parse a record into an array of unquoted cell values."""
    unquoted_cells = transform(_split_raw_cells(record), _unquote)
    return when(record.contains('"'), unquoted_cells).otherwise(split(record, ",", -1))
