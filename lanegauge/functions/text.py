"""Cleaning and parsing of CSV values entered manually or exported from spreadsheets."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders used by spreadsheets, databases and statistics tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MAX_DOUBLE = f"{sys.float_info.max}D"
_SHORT_INTEGER = r"\A[0-9]{1,9}\z"
_DECIMAL = (
    r"\A\p{IsWhite_Space}*+"
    r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    r"\p{IsWhite_Space}*+\z"
)


def strip_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_number(col_name: str) -> Column:
    """Parse a string column as a finite double, returning null for invalid values.

    Accepts decimals with an optional sign, fraction and exponent. A plain cast is too permissive:
    it also accepts ``12d``, ``0x1p3``, ``inf`` and ``NaN``. Every report builds this expression for
    seventeen columns, so it is written as a SQL string, which needs only one JVM call.
    """
    # Each failed cast incurs the cost of an exception, so validate with a regex before casting.
    parse_sql = f"""CASE
        WHEN `{col_name}` RLIKE r'{_SHORT_INTEGER}' THEN double(try_cast(`{col_name}` AS int))
        WHEN `{col_name}` RLIKE r'{_DECIMAL}'
            THEN try_cast(regexp_extract(`{col_name}`, r'{_DECIMAL}', 1) AS double)
    END"""
    # Checking both bounds also makes the parse a common subexpression, which Spark compiles into a
    # separate method. Seventeen inlined copies would be too large for the JVM to optimise.
    is_finite_sql = f"{parse_sql} >= -{_MAX_DOUBLE} AND {parse_sql} <= {_MAX_DOUBLE}"
    return expr(f"CASE WHEN {is_finite_sql} THEN {parse_sql} END")
