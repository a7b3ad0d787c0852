"""Strict parsing of CSV fields. Each function takes the name of a string column.

Spark's casts are too permissive: they accept ``2013`` as a timestamp and ``NaN`` or ``1f`` as a
number. Values must therefore match their type's regex before casting, ignoring surrounding spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripscope.functions.temporal import EPOCH

# Validation regex per SQL type. Possessive quantifiers avoid backtracking on long invalid input.
_TYPE_PATTERNS = {
    "TIMESTAMP_NTZ": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "INT": r"[+-]?\d++",
    "DOUBLE": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}

# Matches a double-quoted field, with embedded quotes escaped by doubling.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def parse_cell(cell: str, sql_type: str, default: str = "NULL") -> Column:
    """Parse as ``sql_type``, returning the SQL literal ``default`` if empty and null if invalid."""
    cast_sql = f"`{cell}`"
    if sql_type != "STRING":
        cast_sql = f"try_cast({cast_sql} AS {sql_type})"
        if sql_type == "DOUBLE":
            # x mod infinity is x for finite values, and NaN if the cast overflowed to infinity.
            cast_sql = f"nanvl(try_mod({cast_sql}, double('inf')), NULL)"
        cast_sql = rf"IF(`{cell}` RLIKE r'\A *+{_TYPE_PATTERNS[sql_type]} *+\z', {cast_sql}, NULL)"
    return expr(f"IF(`{cell}` != '', {cast_sql}, CAST({default} AS {sql_type}))")


def parse_time(cell: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning 1970-01-01 00:00:00 if empty and null if invalid."""
    return parse_cell(cell, "TIMESTAMP_NTZ", EPOCH)


def parse_double(cell: str) -> Column:
    """Parse a finite double with optional sign and exponent. Return 0 if empty, null if invalid."""
    return parse_cell(cell, "DOUBLE", "0")


def parse_int(cell: str, default: int = 0) -> Column:
    """Parse a signed 32-bit int. Return ``default`` if empty, null if invalid (e.g. ``1.0``)."""
    return parse_cell(cell, "INT", str(default))


def split_fields(line_col: str) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    Quotes that do not enclose an entire field are treated as literal characters.
    """
    fields_sql = rf"regexp_extract_all(concat(`{line_col}`, ','), r'\G({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1)"
    unquote_sql = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return expr(rf"""IF(contains(`{line_col}`, '"'),
                transform({fields_sql}, field -> IF(field RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', {unquote_sql}, field)),
                split(`{line_col}`, ','))""")
