"""Helpers for building column and SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def double(value: float) -> str:
    """Return a SQL DOUBLE expression for ``value`` without loss of precision."""
    return f"double('{float(value)!r}')"
