"""Geospatial and temporal analytics of taxi trips on PySpark."""

__version__ = "0.1.0"
