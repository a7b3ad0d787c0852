"""Tip prediction and demand clustering with Spark ML."""
