"""Basic data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, column: str = "vendor_id") -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def profile_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts per column and the total row count (labeled ``*``) in a single scan."""
    struct_exprs = [
        f"struct('{name}', CAST(`{name}` AS STRING), 1)" for name in columns
    ]
    aliases = "(column_name, value_text, weight)"
    unpivoted = df.selectExpr(
        f"inline(array({', '.join(struct_exprs)}, struct('*', NULL, 1))) AS {aliases}"
    )
    zero_count_row = df.sparkSession.range(0, 1, 1, 1).selectExpr("'*'", "NULL", "0")
    return (
        unpivoted.union(zero_count_row)
        .groupBy("column_name", "value_text")
        .agg(F.sum("weight").alias("n_rows"))
    )
