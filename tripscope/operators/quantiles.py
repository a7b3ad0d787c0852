"""Exact quantiles computed without collecting the raw values into a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tripscope.functions.columns import double
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint, checkpoint_with_count
from tripscope.scaling.ordered import scan_groups, prefix_sum_scan

_GROUP_BYTES = 256


def discrete_quantile(df: DataFrame, column: str, quantile: float) -> DataFrame:
    """Return the value at rank ``ceil(quantile * n)`` of a non-null integer column.

    The column must have a small range: rows are aggregated into a histogram, so the size of the
    final step depends on the range rather than the row count. The result is always one row with
    ``n_values``, ``value`` (null for empty input), and ``n_below`` and ``n_equal``, the counts of
    rows below and equal to that value.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"quantile must be above 0 and at most 1, not {quantile}")
    fraction = Fraction(str(quantile))
    rank_sql = f"(CAST(n_values AS DECIMAL(19)) * {fraction.numerator} - 1) div {fraction.denominator} + 1"
    histogram = (
        df.groupBy(col(column).cast("long").alias("value"))
        .count()
        .agg(
            expr("coalesce(sum(count), 0) AS n_values"),
            expr("sort_array(collect_list(struct(value, count))) AS counts"),
        )
    )
    quantile_sql = """aggregate(counts, struct(bigint(NULL) AS value, 0L AS n_below, 0L AS n_equal),
        (at, next) -> IF(at.n_below + at.n_equal >= rank, at, struct(
            next.value AS value, at.n_below + at.n_equal AS n_below, next.count AS n_equal)))"""
    return histogram.selectExpr("*", f"{rank_sql} AS rank").selectExpr(
        "n_values", f"inline(array({quantile_sql}))"
    )


def interpolated_quantiles(
    df: DataFrame, column: str, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles of a column per group, for any group size.

    Quantile p is linearly interpolated at position ``p * (n_values - 1)`` of the sorted values.
    Duplicate values are aggregated into counts before ranking.
    """
    value_counts = checkpoint(
        df.groupBy(
            struct(*group_cols).alias("series"), col(column).alias("value")
        ).count()
    )
    group_sizes, n_groups = checkpoint_with_count(
        value_counts.groupBy("series").agg(F.sum("count").alias("n_values"))
    )
    ranked = scan_groups(
        value_counts, ["series"], ["value"], rank=prefix_sum_scan(col("count"))
    )

    def interpolate_quantile(p: float) -> Column:
        """Sum the values, weighted by their rank range's overlap with [position, position + 1]."""
        position = f"{double(p)} * (n_values - 1)"
        overlap = f"least({position} + 1, rank + count) - greatest({position}, rank)"
        return expr(f"sum(value * greatest({overlap}, 0))")

    return (
        size_aware_join(ranked, group_sizes, ["series"], n_groups * _GROUP_BYTES)
        .groupBy("series", "n_values")
        .agg(*[interpolate_quantile(p).alias(name) for name, p in quantiles.items()])
        .select("series.*", "n_values", *quantiles)
    )
