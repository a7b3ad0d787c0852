"""Window functions over skewed groups that may be too large for one task.

A regular window sorts each group in a single task, and one placeholder license can account for a
third of all trips. This module samples the sort key to range-partition such groups into slices.
Each slice is an ordinary window partition. Values that depend on other slices, such as the count
of preceding rows or the next row, are joined from a table with one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import get_max_group_rows
from tripscope.scaling.lineage import checkpoint_with_count

_SAMPLES_PER_SLICE = 32
_TARGET_SLICES = 32 * 1024
_SUMMARY_BYTES = 256


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be evaluated slice by slice."""

    value: Column
    # The window function, applied both within each slice and across the slice summaries.
    look: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice to one value, given the value and sort key columns.
    summarise: Callable[[Column, Column], Column]
    # Merges the within-slice result with the cross-slice result, which may be null.
    combine: Callable[[Column, Column], Column]


def lead_scan(value: Column) -> WindowScan:
    """Build a scan for the next row's ``value``, which must be non-null.

    The result is null for the last row.
    """
    return WindowScan(value, lambda v, window: lead(v).over(window), min_by, coalesce)


def lag_scan(value: Column) -> WindowScan:
    """Build a scan for the previous row's ``value``, which must be non-null.

    The result is null for the first row.
    """
    return WindowScan(value, lambda v, window: lag(v).over(window), max_by, coalesce)


def prefix_max_scan(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` over all preceding rows (null for the first row)."""
    return WindowScan(
        value,
        lambda v, window: F.max(v).over(preceding_rows_frame(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def prefix_sum_scan(value: Column) -> WindowScan:
    """Build a scan for the sum of ``value`` over all preceding rows (0 for the first row)."""
    return WindowScan(
        value,
        lambda v, window: coalesce(F.sum(v).over(preceding_rows_frame(window)), lit(0)),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def row_index_scan() -> WindowScan:
    """Build a scan for the zero-based row index."""
    return prefix_sum_scan(lit(1))


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan, partitioning by ``keys`` and sorting ascending by ``order``.

    ``order`` should be unique within each group. ``df`` is read up to three times, so
    checkpoint it first if it is expensive to compute.
    """
    group_hash = xxhash64(lit(0), *keys)
    sort_key = struct(group_hash.alias("_group"), *order)
    keyed = df.withColumn("_sort_key", sort_key)
    boundaries = _choose_slice_boundaries(keyed)
    if not boundaries:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: s.look(s.value, window) for name, s in scans.items()}
        )

    split_groups = ", ".join(
        f"{value}L" for value in sorted({boundary.group for boundary in boundaries})
    )
    sliced = _with_slice_id(keyed, [boundary.sort_key for boundary in boundaries])
    summaries = (
        sliced.filter(f"_sort_key._group IN ({split_groups})")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                s.summarise(s.value, struct(*order)).alias(name)
                for name, s in scans.items()
            ]
        )
    )
    slice_key = struct(*keys, "_slice").alias("_slice_key")
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_cols = [
        s.look(col(name), summary_window).alias(name) for name, s in scans.items()
    ]
    slice_lookup = summaries.select(
        slice_key, struct(*cross_slice_cols).alias("_across")
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    partial_results = sliced.withColumns(
        {name: s.look(s.value, slice_window) for name, s in scans.items()}
    )
    lookup_bytes = 2 * len(boundaries) * _SUMMARY_BYTES
    joined = size_aware_join(
        partial_results.select("*", slice_key),
        slice_lookup,
        ["_slice_key"],
        lookup_bytes,
        "left",
    )
    return joined.withColumns(
        {
            name: s.combine(col(name), col(f"_across.{name}"))
            for name, s in scans.items()
        }
    ).drop("_sort_key", "_slice", "_slice_key", "_across")


def _choose_slice_boundaries(df: DataFrame) -> list[Row]:
    """Return ascending sort keys at which to split large groups. The choice never affects results.

    Slices grow with the input once there are ``_TARGET_SLICES`` of them, which limits both the
    number of boundaries and the size of the sample sorted to find them.
    """
    rows_per_slice = get_max_group_rows(df.sparkSession)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample, sample_size = checkpoint_with_count(
        df.select("_sort_key").sample(stride / rows_per_slice, seed=1)
    )
    if sample_size < 2 * stride:
        return []
    rank = row_number().over(
        Window.partitionBy("_sort_key._group").orderBy("_sort_key")
    )
    return (
        sample.sample(min(stride * _TARGET_SLICES / sample_size, 1.0), seed=2)
        .withColumn("rank", rank)
        .filter(f"rank % {stride} = 0")
        .orderBy("_sort_key")
        .limit(2 * _TARGET_SLICES)
        .selectExpr("_sort_key._group AS group", "to_json(_sort_key) AS sort_key")
        .collect()
    )


def _with_slice_id(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, by bitwise binary search."""
    key_type = ArrayType(df.schema["_sort_key"].dataType)
    sliced = df.withColumn("_slice", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"), key_type
        )
        bit_value = when(get(pivots, "_slice") <= col("_sort_key"), 1).otherwise(0)
        sliced = sliced.withColumn("_slice", col("_slice") * 2 + bit_value)
    return sliced
