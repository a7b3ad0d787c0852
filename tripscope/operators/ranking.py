"""Top-k rankings and sorted reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

TOP_K = 20


def rank_top_k(df: DataFrame, order_by: Sequence[Column], k: int = TOP_K) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` (ascending, nulls first), ranked in ``place``.

    Ranks start at 1. Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    entry = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    ranked = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return ranked.select(posexplode("entries")).selectExpr(
        "pos + 1 AS place", "col.row.*"
    )


def ordered_report(
    report: DataFrame, sort_keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort the report by ``sort_keys`` ascending, optionally keeping the first ``limit`` rows."""
    ordered = report.orderBy(*sort_keys)
    return ordered if limit is None else ordered.limit(limit)
