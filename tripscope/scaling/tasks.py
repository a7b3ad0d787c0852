"""Helpers for increasing parallelism and avoiding redundant computation."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, spark_partition_id, struct

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


def repartition_bounded(df: DataFrame, key: str, max_task_rows: int) -> DataFrame:
    """Repartition like ``spread``, adding partitions if any would exceed ``max_task_rows`` rows.

    ``key`` should be nearly unique. Counting adds a pass over ``df``, so checkpoint it first
    if it is expensive to compute.
    """
    partitioned = spread(df, key)
    partition_sizes = partitioned.groupBy(spark_partition_id()).count()
    n_rows, largest_size = partition_sizes.agg(F.sum("count"), F.max("count")).first()
    if not n_rows or largest_size <= max_task_rows:
        return partitioned
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (cores * max_task_rows))
    # Sort because row order after a shuffle is nondeterministic and seeded sampling depends on it.
    return df.repartition(cores * tasks_per_core, key).sortWithinPartitions(key)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines projected expressions into the filter, which evaluates them again.
    Wrapping them in a generator prevents this, as Spark does not push down filters on its output.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))
