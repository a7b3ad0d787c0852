"""Parquet-backed logs of rows from previous micro-batches.

A state store would keep the entire history on the executors, and all rows of a key in one task.
Files scale to any volume, and a batch can join them like any other table, even with hot keys.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripscope.scaling.joins import semi_join_by_hash
from tripscope.scaling.lineage import checkpoint
from tripscope.sources.files import Folder
from tripscope.sources.stored import PARTITION_COLUMN


class BatchLog:
    """An append-only log of batches whose write cost does not grow with the log size.

    Each row is tagged with its write attempt and is visible only once that attempt commits. When
    a batch is replayed after a restart, any incomplete attempt is marked as aborted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._spark = spark
        self._root = root
        self._schema = schema
        self._begun, self._done, self._void = (
            Folder(spark, f"{root}/{state}") for state in ("_begun", "_done", "_void")
        )

    def append(
        self, df: DataFrame, batch: int, partition_by: str | None = None
    ) -> None:
        """Append the rows of a batch, unless the batch is already committed."""
        for attempt_number in count():
            attempt_id = f"{batch}-{attempt_number}"
            if self._done.has(attempt_id):
                return
            if not self._begun.has(attempt_id):
                break
            if not self._void.has(attempt_id):
                self._void.create(attempt_id, "")
        self._begun.create(attempt_id, "")
        tagged_df = df.selectExpr(
            "*", f"{batch}L AS _batch", f"'{attempt_id}' AS _attempt"
        )
        tagged_df.write.parquet(self._root, mode="append", partitionBy=partition_by)
        self._done.create(attempt_id, "")

    def read(self) -> DataFrame:
        """Read all committed batches. Safe to call while another batch is being written."""
        committed_attempts = self._done.names()
        return (
            self._files([""])
            .filter(col("_attempt").isin(committed_attempts))
            .select(*self._schema.names)
        )

    def read_before(self, batch: int, subfolders: Sequence[str]) -> DataFrame:
        """Read earlier batches' rows from ``subfolders``. Intended for the writer of ``batch``."""
        is_visible = (col("_batch") < batch) & ~col("_attempt").isin(self._void.names())
        return self._files(subfolders).filter(is_visible).select(*self._schema.names)

    def _files(self, subfolders: Sequence[str]) -> DataFrame:
        file_schema = (
            StructType(list(self._schema))
            .add("_batch", "long")
            .add("_attempt", "string")
        )
        return self._spark.read.schema(file_schema).parquet(
            *[f"{self._root}/{s}" for s in subfolders]
        )


class KeyedBatchLog:
    """A partitioned batch log that supports lookups by the ``keys`` columns.

    ``partition_expr`` is an integer derived from those columns, usually a day. A lookup lists and
    reads only the partitions of the requested keys.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        keys: Sequence[str],
        partition_expr: Column,
    ):
        self._log = BatchLog(stream_df.sparkSession, root, stream_df.schema)
        self._files = Folder(stream_df.sparkSession, root)
        self._keys = list(keys)
        self._folder = partition_expr.alias(PARTITION_COLUMN)

    def add(self, df: DataFrame, batch: int) -> None:
        """Append the rows of a batch, rebalancing to minimize the number of files per partition."""
        self._log.append(
            df.select("*", self._folder).hint("rebalance", PARTITION_COLUMN),
            batch,
            PARTITION_COLUMN,
        )

    def earlier(self, keys_df: DataFrame, batch: int) -> DataFrame:
        """Return all rows before ``batch`` with a key in ``keys_df``, plus any hash collisions."""
        if batch == 0:
            return self._log.read_before(batch, subfolders=[])
        partition_dirs = [
            f"{PARTITION_COLUMN}={row[0]}"
            for row in keys_df.select(self._folder).distinct().collect()
        ]
        history_df = self._log.read_before(
            batch, list(filter(self._files.has, partition_dirs))
        )
        return checkpoint(semi_join_by_hash(history_df, keys_df.select(*self._keys)))
