"""Versioned output tables with idempotent writes that are safe to retry after a restart.

Each write goes to a new directory and is committed by a small JSON manifest in ``_versions`` that
lists the table's data directories. Commits are atomic, and existing files are never modified or
deleted. A table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tripscope.scaling.joins import semi_join_by_hash
from tripscope.scaling.lineage import checkpoint_with_metrics
from tripscope.sources.files import Folder

# Boolean column that marks a key for deletion in an upsert.
TOMBSTONE_COLUMN = "_withdrawn"

# Partition column for keyed rows, usually derived from the row's date.
PARTITION_COLUMN = "folder"


class ReadableTable(Protocol):
    """A stored table that can be read as a DataFrame."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""


class Change(NamedTuple):
    """An idempotency key for a write. Numbers must be strictly increasing within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def includes(self, txn_id: Change | None) -> bool:
        return (
            txn_id is not None and self.applied.get(txn_id.source, -1) >= txn_id.number
        )


class StoredTable:
    """A versioned table at ``root`` that supports overwrite and append."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self._partition_by = list(partition_by)
        self._format = file_format
        self._versions = Folder(spark, f"{root}/_versions")
        self._seen = _Version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest().number > 0

    def has_applied(self, txn_id: Change) -> bool:
        """Return whether this transaction has already been committed."""
        return self._latest().includes(txn_id)

    def folders(self) -> list[str]:
        """Return the current data directories. Other ``write_id`` directories are obsolete."""
        return [f"{self.root}/{part}" for part in self._latest().parts]

    def read(self) -> DataFrame:
        """Read the latest snapshot; later writes are not visible in the result."""
        return self._load(self._latest())

    def read_options(self) -> dict[str, str]:
        """Return the reader options for the current version."""
        return {}

    def replace(self, df: DataFrame, txn_id: Change | None = None) -> bool:
        """Overwrite the table with ``df``. Return False if ``txn_id`` is already committed."""
        return self._write(df, txn_id, lambda _, new_part: [new_part])

    def append(self, df: DataFrame, txn_id: Change) -> bool:
        """Append ``df``. Return False if ``txn_id`` is already committed."""
        return self._write(
            df, txn_id, lambda existing_parts, new_part: [*existing_parts, new_part]
        )

    def _load(self, version: _Version) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        schema = StructType.fromJson(version.schema)
        file_schema = StructType(
            [f for f in schema if f.name not in self._partition_by]
        )
        paths = [f"{self.root}/{part}" for part in version.parts]
        df = self.spark.read.load(
            paths, self._format, file_schema, basePath=self.root, **self.read_options()
        )
        # An empty table has no partition directories to infer the partition columns from.
        missing_cols = {
            name: lit(None) for name in schema.names if name not in df.columns
        }
        partition_casts = {
            name: col(name).cast(schema[name].dataType) for name in self._partition_by
        }
        return (
            df.withColumns(missing_cols)
            .withColumns(partition_casts)
            .select(*schema.names)
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.save(path, self._format, partitionBy=self._partition_by or None)

    def _write(
        self,
        df: DataFrame,
        txn_id: Change | None,
        update_parts: Callable[[list[str], str], list[str]],
    ) -> bool:
        current_version = self._latest()
        if current_version.includes(txn_id):
            return False
        number = current_version.number + 1
        part = f"write_id={number:08d}-{uuid.uuid4().hex[:8]}"
        self._save(df, f"{self.root}/{part}")
        new_version = _Version(
            number,
            df.schema.jsonValue(),
            update_parts(current_version.parts, part),
            (
                {**current_version.applied, txn_id.source: txn_id.number}
                if txn_id
                else current_version.applied
            ),
        )
        self._versions.create(
            _version_file_name(number), json.dumps(asdict(new_version))
        )
        self._seen = new_version
        return True

    def _latest(self) -> _Version:
        """Find the latest version by galloping search; version numbers are contiguous."""
        number, step = self._seen.number, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = _Version(
                **json.loads(self._versions.read(_version_file_name(number)))
            )
        return self._seen


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per key, updated by writing only the changed rows.

    Rows are partitioned by ``PARTITION_COLUMN``, which is part of the key, and reads return the
    latest row per key. Once a partition has accumulated ``max_parts`` writes, the next write to it
    compacts them. This keeps reads cheap, and a write touches only the partitions it has rows for.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], max_parts: int = 16
    ):
        super().__init__(spark, root, partition_by=[PARTITION_COLUMN])
        self._keys = [*keys, PARTITION_COLUMN]
        self._max_parts = max_parts

    def filed_under(self) -> set[str]:
        """Return the ``PARTITION_COLUMN`` values in the current version."""
        return set(map(_parse_partition_value, self._latest().parts))

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to the given ``partitions``.

        ``among`` contains a subset of the key columns and filters the result with a semi join.
        """
        df = self._layers(self.filed_under() if partitions is None else partitions)
        if among is not None:
            df = semi_join_by_hash(df, among)
        return self._newest(df).drop("_layer", TOMBSTONE_COLUMN, PARTITION_COLUMN)

    def upsert(self, df: DataFrame, txn_id: Change) -> bool:
        """Upsert ``df``, whose keys must be unique. Return False if ``txn_id`` is already committed.

        Rows with ``TOMBSTONE_COLUMN`` set to true delete their key.
        """
        version = self._latest()
        if version.includes(txn_id):
            return False
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        df = df.withColumn("_layer", lit(version.number))
        part_counts = Counter(map(_parse_partition_value, version.parts))
        to_compact = {
            partition
            for partition, n_parts in part_counts.items()
            if n_parts >= self._max_parts
        }
        if to_compact:
            df, metrics = checkpoint_with_metrics(
                df, touched=f"collect_set(string({PARTITION_COLUMN}))"
            )
            to_compact &= set(metrics["touched"])
            needs_compaction = col(PARTITION_COLUMN).cast("string").isin(*to_compact)
            compacted_df = self._newest(
                df.filter(needs_compaction).unionByName(self._layers(to_compact))
            )
            df = df.filter(~needs_compaction).unionByName(compacted_df)

        def update_parts(existing_parts: list[str], write_dir: str) -> list[str]:
            names = Folder(self.spark, f"{self.root}/{write_dir}").names()
            new_parts = [
                f"{write_dir}/{name}"
                for name in names
                if name.startswith(PARTITION_COLUMN)
            ]
            return [
                part
                for part in existing_parts
                if _parse_partition_value(part) not in to_compact
            ] + new_parts

        return self._write(df.hint("rebalance", PARTITION_COLUMN), txn_id, update_parts)

    def _layers(self, partitions: Collection[str]) -> DataFrame:
        version = self._latest()
        parts = [
            part for part in version.parts if _parse_partition_value(part) in partitions
        ]
        return self._load(_Version(version.number, version.schema, parts))

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*[name for name in df.columns if name not in self._keys])
        latest_df = df.groupBy(*self._keys).agg(
            max_by(values, "_layer").alias("_newest")
        )
        return (
            latest_df.select(*self._keys, "_newest.*")
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .select(*df.columns)
        )


def _parse_partition_value(part: str) -> str:
    return part.rpartition("=")[2]
