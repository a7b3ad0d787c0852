"""Pairwise comparison within groups of any size.

Each group is split into blocks. A *tile* compares one block with itself or with another, and its
pairs are materialised only inside the task. A group with many blocks usually consists of near
duplicates. Its members close to the centroid form a *core*. Pairs within the core are skipped, so
such a group costs one comparison per member.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from tripscope.llm.arrays import (
    parent_indices,
    slice_by_budget,
    concat_ranges,
    run_offsets,
)
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import get_shuffle_partitions
from tripscope.scaling.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_PAIR_BATCH_SIZE = 1 << 17
_GROUP_BYTES = 56
_LARGE_GROUP_BLOCKS = 3


class CentroidStrategy(NamedTuple):
    """Callbacks to compute a block's centroid and test which rows are close to their ``centre``."""

    centre_of: Callable[[pa.Table], bytes]
    is_close: Callable[[pa.RecordBatch], np.ndarray]


class Tiling:
    """Splits ``members``, with columns ``group``, ``node`` and ``weight``, into tiles.

    ``load_payload`` adds the columns to compare, so they are shuffled only when needed.
    ``cores`` lists each core ``node`` with its ``group`` and the core's minimum node as ``root``.
    """

    def __init__(
        self,
        members: DataFrame,
        block_weight: int,
        load_payload: Callable[[DataFrame], DataFrame],
        strategy: CentroidStrategy | None,
    ):
        self._block_weight = block_weight
        self._load = load_payload
        self._cut(members.withColumn("in_core", lit(False)))
        self.cores = members.selectExpr("group", "node", "node AS root").limit(0)
        self.n_crowds: int = self._size["n_crowds"]
        if strategy and self.n_crowds:
            core_members = checkpoint(self._find_cores(strategy))
            roots = core_members.groupBy("group").agg(F.min("node").alias("root"))
            self.cores = size_aware_join(
                core_members, roots, ["group"], self.n_crowds * _GROUP_BYTES
            )
            core_flags = core_members.withColumn("in_core", lit(True))
            flagged = self._members.select(*members.columns).join(
                core_flags, ["group", "node"], "left"
            )
            self._cut(checkpoint(flagged.fillna(False, "in_core")))

    def apply(
        self, func: Callable[["Pack"], pa.Table], schema: str, blocks_per_pack: int = 1
    ) -> DataFrame:
        """Apply ``func`` to packs of tiles, each about ``blocks_per_pack`` blocks in weight."""
        n_tasks = get_shuffle_partitions(self._members.sparkSession)
        n_packs = max(
            self._size["weight"] // (blocks_per_pack * self._block_weight), 2 * n_tasks
        )
        return (
            self._load(self._members.filter("n_loose > 0"))
            .selectExpr(
                "*",
                """IF(in_core, n_loose + pmod(xxhash64(node), n_blocks - n_loose),
                      pmod(xxhash64(node), n_loose)) AS own""",
                "explode(sequence(0L, IF(in_core, n_loose, n_blocks) - 1)) AS other",
            )
            .selectExpr(
                "* EXCEPT (group, weight, in_core, n_loose, n_blocks, own, other)",
                "xxhash64(group, least(own, other), greatest(own, other)) AS tile",
                "int(sign(own - other)) AS side",
            )
            .withColumn("pack", pmod("tile", lit(n_packs)))
            # Tiles are small but compute-heavy, so AQE must not coalesce partitions by size.
            .repartition(n_tasks, "pack")
            .groupBy("pack")
            .applyInArrow(lambda rows: func(Pack(rows)), schema)
        )

    def _cut(self, members: DataFrame) -> None:
        """Drop singleton groups and add each group's non-core and total block counts."""

        def block_count_sql(condition: str) -> str:
            blocks_by_weight = (
                f"ceil(sum(IF({condition}, weight, 0)) / {self._block_weight})"
            )
            return f"least({blocks_by_weight}, count_if({condition}))"

        groups, self._size = checkpoint_with_metrics(
            members.groupBy("group")
            .agg(
                expr(f"{block_count_sql('NOT in_core')} AS n_loose"),
                expr(
                    f"{block_count_sql('NOT in_core')} + {block_count_sql('in_core')} AS n_blocks"
                ),
                F.sum("weight").alias("weight"),
                count("*").alias("size"),
            )
            .filter("size > 1"),
            n_groups="count(*)",
            n_crowds=f"count_if(n_blocks >= {_LARGE_GROUP_BLOCKS})",
            weight="coalesce(sum(weight * n_loose), 0)",
        )
        n_bytes = self._size["n_groups"] * _GROUP_BYTES
        self._members = size_aware_join(
            members, groups.drop("weight", "size"), ["group"], n_bytes
        )

    def _find_cores(self, strategy: CentroidStrategy) -> DataFrame:
        """Return ``group`` and ``node`` for members of large groups close to their centroid."""
        large_groups = self._members.filter(col("n_blocks") >= _LARGE_GROUP_BLOCKS)
        block_weight = self._block_weight

        def compute_centroid(block: pa.Table) -> pa.Table:
            return pa.table(
                {"group": block["group"][:1], "centre": [strategy.centre_of(block)]}
            )

        def filter_core_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_budget(batch["weight"].to_numpy(), block_weight):
                    yield batch[rows].select(["group", "node"]).filter(
                        strategy.is_close(batch[rows])
                    )

        centroids, n_bytes = checkpoint_with_count(
            self._load(large_groups.filter("pmod(xxhash64(node), n_blocks) = 0"))
            .groupBy("group")
            .applyInArrow(compute_centroid, "group long, centre binary"),
            f"{_GROUP_BYTES} + length(centre)",
        )
        with_centroids = size_aware_join(
            self._load(large_groups), centroids, ["group"], n_bytes
        )
        return with_centroids.mapInArrow(filter_core_members, "group long, node long")


class Pack:
    """A batch of tiles in one task. Side 0 rows pair with later rows, and side -1 with side 1."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [("tile", "ascending"), ("side", "ascending")]
        ).combine_chunks()
        self.nodes, self.node_of = np.unique(
            self.rows["node"].to_numpy(), return_inverse=True
        )
        tile = self.rows["tile"].to_numpy()
        side = self.rows["side"].to_numpy()
        self._tiles = run_offsets(tile)
        side_offsets = run_offsets(tile, side)
        self._tile_of = parent_indices(self._tiles)
        self._first = np.where(
            side == 0,
            np.arange(1, len(tile) + 1),
            side_offsets[1:][parent_indices(side_offsets)],
        )
        self._n_partners = self._tiles[1:][self._tile_of] - self._first

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row index pairs in bounded batches, ordered by tile."""
        for batch in slice_by_budget(self._n_partners, _PAIR_BATCH_SIZE):
            counts = self._n_partners[batch]
            yield np.repeat(np.r_[batch], counts), concat_ranges(
                self._first[batch], counts
            )

    def by_tile(self, row_indices: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Group sorted row indices by tile, yielding its slices of ``rows`` and ``row_indices``."""
        offsets = run_offsets(self._tile_of[row_indices])
        for tile, start, stop in zip(
            self._tile_of[row_indices[offsets[:-1]]], offsets, offsets[1:]
        ):
            yield slice(self._tiles[tile], self._tiles[tile + 1]), slice(start, stop)
