"""Exact top-k search by inner product, with no random access (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task builds a sorted list
per dimension of its shard and scans the lists in lockstep for a block of queries, until no other
candidate can enter a query's top k. Exact scores are computed only for the remaining candidates,
and the per-shard results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from tripscope.llm.arrays import from_lists, parent_indices, positions_in_row
from tripscope.scaling.lineage import checkpoint_with_count

_QUERY_BATCH_SIZE = 128
# Scan depths, as fractions of the list length, at which the score bounds are updated.
_SCAN_DEPTH_FRACTIONS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "rough": pa.float64(),
    }
)


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, NaN or infinite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top k as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, ties go to the smaller id, and a query with fewer than k candidates
    returns them all. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the maximum vector. Shorter vectors are zero-padded. A score that overflows
    64 bits is returned as null and ranked by its nearest double.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries = checkpoint_with_count(_filter_valid_vectors(queries))
    candidates, n_candidates = checkpoint_with_count(_filter_valid_vectors(candidates))
    n_blocks = n_queries // block_rows + 1
    n_shards = n_candidates // shard_rows + 1
    tiles = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).unionByName(
        _partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
    )
    # Tiles are small but compute-heavy, so AQE must not coalesce partitions by size.
    n_tasks = min(
        4 * n_blocks * n_shards,
        8 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    shard_results = (
        tiles.repartition(n_tasks, "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(
            lambda tile: _search_tile(tile, k),
            "query_id long, vec_id long, score long, rough double",
        )
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("rough"), desc("score"), "vec_id"
    )
    ranked = shard_results.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it to every partition of the other side."""
    return df.selectExpr(
        "vec_id",
        "vector",
        f"{partition_col == 'block'} AS is_query",
        f"pmod(xxhash64(vec_id), {n_partitions}) AS {partition_col}",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
    )


class SortedLists:
    """An index with one list per vector dimension, sorted by descending magnitude.

    This order works for weights of either sign, so all queries share a single scan of the lists.
    """

    def __init__(self, vectors: np.ndarray):
        """Index ``vectors``, which has one row per candidate. Ties go to the earlier row."""
        self._rows = np.argsort(-np.abs(vectors.T), axis=1, kind="stable")
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)

    def search(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top k rows, and the scan depth reached.

        ``excluded`` marks the rows that a query must not match. If scores are too large to order
        in double precision, the mask includes every row that could be in the top k.
        """
        n_dimensions, n_rows = self._values.shape
        rounding_error = (n_dimensions + 4) * np.finfo(float).eps
        seen = np.zeros(self._values.shape)
        unread = np.ones(self._values.shape, bool)
        # Scores are integers, so a penalty below 1 only breaks ties.
        tie_breaker = np.arange(n_rows) / n_rows
        active, depth = ~excluded, 0
        for fraction in _SCAN_DEPTH_FRACTIONS:
            pending = np.flatnonzero(active.sum(axis=1) > k)
            if not len(pending):
                break
            step = slice(depth, depth := math.ceil(fraction * n_rows))
            np.put_along_axis(seen, self._rows[:, step], self._values[:, step], axis=1)
            np.put_along_axis(unread, self._rows[:, step], False, axis=1)
            component_error = unread * np.abs(self._values[:, [depth - 1]])
            component_error += rounding_error * (component_error + np.abs(seen))

            rows = np.flatnonzero(active[pending].any(axis=0))
            partial_scores = queries[pending] @ seen[:, rows] - tie_breaker[rows]
            partial_scores[~active[pending][:, rows]] = -np.inf
            score_error = np.abs(queries[pending]) @ component_error[:, rows]
            lower = partial_scores - score_error
            upper = partial_scores + score_error
            lower.partition(-k, axis=1)
            active[np.ix_(pending, rows)] = upper >= lower[:, [-k]]
        return active, depth


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return a shard's top-k candidates for a block of queries, with their exact scores."""
    tile = tile.sort_by("vec_id")
    components, offsets = from_lists(tile["vector"])
    vectors = np.zeros((len(tile), np.diff(offsets).max()), np.int64)
    vectors[parent_indices(offsets), positions_in_row(offsets)] = components
    ids = tile["vec_id"].to_numpy()
    queries = np.flatnonzero(tile["is_query"])
    candidates = np.flatnonzero(pc.invert(tile["is_query"]))
    index = SortedLists(vectors[candidates].astype(float))

    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        top_k_mask, _ = index.search(
            vectors[batch].astype(float), ids[batch, None] == ids[candidates], k
        )
        query_rows, match_rows = np.nonzero(top_k_mask)
        query_rows = batch[query_rows]
        match_rows = candidates[match_rows]
        scores = (vectors[query_rows].astype(object) * vectors[match_rows]).sum(axis=1)
        int64_scores = [
            score if -(2**63) <= score < 2**63 else None for score in scores
        ]
        results.append(
            pa.record_batch(
                [ids[query_rows], ids[match_rows], int64_scores, scores.astype(float)],
                _TOP_K_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, _TOP_K_SCHEMA)
