"""Connected components by randomised contraction.

Each iteration ranks the nodes in a new pseudo-random order. Every node takes the lowest-ranked of
itself and its neighbours as its leader, and the edges are rewritten to connect leaders. The graph
is expected to shrink by a constant factor per iteration regardless of its shape, so even a chain
needs only a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import get_max_group_rows
from tripscope.scaling.lineage import checkpoint, checkpoint_with_count

_MAPPING_BYTES = 48


def with_component(nodes: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: a representative integer node id for the component of ``id_column``.

    ``edges`` has the columns ``a_id`` and ``b_id``. An isolated node is its own component.
    """
    edges = checkpoint(edges.selectExpr("bigint(a_id) AS a_id", "bigint(b_id) AS b_id"))
    contractions: list[tuple[DataFrame, int]] = []
    while True:
        leaders, n_nodes = checkpoint_with_count(
            _choose_leaders(edges, seed=len(contractions))
        )
        contractions.append((leaders, n_nodes))
        contracted_edges = _map_to_leaders(
            _map_to_leaders(edges, "a_id", leaders, n_nodes), "b_id", leaders, n_nodes
        )
        edges, n_edges = checkpoint_with_count(
            contracted_edges.filter("a_id != b_id")
            .selectExpr("least(a_id, b_id) AS a_id", "greatest(a_id, b_id) AS b_id")
            .distinct()
        )
        if n_edges <= get_max_group_rows(nodes.sparkSession):
            break

    roots = _resolve_remaining_components(edges)
    n_roots = 2 * n_edges
    for leaders, n_nodes in reversed(contractions):
        roots = checkpoint(_map_to_leaders(leaders, "leader", roots, n_roots))
        n_roots = n_nodes
    return _map_to_leaders(
        nodes.withColumn("component", col(id_column).cast("long")),
        "component",
        roots,
        n_roots,
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``leader`` that it is contracted into."""
    neighbours = edges.selectExpr("stack(2, a_id, b_id, b_id, a_id) AS (node, other)")
    min_neighbours = neighbours.groupBy("node").agg(
        expr(f"min_by(other, xxhash64({seed}, other)) AS other")
    )
    return min_neighbours.selectExpr(
        "node",
        f"IF(xxhash64({seed}, other) < xxhash64({seed}, node), other, node) AS leader",
    )


def _map_to_leaders(
    df: DataFrame, column: str, leaders: DataFrame, n_leaders: int
) -> DataFrame:
    """Replace the ids in ``column`` with their leaders, leaving unmatched ids unchanged."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = size_aware_join(df, lookup, [column], n_leaders * _MAPPING_BYTES, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _resolve_remaining_components(edges: DataFrame) -> DataFrame:
    """Find the roots of the small remaining graph on the driver to avoid many tiny Spark jobs."""
    edge_table = edges.toArrow()
    endpoints = np.stack([edge_table[name].to_numpy() for name in ("a_id", "b_id")])
    ids, indexes = np.unique(endpoints, return_inverse=True)
    a, b = indexes.reshape(endpoints.shape)
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return edges.sparkSession.createDataFrame(
        pa.table({"node": ids, "leader": ids[root]})
    )
