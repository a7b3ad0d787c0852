"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_NODE_BYTES = 48


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``node`` with its component's minimum node as ``root``, and the node count.

    ``edges`` must be materialized (``node``, ``root``) rows with ``root < node``. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes
    roughly a logarithmic number of iterations. No step collects a node's adjacency list.
    """
    while True:
        nodes, metrics = checkpoint_with_metrics(
            edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")
            .groupBy("node")
            .agg(
                least("node", F.min("other")).alias("root"),
                F.max("other").alias("greatest"),
            ),
            n_nodes="count(*)",
            n_unsettled="count_if(root < node AND root < greatest)",
        )
        if not metrics["n_unsettled"]:
            return nodes.select("node", "root"), metrics["n_nodes"]
        min_neighbours = nodes.selectExpr("node AS root", "root AS least")
        large_star_edges = size_aware_join(
            edges, min_neighbours, ["root"], metrics["n_nodes"] * _NODE_BYTES
        )
        min_roots, n_min_roots = checkpoint_with_count(
            large_star_edges.groupBy("node").agg(expr("min(least) low"))
        )
        edges = checkpoint(
            size_aware_join(
                large_star_edges, min_roots, ["node"], n_min_roots * _NODE_BYTES
            )
            .selectExpr("IF(least = low, node, least) AS node", "low AS root")
            .distinct()
        )


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair from ``a`` and ``b`` in memory and return the root of every index.

    A root is the minimum index in its component.
    """
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
