"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share an LSH band of their MinHash signatures are candidate pairs. Bayesian pruning
   drops pairs that are unlikely to reach the threshold. The connected components of the remaining
   pairs are called *neighbourhoods*.
3. Texts are shuffled by neighbourhood, where pairs are pruned again and verified exactly.

LSH buckets and neighbourhoods are compared in tiles of bounded size, each of which emits one row
per node.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size is a
single shingle. A null or empty text has no shingles and never matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, octet_length, sort_array, struct

from tripscope.llm import minhash
from tripscope.llm.arrays import from_binary
from tripscope.llm.frames import (
    batched_arrow_udf,
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tripscope.llm.graph import connected_components, union_find
from tripscope.llm.tiles import CentroidStrategy, Pack, Tiling
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import get_max_group_rows
from tripscope.scaling.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_NODE_BYTES = 48
# By default a block holds 2,048 signatures or 2 MB of text, with each text counted as at least 4 kB.
_GROUP_ROWS_PER_SIGNATURE = 16
_TEXT_BYTES_PER_GROUP_ROW = 64
_MIN_TEXT_BYTES = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are near-duplicates.

    ``tolerance`` bounds both the probability that a pair at the threshold shares no band and the
    posterior probability at which a pair is pruned. Pairs below the threshold never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5


class JaccardJoin:
    """A similarity self-join of documents. The constructor eagerly runs the candidate search."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        self._docs = docs
        self._judge = _PairVerifier(config)
        sketch_udf = batched_arrow_udf(
            lambda texts: minhash.sketch(texts, config.shingle_words),
            "digest binary, signature binary",
        )
        self._sketches = checkpoint(
            docs.select(
                document_key().alias("key"),
                octet_length(sanitize_text()).alias("n_bytes"),
                sketch_udf(sanitize_text()).alias("sketch"),
            ).select("key", "n_bytes", "sketch.*")
        )
        # Checkpointing keeps the generated node ids stable, and no result depends on their order.
        self._nodes = checkpoint(
            self._sketches.filter("digest IS NOT NULL")
            .groupBy("digest", "signature")
            .agg(
                F.min(struct("key", "n_bytes")).alias("first"),
                count("*").alias("n_copies"),
            )
            .selectExpr(
                "* EXCEPT (first)", "first.*", "monotonically_increasing_id() AS node"
            )
        )
        self._neighbourhoods = self._find_neighbourhoods(config)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each input row.

        ``class_id`` is the minimum ``doc_id`` in the row's cluster, its connected component in the
        similarity graph. ``n_links`` counts the other rows similar to this one, including exact
        duplicates and repeated rows. ``copy_of`` is the minimum id with an identical shingle set.
        Null ids sort first. Other document columns are ignored.
        """
        nodes, n_nodes = self._classified_nodes()
        return size_aware_join(
            self._sketches, nodes, ["digest"], 160 * n_nodes, "left"
        ).selectExpr(
            "key.doc_id",
            "coalesce(class_key, key).doc_id AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(copy_key, key).doc_id AS copy_of",
        )

    def pairs(self) -> DataFrame:
        """Return ``a_id``, ``b_id`` and ``jaccard`` for each similar pair of distinct shingle sets.

        Each set is identified by its ``copy_of`` id, and the smaller id comes first.
        """
        edges = self._texts(None).apply(
            self._judge.list_links, "a long, b long, jaccard double"
        )
        ids = sort_array(array("a", "b"))
        return edges.select(ids[0].alias("a_id"), ids[1].alias("b_id"), "jaccard")

    def distinct_documents(self) -> DataFrame:
        """Deduplicate to the row with the minimum id in each cluster, leaving columns unchanged."""
        nodes, n_nodes = self._classified_nodes()
        # A cluster's representative is included only if its own row is duplicated.
        duplicate_keys, metrics = checkpoint_with_metrics(
            size_aware_join(self._sketches, nodes, ["digest"], 160 * n_nodes)
            .groupBy("key", expr("key = class_key").alias("is_first"))
            .count()
            .filter("NOT is_first OR count > 1"),
            n_keys="count(*)",
            n_firsts="count_if(is_first)",
        )
        keyed_docs = pack_columns(self._docs, key=document_key())
        deduplicated = size_aware_join(
            keyed_docs,
            duplicate_keys.select("key"),
            ["key"],
            64 * metrics["n_keys"],
            "anti",
        )
        if metrics["n_firsts"]:
            representative_keys = duplicate_keys.filter("is_first").select("key")
            representative_rows = size_aware_join(
                keyed_docs,
                representative_keys,
                ["key"],
                64 * metrics["n_firsts"],
                "semi",
            )
            deduplicated = deduplicated.unionByName(
                representative_rows.dropDuplicates(["key"])
            )
        return unpack_columns(deduplicated)

    def _find_neighbourhoods(self, config: SimilarityConfig) -> tuple[DataFrame, int]:
        """Return the ``root`` of each ``node`` in the pruned candidate graph, and the node count."""
        band_size = minhash.band_size(config.threshold, config.tolerance)
        signatures = self._nodes.select("node", "signature")
        bands = signatures.selectExpr(
            "*",
            f"explode(sequence(1, {minhash.N_HASHES - band_size + 1}, {band_size})) AS start",
        ).selectExpr(
            f"xxhash64(start, substring(signature, start, {band_size})) AS group",
            "node",
            "1 AS weight",
        )
        buckets = Tiling(
            bands,
            max(
                get_max_group_rows(self._docs.sparkSession)
                // _GROUP_ROWS_PER_SIGNATURE,
                2,
            ),
            lambda members: members.join(signatures, "node"),
            CentroidStrategy(
                self._judge.first_signature, self._judge.survives_against_centre
            ),
        )
        edges = buckets.apply(
            self._judge.connect, "node long, root long", blocks_per_pack=16
        )
        return connected_components(
            checkpoint(edges.union(buckets.cores.drop("group")).filter("root < node"))
        )

    def _texts(self, centroid_strategy: CentroidStrategy | None) -> Tiling:
        """Split the neighbourhoods into tiles and join in each node's text."""
        roots, n_nodes = self._neighbourhoods
        members = size_aware_join(
            self._nodes, roots, ["node"], n_nodes * _NODE_BYTES
        ).selectExpr(
            "root AS group",
            f"greatest(n_bytes, {_MIN_TEXT_BYTES}) AS weight",
            *("node", "key", "signature", "n_copies"),
        )
        texts = self._docs.select(
            document_key().alias("key"), sanitize_text().alias("text")
        )
        block_bytes = _TEXT_BYTES_PER_GROUP_ROW * get_max_group_rows(
            self._docs.sparkSession
        )
        return Tiling(
            members,
            max(block_bytes, 2 * _MIN_TEXT_BYTES),
            lambda subset: size_aware_join(
                texts, subset, ["key"], 320 * n_nodes
            ).dropDuplicates(["node"]),
            centroid_strategy,
        )

    def _classified_nodes(self) -> tuple[DataFrame, int]:
        """Return the cluster and match count per ``digest``, and the number of rows.

        Only digests with an exact duplicate or a near-duplicate are included.
        """
        tiling = self._texts(
            CentroidStrategy(self._judge.common_shingles, self._judge.is_near_centre)
        )
        core_nodes = tiling.cores.join(self._nodes.select("node", "n_copies"), "node")
        core_sizes = core_nodes.groupBy("group").agg(F.sum("n_copies").alias("total"))
        core_counts = size_aware_join(
            core_nodes, core_sizes, ["group"], tiling.n_crowds * _NODE_BYTES
        ).selectExpr("node", "root", "total - n_copies")
        tile_counts = tiling.apply(
            self._judge.tally_links, "node long, root long, n_links long"
        )
        partial_counts = checkpoint(tile_counts.union(core_counts))
        roots, _ = connected_components(
            partial_counts.filter("root < node").select("node", "root")
        )
        matched_nodes = (
            partial_counts.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots, "node")
        )
        nodes, n_nodes = checkpoint_with_count(
            self._nodes.join(matched_nodes, "node", "left")
            .selectExpr(
                "digest",
                "key AS copy_key",
                "coalesce(root, node) AS root",
                "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            )
            .filter("n_links > 0")
        )
        representatives = nodes.groupBy("root").agg(
            F.min("copy_key").alias("class_key")
        )
        return (
            size_aware_join(nodes, representatives, ["root"], 80 * n_nodes).drop(
                "root"
            ),
            n_nodes,
        )


class _PairVerifier:
    """Executor-side logic for pruning candidate pairs and verifying their similarity."""

    def __init__(self, config: SimilarityConfig):
        self._threshold = config.threshold
        self._shingle_words = config.shingle_words
        self._pruner = minhash.BayesLSHPruner(config.threshold, config.tolerance)

    def connect(self, tiles: Pack) -> pa.Table:
        """Map each node to the minimum node of its component in the pruned candidate graph."""
        signatures = from_binary(tiles.rows["signature"])[0]
        roots = np.arange(len(tiles.nodes))
        for a, b in tiles.pairs():
            disconnected = roots[tiles.node_of[a]] != roots[tiles.node_of[b]]
            a, b = self._pruner.survivors(signatures, a[disconnected], b[disconnected])
            roots = union_find(roots, tiles.node_of[a], tiles.node_of[b])
        return pa.table({"node": tiles.nodes, "root": tiles.nodes[roots]})

    def tally_links(self, tiles: Pack) -> pa.Table:
        """Return the minimum reachable node and the match count for each node with a match."""
        n_copies = tiles.rows["n_copies"].to_numpy()
        roots = np.arange(len(tiles.nodes))
        n_links = np.zeros(len(tiles.nodes), np.int64)
        for a, b, _ in self._links(tiles):
            np.add.at(n_links, tiles.node_of[a], n_copies[b])
            np.add.at(n_links, tiles.node_of[b], n_copies[a])
            roots = union_find(roots, tiles.node_of[a], tiles.node_of[b])
        match_counts = pa.table(
            {"node": tiles.nodes, "root": tiles.nodes[roots], "n_links": n_links}
        )
        return match_counts.filter(n_links > 0)

    def list_links(self, tiles: Pack) -> pa.Table:
        """Return the document ids and Jaccard similarity of each matching pair."""
        ids = tiles.rows["key"].chunk(0).field("doc_id")
        return pa.concat_tables(
            pa.table({"a": ids.take(a), "b": ids.take(b), "jaccard": similarities})
            for a, b, similarities in self._links(tiles)
        )

    def first_signature(self, block: pa.Table) -> bytes:
        """Return the block's minimum signature as the bucket centroid.

        Any signature would work, since an oversized neighbourhood does not affect correctness.
        """
        return min(block["signature"].to_pylist())

    def survives_against_centre(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return whether each signature passes pruning when paired with its centroid."""
        signatures = np.concatenate(
            [from_binary(batch[name])[0] for name in ("signature", "centre")]
        )
        indices = np.arange(len(batch))
        return np.isin(
            indices,
            self._pruner.survivors(signatures, indices, indices + len(batch))[0],
        )

    def common_shingles(self, block: pa.Table) -> bytes:
        """Return the neighbourhood centroid: the shingles in more than half of a block's texts."""
        shingles, counts = np.unique(
            np.concatenate(self._sets(block)), return_counts=True
        )
        return shingles[2 * counts > len(block)].tobytes()

    def is_near_centre(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return whether each text is less than half the maximum match distance from its centroid.

        Jaccard distance obeys the triangle inequality, so any two such texts match each other.
        """
        similarities = np.zeros(len(batch))
        for i, (shingles, centroid) in enumerate(
            zip(self._sets(batch), batch["centre"])
        ):
            centroid = np.frombuffer(centroid.as_py(), np.uint64)
            n_shared = len(np.intersect1d(shingles, centroid, assume_unique=True))
            similarities[i] = n_shared / (len(shingles) + len(centroid) - n_shared)
        return similarities > (1 + self._threshold) / 2

    def _sets(self, rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        return minhash.shingle_sets(rows["text"], self._shingle_words)

    def _links(
        self, tiles: Pack
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row pairs that pass pruning and meet the threshold, with their exact similarity."""
        signatures = from_binary(tiles.rows["signature"])[0]
        shingle_sets = self._sets(tiles.rows)
        for pairs in tiles.pairs():
            a, b = self._pruner.survivors(signatures, *pairs)
            similarities = np.zeros(len(a))
            for tile, tile_pairs in tiles.by_tile(a):
                similarities[tile_pairs] = minhash.jaccard(
                    shingle_sets[tile],
                    a[tile_pairs] - tile.start,
                    b[tile_pairs] - tile.start,
                )
            is_match = similarities >= self._threshold
            yield a[is_match], b[is_match], similarities[is_match]
