"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import configured
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    collect_sorted_by_id,
    create_documents,
    create_edge_case_documents,
    random_text,
)
from tripscope.llm import minhash, queries
from tripscope.llm.arrays import from_binary
from tripscope.llm.graph import connected_components
from tripscope.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tripscope.llm.tiles import Pack
from tripscope.scaling.limits import GROUP_ROWS_KEY
from tripscope.sources.tables import create_small_dataframe


def brute_force_jaccard_join(
    texts: list[str], threshold: float = 0.8
) -> tuple[list, list]:
    """Compute the expected ``classes`` and ``pairs`` rows by comparing every pair of texts."""
    words = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()} for w in words
    ]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    classes, n_links, pairs = list(range(len(texts))), [0] * len(texts), []
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and n_shared / len(shingle_sets[a] | shingle_sets[b]) >= threshold:
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_class_id, max_class_id = sorted((classes[a], classes[b]))
            classes = [
                min_class_id if class_id == max_class_id else class_id
                for class_id in classes
            ]
            if (canonical_ids[a], canonical_ids[b]) == (a, b):
                pairs.append((a, b, n_shared / len(shingle_sets[a] | shingle_sets[b])))
    return list(zip(range(len(texts)), classes, n_links, canonical_ids)), pairs


def generate_similar_texts(rng: Random) -> list[str]:
    """Generate dense and sparse clusters, a chain, duplicates and pairs at or just below threshold."""
    dense_base, sparse_base, chain_base, boundary_base = (
        random_text(rng, n_words) for n_words in (300, 150, 400, 104)
    )
    texts = [replace_random_words(dense_base, rng, 1) for _ in range(12)]
    texts += [
        replace_random_words(sparse_base, rng, rng.randrange(5)) for _ in range(14)
    ]
    texts += [" ".join(chain_base.split()[start:][:100]) for start in range(0, 120, 8)]
    texts += [
        boundary_base,
        " ".join(boundary_base.split()[:84]),
        " ".join(boundary_base.split()[21:]),
    ]
    texts += [texts[0].upper().replace(" ", "\n")] * 5
    texts += ["too short", "Too  short", "short", "", ""]
    texts += [random_text(rng, 50) for _ in range(10)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "group_rows, threshold", [(32768, 0.8), (64, 0.8), (32768, 0.5)]
)
def test_classes_links_and_pairs_match_brute_force(spark, group_rows, threshold):
    texts = generate_similar_texts(Random(group_rows))
    expected_classes, expected_pairs = brute_force_jaccard_join(texts, threshold)
    with configured(spark, {GROUP_ROWS_KEY: str(group_rows)}):
        join = JaccardJoin(create_documents(spark, texts), SimilarityConfig(threshold))
        assert_rows_equal(join.classes(), expected_classes)
        assert_rows_equal(join.pairs(), expected_pairs)
        expected_docs = [
            (doc_id, texts[doc_id])
            for doc_id, class_id, *_ in expected_classes
            if class_id == doc_id
        ]
        assert_rows_equal(join.distinct_documents(), expected_docs)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(0)
    comparison_count = spark.sparkContext.accumulator(0)
    base_text = random_text(rng, 300)
    original_pairs = Pack.pairs

    def spy_on_pairs(tiles: Pack):
        for a, b in original_pairs(tiles):
            comparison_count.add(len(a))
            yield a, b

    monkeypatch.setattr(Pack, "pairs", spy_on_pairs)
    with configured(spark, {GROUP_ROWS_KEY: "256"}):
        join = JaccardJoin(
            create_documents(
                spark, [replace_random_words(base_text, rng, 1) for _ in range(2000)]
            )
        )
        assert_rows_equal(
            join.classes().drop("copy_of"),
            [(doc_id, 0, 1999) for doc_id in range(2000)],
        )
    assert 0 < comparison_count.value < 0.05 * 2000 * 1999 / 2


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng, texts = Random(0), []
    for _ in range(300):
        words = random_text(rng, 104).split()
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[:44])]
    signatures = from_binary(minhash.sketch(pa.array(texts), 5).field("signature"))[0]
    pruner = minhash.BayesLSHPruner(0.8, 1e-5)
    full_text_indices = np.arange(0, 900, 3)
    assert (
        len(pruner.survivors(signatures, full_text_indices, full_text_indices + 1)[0])
        == 300
    )
    assert (
        len(pruner.survivors(signatures, full_text_indices, full_text_indices + 2)[0])
        == 0
    )
    assert minhash.probability_above_threshold(0, 0, 0.8) == pytest.approx(0.2)


def test_handles_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents(spark)
    join = JaccardJoin(edge_case_df)
    assert_rows_equal(
        join.classes(),
        [(doc_id, doc_id, int(doc_id == 5), doc_id) for doc_id, _ in EDGE_CASE_ROWS],
    )
    deduplicated_df = join.distinct_documents()
    assert deduplicated_df.columns == edge_case_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS))


def test_handles_empty_input(spark):
    join = JaccardJoin(create_documents(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []
    assert join.distinct_documents().collect() == []


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(20), 20)
    edges = [sorted(endpoints)[::-1] for endpoints in zip(chain, chain[1:])]
    edges += [(99, n) for n in range(70, 99)]
    roots_df, n_nodes = connected_components(
        create_small_dataframe(spark, edges, {"node": "BIGINT", "root": "BIGINT"})
    )
    assert_rows_equal(
        roots_df, [(n, 0) for n in range(20)] + [(n, 70) for n in range(70, 100)]
    )
    assert n_nodes == 50


def test_corpus_classes_match_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    ]
    assert_rows_equal(
        queries.near_duplicate_classes(spark, data_dir),
        brute_force_jaccard_join(texts)[0],
    )
