"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import re
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    collect_sorted_by_id,
    create_documents,
    create_edge_case_documents,
    collect_edge_case_results,
    random_text,
)
from tripscope.llm import queries
from tripscope.llm.decontamination import drop_contaminated, find_contamination, winnow
from tripscope.sources.tables import create_small_dataframe


def create_benchmark(spark, items):
    return create_small_dataframe(
        spark, list(items), {"item_id": "BIGINT", "text": "STRING"}
    ).coalesce(2)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items, window: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions |= set(range(start, start + size))
                matched_item_ids |= {item_id} - {None}
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_item_ids),
    )


def outcome(row: dict) -> tuple:
    hit_positions = [
        position
        for span in row["hit_spans"]
        for position in range(span["start"], span["stop"])
    ]
    return row["n_words"], row["n_hit"], hit_positions, row["item_ids"]


def test_winnow_selects_sparse_fingerprints_covering_every_window():
    ngram_hashes = np.random.default_rng(0).integers(0, 1000, 3000).astype(np.uint64)
    fingerprint_indices = winnow(ngram_hashes, np.arange(2996), 5)
    assert fingerprint_indices.tolist() == sorted(
        {start + ngram_hashes[start:][:5].argmin() for start in range(2996)}
    )
    assert len(fingerprint_indices) < 0.4 * len(ngram_hashes)


@pytest.mark.parametrize("window", [4, 10])
def test_repetitive_texts_match_brute_force(spark, window):
    rng = Random(window)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "b", "É"], [6, 3, 3, 1], k=n_words))

    items = [
        (item_id, generate_repetitive_text(size))
        for item_id, size in enumerate([5, 6, 7, 8, 9, 10, 11, 25, 25, 0])
    ]
    texts = [generate_repetitive_text(rng.randrange(80)) for _ in range(60)]
    rows = collect_sorted_by_id(
        find_contamination(
            create_documents(spark, texts), create_benchmark(spark, items), window
        )
    )
    assert list(map(outcome, rows)) == [
        brute_force_contamination(text, items, window) for text in texts
    ]


def test_drops_ten_word_overlap_but_keeps_nine_at_any_offset(spark, either_plan):
    rng = Random(0)
    item_words = random_text(rng, 40).split()
    texts = [
        f"{random_text(rng, start)} x {', '.join(item_words[start : start + size]).upper()} x"
        for size in (9, 10)
        for start in range(31)
    ]
    clean_df = drop_contaminated(
        create_documents(spark, texts),
        create_benchmark(spark, [(0, " ".join(item_words))]),
    )
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == texts[:31]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    items = [(1, None), (2, "..."), (3, "ID"), (3, "same row"), (None, "two texts")]
    items += [(4, LONG_TEXT[-59:])] * 2
    result_df = find_contamination(
        create_edge_case_documents(spark, "n_hit", "item_ids"),
        create_benchmark(spark, items),
    )
    for row in collect_edge_case_results(result_df):
        assert outcome(row) == brute_force_contamination(row["text"], items, 10)


def test_handles_empty_input(spark):
    (row,) = collect_sorted_by_id(
        find_contamination(
            create_documents(spark, ["a b"]), create_benchmark(spark, [])
        )
    )
    assert outcome(row) == (2, 0, [], [])
    assert (
        find_contamination(
            create_documents(spark, []), create_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_corpus_overlap_matches_reference_sql(spark, data_dir):
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, data_dir)
