"""Tests for the Bloom filter language model against a dictionary-based reference model."""

import math
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import configured
from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    collect_sorted_by_id,
    create_documents,
    create_edge_case_documents,
    collect_edge_case_results,
)
from tripscope.llm import bloom, language_model, queries
from tripscope.llm.arrays import mix64
from tripscope.llm.language_model import fit_language_model, score_texts


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


class ReferenceLanguageModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter(
            ngram
            for text in texts
            for token_ngrams in self.grams(text)
            for ngram in token_ngrams
        )
        self.singles = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]

    def grams(self, text: str | None) -> list[list[tuple]]:
        """Return the n-grams ending at each token, shortest first."""
        tokens = [None, *tokenize(text)]
        return [
            [
                tuple(tokens[stop - size : stop])
                for size in range(1, min(self.order, stop) + 1)
            ]
            for stop in range(2, len(tokens) + 1)
        ]

    def count(self, ngram: tuple) -> float:
        if len(ngram) == 1 or not self.counts[ngram]:
            return self.counts[ngram]
        bucket_min = 2 ** (self.counts[ngram].bit_length() - 1)
        return min(
            math.sqrt(bucket_min * (2 * bucket_min - 1)),
            self.count(ngram[1:]),
            self.count(ngram[:-1]),
        )

    def base(self, text: str | None) -> tuple:
        counts = np.array([self.counts[token,] for token in tokenize(text)])
        score = np.log10(
            (counts + 1) / (sum(self.singles) + len(self.singles) + 1)
        ).sum()
        return len(counts), np.count_nonzero(counts), pytest.approx(score, rel=1e-12)

    def score(self, text: str) -> float:
        log_prob = 0.0
        for unigram, *higher_order_ngrams in self.grams(text):
            p = (self.count(unigram) + 1) / (sum(self.singles) + len(self.singles) + 1)
            for ngram in higher_order_ngrams:
                backoff_weight = 10 * max(self.count(ngram[:-1]), 1) ** 0.8
                p = (self.count(ngram) + backoff_weight * p) / (
                    self.count(ngram[:-1]) + backoff_weight
                )
            log_prob += math.log10(p)
        return log_prob


def base_of(row: dict) -> tuple:
    return row["n_tokens"], row["n_known"], row["base_score"]


def generate_markov_text(rng: Random) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    states = np.cumsum([rng.randrange(40), *rng.choices([1, 2], k=30)])
    return " ".join(VOCABULARY[state % 40] for state in states)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = mix64(np.arange(100_000, dtype=np.uint64))
    bloom_filter = bloom.build_filter(keys[:50_000], bits_per_key=12)
    assert bloom.might_contain(bloom_filter, keys[:50_000]).all()
    assert bloom.might_contain(bloom_filter, keys[50_000:]).mean() < 0.012


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scores_match_quantized_reference(spark, order):
    rng = Random(order)
    train_texts = [generate_markov_text(rng) for _ in range(150)]
    test_texts = [generate_markov_text(rng) for _ in range(20)]
    permuted_texts = [" ".join(rng.sample(text.split(), 31)) for text in test_texts]
    model = fit_language_model(create_documents(spark, train_texts), order)
    reference_model = ReferenceLanguageModel(train_texts, order)
    test_df = create_documents(spark, test_texts + permuted_texts)
    rows = collect_sorted_by_id(score_texts(test_df, model))
    for row in rows:
        assert base_of(row) == reference_model.base(row["text"])
        assert row["score"] == pytest.approx(
            reference_model.score(row["text"]), rel=0.03
        )
    assert min(row["score"] - row["base_score"] for row in rows[:20]) > 10
    assert min(row["score"] for row in rows[:20]) > max(
        row["score"] for row in rows[20:]
    )
    assert_rows_equal(
        score_texts(test_df, model, max_broadcast_bytes=0),
        rows_of(score_texts(test_df, model)),
    )


def test_scores_are_independent_of_block_and_arrow_batch_size(spark, monkeypatch):
    rng = Random(4)
    train_df = create_documents(
        spark, [f"the {generate_markov_text(rng)}" for _ in range(20)]
    )
    test_df = create_documents(
        spark, [f"the {generate_markov_text(rng)} unseen{n}" for n in range(20)]
    )
    expected = rows_of(score_texts(test_df, fit_language_model(train_df)))
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 300)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        scored_df = score_texts(
            test_df, fit_language_model(train_df), max_broadcast_bytes=0
        )
        assert_rows_equal(scored_df, expected)


def test_count_accumulator_is_exact_across_merges_and_beyond_32_bits(monkeypatch):
    monkeypatch.setattr(language_model, "_KEYS_AT_ONCE", 3)
    accumulator = language_model._CountAccumulator(np.uint64)
    int32_max = 2**31 - 1
    for rare_key in range(1, 6):
        accumulator.add(
            pa.array([[rare_key, 0]]), pa.array([[1, int32_max]], pa.list_(pa.int32()))
        )
    assert dict(zip(*accumulator.totals())) == {
        0: 5 * int32_max,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 30])
def test_edge_case_rows_are_counted_and_scored(spark, max_broadcast_bytes):
    edge_case_df = create_edge_case_documents(spark, "score", "n_tokens")
    reference_model = ReferenceLanguageModel([text for _, text in EDGE_CASE_ROWS], 1)
    for row in collect_edge_case_results(
        score_texts(edge_case_df, fit_language_model(edge_case_df), max_broadcast_bytes)
    ):
        assert (
            base_of(row) == reference_model.base(row["text"])
            and row["base_score"] < row["score"] < 0
        )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 0])
def test_handles_empty_input(spark, max_broadcast_bytes):
    model = fit_language_model(create_documents(spark, []))
    scored_df = score_texts(
        create_documents(spark, ["a b"]), model, max_broadcast_bytes
    )
    assert_rows_equal(scored_df, [(0, "a b", 3, 0, 0.0, 0.0)])
    assert (
        score_texts(create_documents(spark, []), model, max_broadcast_bytes).collect()
        == []
    )


def test_corpus_base_scores_match_reference_and_model_outperforms_baseline(
    spark, data_dir
):
    docs = collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    held_out = [crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    reference_model = ReferenceLanguageModel(
        [doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out], 1
    )
    rows = collect_sorted_by_id(queries.language_model_scores(spark, data_dir))
    assert [row["held_out"] for row in rows] == held_out
    assert list(map(base_of, rows)) == [
        reference_model.base(doc["text"]) for doc in docs
    ]
    assert {row["train_tokens"] for row in rows} == {sum(reference_model.singles)}
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
