"""Tests for template line deduplication, checked against a brute-force implementation."""

import math
import re
from collections import Counter, defaultdict
from random import Random

from tests.llm.corpus import (
    VOCABULARY,
    collect_sorted_by_id,
    create_documents,
    create_edge_case_documents,
    collect_edge_case_results,
    random_text,
)
from tripscope.llm import queries
from tripscope.llm.line_dedup import drop_template_lines


def brute_force_line_dedup(texts: list[str]) -> list[str]:
    def mask_tokens(line: str) -> tuple:
        return tuple(
            None if re.search("[0-9@/]", token) else token for token in line.split()
        )

    def get_token_keys(line: tuple) -> list[tuple]:
        return [
            (len(line), line[:2], position, token)
            for position, token in enumerate(line)
        ]

    distinct_lines = {
        mask_tokens(line) for text in texts for line in text.split("\n")
    } - {()}
    token_counts = Counter(
        key for line in distinct_lines for key in get_token_keys(line)
    )
    templates = {}
    for line in distinct_lines:
        counts = [token_counts[key] for key in get_token_keys(line)]
        support = sorted(counts, reverse=True)[math.ceil(7 * len(line) / 10) - 1]
        templates[line] = tuple(
            t if 2 * n > support else None for t, n in zip(line, counts)
        )

    texts_by_template = defaultdict(dict)
    for text in texts:
        for line in filter(str.split, text.split("\n")):
            texts_by_template[templates[mask_tokens(line)]][text] = True

    def should_keep(line: str, text: str) -> bool:
        template = templates.get(mask_tokens(line), ())
        n_fixed = len(template) - template.count(None)
        matching_texts = list(texts_by_template[template])
        if n_fixed > 50:
            return text == matching_texts[0]
        return len(matching_texts) < 5

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in texts
    ]


def run_line_dedup(spark, texts: list[str], **options) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted_by_id(
            drop_template_lines(create_documents(spark, texts), **options)
        )
    ]


def test_drops_lines_differing_only_in_variable_fields(spark, either_plan):
    rng = Random(0)
    bodies = [f"{random_text(rng, 12)}\n\n{random_text(rng, 9)}" for _ in range(80)]
    texts = [
        f"Posted by {name} in the forum on 2013-01-{n}\n{body}\n  Write to {name}@example.com today"
        for n, (name, body) in enumerate(zip(VOCABULARY, bodies))
    ]
    near_miss = "Posted by mistake, the letter never reached her"
    assert run_line_dedup(spark, [*texts, near_miss]) == [*bodies, near_miss]


def test_many_similar_lines_match_brute_force(spark, either_plan):
    rng = Random(1)

    def generate_line() -> str:
        n_tokens = rng.choice([0, 2, 5, 9])
        return " ".join(rng.choices("abcde7", [30, 6, 3, 1, 1, 1], k=n_tokens))

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(150)]
    assert run_line_dedup(spark, texts) == brute_force_line_dedup(texts) != texts


def test_counts_duplicates_once_and_keeps_long_passage_in_first_document(spark):
    rng = Random(2)
    passage = random_text(rng, 51)
    repeated_line = random_text(rng, 6)
    duplicate_text = random_text(rng, 20)
    texts = [
        f"first\n{passage}",
        f"{passage}\nsecond",
        "\n".join([repeated_line] * 9),
        *[duplicate_text] * 9,
    ]
    assert run_line_dedup(spark, texts) == [texts[0], "second", *texts[2:]]


def test_drops_short_recurring_lines_regardless_of_corpus_size(spark):
    rng = Random(3)
    bodies = [word + "\nYes." * (n < 4) for n, word in enumerate(VOCABULARY[:5])]
    texts = [f"Home\n{body}\nPage {n} of 10" for n, body in enumerate(bodies)]
    unrelated = [random_text(rng, 8) for _ in range(1000)]
    assert run_line_dedup(spark, texts) == bodies
    assert run_line_dedup(spark, [*texts, *unrelated]) == [*bodies, *unrelated]


def test_edge_case_rows_are_unchanged(spark):
    rows = collect_edge_case_results(
        drop_template_lines(create_edge_case_documents(spark, "n_lines"))
    )
    assert [row["n_lines"] for row in rows] == [0, 0, 3, 1, 1, 1, 1, 1, 1]
    assert not any(row["dropped_lines"] for row in rows)
    assert run_line_dedup(spark, []) == []


def test_corpus_results_match_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    ]
    rows = collect_sorted_by_id(queries.texts_without_boilerplate(spark, data_dir))
    assert [row["text"] for row in rows] == brute_force_line_dedup(texts) != texts
