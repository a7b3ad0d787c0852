"""Tests for URL rules, host segmentation and naive Bayes scoring. All URLs are synthetic."""

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tripscope.llm import queries, urls
from tripscope.sources.tables import create_small_dataframe

WORD_COUNTS = {
    "garden": 50,
    "tools": 40,
    "too": 90,
    "win": 5,
    "big": 30,
    "money": 20,
    "the": 900,
}


def judge(spark, page_urls, rules=queries.URL_RULES, words=WORD_COUNTS):
    pages_df = create_small_dataframe(
        spark, list(enumerate(page_urls)), {"page_id": "INT", "url": "STRING"}
    )
    counts_df = create_small_dataframe(
        spark, list(words.items()), {"word": "STRING", "count": "BIGINT"}
    )
    return urls.classify_urls(
        with_conflicting_columns(pages_df, "host", "Verdict"), rules, counts_df
    )


def enumerate_segmentations(letters: str) -> list[list[str]]:
    separator_choices = product(("", " "), repeat=len(letters))
    return [
        "".join(map("".join, zip(letters, separators))).split()
        for separators in separator_choices
    ]


def test_viterbi_finds_most_likely_segmentation():
    rng = Random(0)
    log_probs = {
        word: -rng.uniform(2, 12) for word in ("a", "ab", "ba", "abc", "cab", "bb")
    }

    def log_likelihood(words: list[str]) -> float:
        return sum(
            max(log_probs.get(w, -math.inf), -9 - len(w) * math.log(10)) for w in words
        )

    for _ in range(60):
        letters = "".join(rng.choices("abc", k=rng.randrange(9)))
        segments = urls.viterbi(letters, log_probs, -9)
        assert "".join(segments) == letters
        assert log_likelihood(segments) == pytest.approx(
            max(map(log_likelihood, enumerate_segmentations(letters)))
        )


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_parts(spark):
    www = "www.example.com"
    cases = [
        ("HTTP://WWW.Example.COM/en/A?x=/#y", www, "/en/A", f"{www}/en/", "allow"),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "http://casino.example.com/EN/",
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        ("a://É.net/fr/b://c", "É.net", "/fr/b://c", "net/fr/", "block"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = judge(spark, [case[0] for case in cases])
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    row = classified_df.first()
    assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def test_very_long_host_is_fully_segmented(spark):
    row = judge(spark, [f"http://{'garden' * 3000}casino.org/"]).first()
    assert (row.host_words, row.verdict) == (
        [*["garden"] * 3000, "casino", "org"],
        "block",
    )


def test_blocks_unlisted_host_sharing_tokens_with_blocked_hosts(spark, either_plan):
    blocked_urls = [f"http://bigmoneycasino.org/{n}" for n in range(40)]
    allowed_urls = [f"http://thegardentools.org/{n}" for n in range(80)]
    new_urls = [
        "http://moneybig.org/",
        "http://gardenpoker.org/",
        "http://toolsxqzgarden.org/",
    ]
    classified_df = judge(
        spark, new_urls + blocked_urls + allowed_urls, rules=[]
    ).filter("page_id < 3")
    assert_rows_equal(
        classified_df.select("host_words", "verdict"),
        [
            (["money", "big", "org"], "block"),
            (["garden", "poker", "org"], "block"),
            (["tools", "xqz", "garden", "org"], "allow"),
        ],
    )


def test_probabilities_match_multinomial_naive_bayes(spark):
    rows = [
        (0, ["a", "a", "b"], True),
        (1, ["b", "c"], False),
        (2, ["c"], False),
        (3, [], False),
    ]
    schema = {"n": "INT", "tokens": "ARRAY<STRING>", "blocked": "BOOLEAN"}
    examples_df = create_small_dataframe(spark, rows, schema)

    def joint_score(tokens: list[str], blocked: bool) -> float:
        class_examples = [row[1] for row in rows if row[2] == blocked]
        counts = Counter(sum(class_examples, []))
        return (len(class_examples) + 1) * math.prod(
            (counts[t] + 1) / (counts.total() + 3) for t in tokens
        )

    assert_rows_equal(
        urls.score_tokens(examples_df, urls.fit_token_model(examples_df)),
        [
            (
                n,
                label,
                joint_score(t, True) / (joint_score(t, True) + joint_score(t, False)),
            )
            for n, t, label in rows
        ],
    )


def test_word_counts_include_only_visible_prose(spark):
    html = "<script>var a = '</p>';</script><p class='x'>The end, the É.</p> www.example.com"
    pages_df = create_small_dataframe(spark, [(html,), (None,)], {"html": "STRING"})
    assert_rows_equal(
        urls.count_page_words(pages_df), [("the", 2), ("end", 1), ("é", 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(judge(spark, [], words={})) == []


def test_rule_verdicts_match_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir).selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(verdicts_df, queries.URL_RULE_VERDICTS_SQL, data_dir)
