"""Tests for PII surrogates. All names, numbers, addresses and secrets are synthetic."""

import ipaddress
import re

from tests.comparison import rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    collect_sorted_by_id,
    create_documents,
    create_edge_case_documents,
    collect_edge_case_results,
    create_documents_with_ids,
)
from tripscope.llm import queries
from tripscope.llm.entities import GIVEN_NAMES
from tripscope.llm.pii import assign_surrogates, replace_personal_data
from tripscope.sources.tables import create_small_dataframe

# Maps each mention to its entity kind and the regex its surrogate must match.
MENTIONS = {
    "Jo.81@mail7.example.com": ("email", r"[A-Z][a-z]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
    "иван@почта.рф": ("email", "[а-я]{4}@[а-я]{5}.рф"),
    "+1 (017) 555-7713": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "078-05-1120": ("ssn", r"\d{3}-\d\d-\d{4}"),
    "203.0.113.77": ("ipv4", r"\d{3}\.\d\.\d{3}\.\d\d"),
    "2001:db8::ff00:42": ("ipv6", "....:...::....:.."),
    "DE89 3704 0044 0532 0130 00": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    'TOKEN = "0123456789ABCDEF"': ("secret", 'TOKEN = "[0-9A-F]{16}"'),
    "ghp_MadeUpMadeUpMadeUp99": ("secret", r"ghp_([A-Z][a-z]{3}[A-Z][a-z]){3}\d\d"),
}
TEXT_WITHOUT_PII = (
    "Version 1.2.3.4.5 of 2013-01-07 cost 1,234.56 at 10:30:15. Mary had a token: none."
)


def run_pii_replacement(spark, texts, secret="made up") -> list[str]:
    return [
        row["text"]
        for row in collect_sorted_by_id(
            replace_personal_data(create_documents(spark, texts), secret)
        )
    ]


def test_surrogates_preserve_kind_and_format_and_non_pii_is_unchanged(spark):
    texts = [f"See {mention}, then." for mention in MENTIONS]
    *rows, non_pii_row = collect_sorted_by_id(
        replace_personal_data(
            create_documents(spark, [*texts, TEXT_WITHOUT_PII]), "made up"
        )
    )
    assert (non_pii_row["text"], non_pii_row["entity_kinds"]) == (TEXT_WITHOUT_PII, [])
    surrogates = {}
    for (mention, (kind, pattern)), row in zip(MENTIONS.items(), rows):
        surrogates[kind] = re.fullmatch(f"See ({pattern}), then.", row["text"])[1]
        assert surrogates[kind] != mention and row["entity_kinds"] == [kind]

    digits = [int(digit) for digit in surrogates["card"][::-1] if digit != " "]
    assert (
        sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)) % 10
        == 0
    )
    iban = surrogates["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(surrogates[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin, cyrillic, greek, titled = (
        re.findall(r"\w+", text)
        for text in run_pii_replacement(
            spark,
            [
                "Anna Quill met John Quill. Anna left, Quill stayed.",
                "Ольга Петрова",
                "Νίκος Καλλέργης",
                "Mrs. Zelda Quill",
            ],
        )
    )
    (
        female_name,
        surname,
        verb,
        male_name,
        male_surname,
        repeated_name,
        _,
        repeated_surname,
        _,
    ) = latin
    assert (
        female_name in set(GIVEN_NAMES["female", "Latin"]) - {"Anna"}
        and repeated_name == female_name
    )
    assert male_name in set(GIVEN_NAMES["male", "Latin"]) - {"John"} and verb == "met"
    assert surname == male_surname == repeated_surname == titled[2] != "Quill"
    assert re.fullmatch("Mrs (?!Zelda)[A-Z][a-z]{3}a [A-Z][a-z]{4}", " ".join(titled))
    assert cyrillic[0] in set(GIVEN_NAMES["female", "Cyrillic"]) - {"Ольга"}
    assert re.fullmatch("(?!Петр)[А-Я][а-я]{3}ова", cyrillic[1])
    assert greek[0] in GIVEN_NAMES["male", "Greek"] and re.fullmatch(
        "[Α-Ω][α-ω]{6}ης", greek[1]
    )


def test_entity_gets_same_surrogate_across_formats(spark, either_plan):
    rows = [(1, "+1 (017) 555-7713 a@b.org")] * 40 + [(None, "017.555.7713 A@B.ORG")]
    results = collect_sorted_by_id(
        replace_personal_data(create_documents_with_ids(spark, rows), "made up")
    )
    *duplicates, variant = (row["text"] for row in results)
    assert len(duplicates) == 40 and len(set(duplicates)) == 1 and "7713" not in variant
    assert re.sub(r"\W", "", duplicates[0]).upper() == "1" + re.sub(r"\W", "", variant)


def collect_surrogates(
    spark, addresses: list[str], secret: str = "made up"
) -> set[str]:
    rows = [("email", address) for address in addresses]
    entities_df = create_small_dataframe(
        spark, rows, {"kind": "STRING", "value": "STRING"}
    )
    return {
        surrogate for _, _, surrogate in rows_of(assign_surrogates(entities_df, secret))
    }


def test_surrogates_are_deterministic_per_secret(spark):
    first, same_secret, other_secret = (
        collect_surrogates(spark, ["ann@example.org"], key) for key in "aab"
    )
    assert first == same_secret != other_secret


def test_surrogates_are_unique_when_format_space_is_exhausted(spark):
    values = [f"{n // 10}@{n % 10}.io" for n in range(60)]
    surrogates = collect_surrogates(spark, values)
    assert len(surrogates - set(values)) == len(values)
    assert all(re.fullmatch(r"\d+@\d\.io", surrogate) for surrogate in surrogates)


def test_edge_case_rows_are_unchanged_and_long_texts_are_fully_scanned(spark):
    rows = collect_edge_case_results(
        replace_personal_data(
            create_edge_case_documents(spark, "entity_kinds"), "made up"
        )
    )
    assert not any(row["entity_kinds"] for row in rows)
    prefix = f"{LONG_TEXT} {'a.' * 50_000} {'7' * 50_000} "
    (text,) = run_pii_replacement(spark, [prefix + "ann@example.org"])
    assert text.startswith(prefix)
    assert re.fullmatch(r"(?!ann@ex)\w{3}@\w{7}\.org", text[len(prefix) :])
    assert run_pii_replacement(spark, []) == []


def test_corpus_query_leaks_no_pii_and_uses_no_python_udfs(spark, data_dir, capsys):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[0-9A-Fa-f]{40}"
    )
    result_df = queries.texts_with_surrogates(spark, data_dir)
    original_texts = [
        row["text"]
        for row in collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    ]
    assert any(re.search(pii_pattern, text) for text in original_texts)
    for text, row in zip(original_texts, collect_sorted_by_id(result_df), strict=True):
        assert not any(value in row["text"] for value in re.findall(pii_pattern, text))
        assert (row["text"] != text) == bool(re.search(pii_pattern, text))
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
