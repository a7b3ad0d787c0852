"""Builders for small test corpora. All words, names and toxic content are synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tripscope.sources.tables import create_small_dataframe

VOCABULARY = ["".join(parts) for parts in product(*["bdklmnrt", "aeiou"] * 2)]
LONG_TEXT = " ".join(Random(0).choices(VOCABULARY, k=450_000))

# Null, empty and blank texts, a very long line, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, LONG_TEXT),
    (5, "the very same row, naïve 🚕\x00"),
    (5, "the very same row, naïve 🚕\x00"),
    (6, "one id"),
    (6, "with two texts"),
    (None, "no id at all"),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
    row key result features prediction probability margin label lines dropped names edits kind
    value node root group digest block tokens address _left_share _twin_key a.b
""".split()


def random_text(rng: Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random vocabulary words."""
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, rng: Random, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words with out-of-vocabulary words."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_with_ids(spark, list(enumerate(texts)))


def create_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, coalesced to two partitions."""
    return create_small_dataframe(
        spark, rows, {"doc_id": "BIGINT", "text": "STRING"}
    ).coalesce(2)


def create_labels(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential document ids starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(labels)), {"doc_id": "BIGINT", "label": "INT"}
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMN_NAMES`` and ``extra_columns``, each with its name as its value."""
    column_names = (*CONFLICTING_COLUMN_NAMES, *extra_columns)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def create_edge_case_documents(spark: SparkSession, *output_columns: str) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with conflicting internal and output columns."""
    return with_conflicting_columns(
        create_documents_with_ids(spark, EDGE_CASE_ROWS), *output_columns
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows sorted by ``doc_id``, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def collect_edge_case_results(df: DataFrame) -> list[dict]:
    """Collect results in ``EDGE_CASE_ROWS`` order, asserting that all input rows are preserved."""
    rows = (
        df.toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .to_pylist()
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == EDGE_CASE_ROWS
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return rows
