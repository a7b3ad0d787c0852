"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents. ``sf_dir`` is the
directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. All stages
except the last preserve the input columns. Null and empty texts pass every filter and produce no
tokens, duplicate rows that contain words are deduplicated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tripscope.llm import bpe, queries
from tripscope.llm.decontamination import drop_contaminated
from tripscope.llm.frames import pack_columns, unpack_columns
from tripscope.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tripscope.llm.line_dedup import drop_template_lines
from tripscope.llm.toxicity import drop_toxic
from tripscope.scaling.lineage import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled corpus."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents left blank as a result, and recompute ``n_chars``.

    A long repeated passage is retained only in the first document that contains it and in that
    document's near-duplicates, which the next stage deduplicates.
    """
    packed_df = pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    cleaned_df = drop_template_lines(packed_df, near_copies=SimilarityConfig())
    filtered_df = cleaned_df.filter(
        (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    return unpack_columns(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near-duplicates."""
    return JaccardJoin(docs).distinct_documents()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and token count ``n_tokens``."""
    encoded_df = bpe.encode(
        pack_columns(docs, text=col("text")),
        queries.load_standard_codec(),
        offsets=False,
    )
    n_tokens = size("token_ids").cast("long")
    return unpack_columns(encoded_df, token_ids=col("token_ids"), n_tokens=n_tokens)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
