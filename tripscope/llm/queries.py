"""Queries that run the corpus operators on Parquet tables. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from tripscope.llm import bpe
from tripscope.llm.decontamination import find_contamination
from tripscope.llm.jaccard_join import JaccardJoin
from tripscope.llm.language_model import fit_language_model, score_texts
from tripscope.llm.line_dedup import drop_template_lines
from tripscope.llm.pii import replace_personal_data
from tripscope.llm.quality import fit_quality, score_quality
from tripscope.llm.top_k import quantize, top_k
from tripscope.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tripscope.llm.urls import Rule, count_page_words, classify_urls
from tripscope.scaling.tasks import spread

SURROGATE_SECRET = "spark.tripscope.surrogateSecret"

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_standard_codec(tokenizer_dir: str | None = None) -> bpe.ByteCodec:
    """Load the 50,000-token byte-level BPE codec from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.ByteCodec.from_rank_file(
        os.path.join(directory, "byte_bpe_50k.tiktoken")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one fifth."""
    labels = _load_training_labels(spark, data_dir, "toxic", _is_held_out(5, 0))
    return fit_toxicity(_texts(spark, data_dir), labels)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(_texts(spark, data_dir), load_standard_codec()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(3, 1)
    model = fit_quality(
        docs, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        _texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


_ASCII_LOWER_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM runs JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    scored = score_toxicity(
        _texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_held_out(5, 0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule, if any."""
    pages = read(spark, data_dir, "pages")
    classified = classify_urls(
        pages.select("page_id", "url"), URL_RULES, count_page_words(pages)
    )
    return classified.drop("url")


# Covers rule-based verdicts only; the classifier's verdicts are left null.
URL_RULE_VERDICTS_SQL = f"""
WITH rules (verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(r)) for r in URL_RULES)}),
parts AS (
    SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text, {_ASCII_LOWER_SQL} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule,
    arg_max(verdict, len(domain || prefix)) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose templates recur across documents, from each text."""
    cleaned = drop_template_lines(_texts(spark, data_dir))
    return cleaned.withColumn("n_dropped", size("dropped_lines"))


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogate values.

    The secret key is read from ``spark.tripscope.surrogateSecret``. If it is unset, anyone can
    reproduce the mapping, which is only acceptable for experimentation.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, spark.conf.get(SURROGATE_SECRET, ""))
    return replaced.withColumn("n_entities", size("entity_kinds"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one seventh from model training."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(_texts(spark, data_dir)).classes()


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold; false if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _digest(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
