"""Boilerplate removal with a log-template tree (based on He, Zhu, Zheng and Lyu, 2017).

A fixed-depth tree groups lines by token count and leading tokens. Within a leaf, token frequencies
are counted per position over the distinct lines, and a token far less frequent than most others in
its line is treated as a variable field. Unlike sequential matching, this is order-independent and
can be distributed across tasks. Lines whose template recurs across documents are then dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    when,
)

from tripscope.llm.arrays import (
    offsets_from_sizes,
    from_lists,
    mix64,
    parent_indices,
    positions_in_row,
    row_sums,
    to_lists,
    to_struct,
)
from tripscope.llm.frames import (
    batched_arrow_udf,
    document_key,
    pack_columns,
    slice_batches,
    unpack_columns,
    sanitize_text,
)
from tripscope.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tripscope.llm.words import byte_class, split_lines, split_words
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import get_max_group_rows, get_shuffle_partitions
from tripscope.scaling.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_WILDCARD = 0
# Numbers, dates, addresses and paths are variable fields regardless of position.
_VARIABLE_FIELD_CHARS = byte_class(rb"[0-9@/]")
_TOKENS_PER_ROW = 32
_LINES_SCHEMA = (
    "array<struct<line_no int, leaf long, line long, n_tokens int, n_fixed int>>"
)
_TEMPLATES_SCHEMA = "line long, template long, template_fixed int"


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    min_passage_texts: int = 2,
    passage_tokens: int = 50,
    depth: int = 2,
    similarity: float = 0.7,
    near_copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Remove recurring lines from ``text``, and add ``n_lines`` and ``dropped_lines`` (0-based).

    A template is recurring if it appears in at least ``min_texts`` distinct texts, regardless of
    corpus size. Exact duplicates and repeated rows count once and remain identical, and repeats
    within a text do not count. A template with more than ``passage_tokens`` fixed tokens is a
    passage (content rather than boilerplate): its threshold is ``min_passage_texts``, and it is
    retained in the text with the lowest ID.

    With ``near_copies``, a passage is also retained in texts that, after cleaning, are in the same
    near-duplicate cluster as that first text. A downstream ``JaccardJoin`` then keeps one of them
    instead of a fragment of each.

    The first ``depth`` tokens select a line's leaf, and ``similarity`` is the minimum fraction of
    a line's tokens that its template retains. Blank lines and null or empty texts are unchanged.
    """
    parse_udf = batched_arrow_udf(
        lambda texts: _TokenizedLines(texts, depth).by_text(), _LINES_SCHEMA
    )
    parsed, metrics = checkpoint_with_metrics(
        docs.select(
            document_key().alias("key"), parse_udf(sanitize_text()).alias("lines")
        ),
        n_tokens="sum(aggregate(lines.n_tokens, 0L, (total, n) -> total + n))",
    )
    templates, n_templates = checkpoint_with_count(
        _mine_templates(docs, parsed, metrics["n_tokens"] or 0, depth, similarity)
    )
    lines = size_aware_join(
        parsed.select("key", inline("lines")),
        templates,
        ["line"],
        48 * n_templates,
        "left",
    ).selectExpr(
        "key",
        "line_no",
        "coalesce(template, line) AS template",
        "coalesce(template_fixed, n_fixed) AS n_fixed",
    )

    is_passage = col("n_fixed") > passage_tokens
    min_count = when(is_passage, min_passage_texts).otherwise(min_texts)
    recurring, n_recurring = checkpoint_with_count(
        lines.groupBy("template", "n_fixed")
        .agg(
            count_distinct("key.text_hash").alias("n_texts"),
            F.min("key").alias("first"),
        )
        .filter(col("n_texts") >= min_count)
        .select("template", when(is_passage, col("first.text_hash")).alias("keeper"))
    )
    lines_to_drop = (
        size_aware_join(lines, recurring, ["template"], 40 * n_recurring)
        .selectExpr("key", "line_no", "key.text_hash AS holder", "keeper")
        .filter("NOT keeper <=> holder")
    )
    if near_copies:
        lines_to_drop = _exempt_near_duplicates(
            docs, checkpoint(lines_to_drop), near_copies
        )
    return _drop_lines(docs, lines_to_drop)


def _exempt_near_duplicates(
    docs: DataFrame, candidates: DataFrame, near_copies: SimilarityConfig
) -> DataFrame:
    """Return the lines to drop, exempting passages whose ``holder`` and ``keeper`` share a cluster.

    Dropping passages can split a near-duplicate cluster, so affected clusters are recomputed
    without those passages.
    """
    pair_cols = ["holder", "keeper"]
    texts = docs.select("doc_id", "text", document_key()["text_hash"].alias("holder"))
    exempt_pairs, n_pairs = checkpoint_with_count(
        candidates.select(pair_cols).dropna().distinct()
    )
    pending, n_pending = checkpoint_with_count(
        exempt_pairs.select(explode(array(*pair_cols)).alias("holder")).distinct()
    )
    while True:
        lines_to_drop = size_aware_join(
            candidates, exempt_pairs, pair_cols, 40 * n_pairs, "anti"
        )
        if not n_pending:
            return lines_to_drop
        pending_texts, pending_lines = (
            size_aware_join(df, pending, ["holder"], 24 * n_pending, "semi")
            for df in (texts, lines_to_drop)
        )
        cleaned = _drop_lines(pending_texts, pending_lines).selectExpr(
            "holder AS doc_id", "text"
        )
        doc_clusters = JaccardJoin(checkpoint(cleaned), near_copies).classes()
        clusters = checkpoint(
            doc_clusters.selectExpr("doc_id AS holder", "class_id").distinct()
        )

        pairs = exempt_pairs
        for lookup in (clusters, clusters.toDF("keeper", "keeper_class")):
            pairs = size_aware_join(
                pairs, lookup, lookup.columns[:1], 40 * n_pending, "left"
            )
        # Pairs resolved in an earlier iteration have a null cluster on both sides and stay linked.
        pairs, n_pairs = checkpoint_with_count(
            pairs.selectExpr(
                *pair_cols, "class_id", "class_id <=> keeper_class AS linked"
            ),
            "int(linked)",
        )
        exempt_pairs = pairs.filter("linked").select(pair_cols)
        mixed = pairs.groupBy("class_id").agg(
            expr("min(linked) != max(linked) AS mixed")
        )
        affected = size_aware_join(
            clusters, mixed.filter("mixed"), ["class_id"], 24 * n_pending, "semi"
        )
        pending, n_pending = checkpoint_with_count(affected.select("holder"))


def _drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the lines identified by ``key`` and ``line_no`` in ``lines_to_drop``."""
    dropped_by_doc, dropped_bytes = checkpoint_with_count(
        lines_to_drop.groupBy("key").agg(
            sort_array(collect_set("line_no")).alias("dropped")
        ),
        "80 + 4 * size(dropped)",
    )

    keyed = pack_columns(docs, key=document_key())
    joined = size_aware_join(
        keyed, dropped_by_doc, ["key"], dropped_bytes, "left"
    ).withColumn("lines", split(col("row.text").cast("string"), "\n"))
    retained_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return unpack_columns(
        joined,
        text=expr(f"IF(dropped IS NULL, row.text, array_join({retained_expr}, '\\n'))"),
        n_lines=expr("IF(row.text != '', size(lines), 0)"),
        dropped_lines=coalesce("dropped", array()),
    )


def _mine_templates(
    docs: DataFrame, parsed: DataFrame, n_tokens: int, depth: int, similarity: float
) -> DataFrame:
    """Return the template for each distinct line that has an inferred variable field."""
    spark = docs.sparkSession
    max_task_tokens = _TOKENS_PER_ROW * get_max_group_rows(spark)
    skewed_leaves, n_skewed = checkpoint_with_count(
        parsed.select(inline("lines"))
        .groupBy("leaf")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter(col("n_tokens") > max_task_tokens)
        .select("leaf")
    )

    def tokenize_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slice_batches(batch["text"] for batch in batches):
            yield _TokenizedLines(texts, depth).distinct()

    tokenized = docs.select(sanitize_text().alias("text")).mapInArrow(
        tokenize_lines, "leaf long, line long, tokens array<int>"
    )
    n_buckets = max(n_tokens // max_task_tokens, get_shuffle_partitions(spark))
    templates = (
        size_aware_join(tokenized, skewed_leaves, ["leaf"], 24 * n_skewed, "anti")
        .groupBy(pmod("leaf", lit(n_buckets)).alias("bucket"))
        .applyInArrow(
            lambda lines: _mine_templates_local(lines, similarity), _TEMPLATES_SCHEMA
        )
    )
    if not n_skewed:
        return templates
    skewed_lines = size_aware_join(
        tokenized, skewed_leaves, ["leaf"], 24 * n_skewed, "semi"
    )
    return templates.union(_mine_templates_distributed(skewed_lines, similarity))


def _mine_templates_local(lines: pa.Table, similarity: float) -> pa.Table:
    """Mine templates in memory for complete leaves that fit in one task."""
    lines = lines.take(np.unique(lines["line"].to_numpy(), return_index=True)[1])
    lines = lines.filter(_count_occurrences(lines["leaf"].to_numpy()) > 1)
    tokens, offsets = from_lists(lines["tokens"])
    leaves = np.repeat(lines["leaf"].to_numpy().view(np.uint64), np.diff(offsets))
    counts = _count_occurrences(leaves + _positional_hashes(tokens, offsets))
    return pa.table(_build_templates(tokens, counts, offsets, similarity))


def _mine_templates_distributed(lines: DataFrame, similarity: float) -> DataFrame:
    """Mine the same templates for leaves of any size, counting tokens with a Spark aggregation."""
    tokens = checkpoint(lines.dropDuplicates(["line"])).selectExpr(
        "leaf", "line", "posexplode(tokens) AS (place, token)"
    )
    token_counts, n_rows = checkpoint_with_count(
        tokens.groupBy("leaf", "place", "token").count()
    )

    def build_batch_templates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = from_lists(batch["tokens"])
            yield _build_templates(
                tokens, from_lists(batch["votes"])[0], offsets, similarity
            )

    return (
        size_aware_join(tokens, token_counts, ["leaf", "place", "token"], 64 * n_rows)
        .groupBy("line")
        .agg(sort_array(collect_list(struct("place", "token", "count"))).alias("voted"))
        .selectExpr("voted.token AS tokens", "voted.count AS votes")
        .mapInArrow(build_batch_templates, _TEMPLATES_SCHEMA)
    )


def _build_templates(
    tokens: np.ndarray, counts: np.ndarray, offsets: np.ndarray, similarity: float
) -> pa.RecordBatch:
    """Replace tokens with wildcards where their count is at most half their line's support.

    Support is the highest count reached by at least a ``similarity`` fraction of the line's tokens.
    """
    sizes = np.diff(offsets)
    sorted_counts = np.sort(parent_indices(offsets) << 40 | counts) & (1 << 40) - 1
    support = sorted_counts[
        offsets[1:] - np.ceil(np.round(similarity * sizes, 9)).astype(int)
    ]
    template = np.where(2 * counts > np.repeat(support, sizes), tokens, _WILDCARD)
    lines = _line_hashes(tokens, offsets)
    templates = _line_hashes(template, offsets)
    n_fixed = row_sums(template != _WILDCARD, offsets).astype(np.int32)
    batch = pa.record_batch(
        {"line": lines, "template": templates, "template_fixed": n_fixed}
    )
    return batch.filter(lines != templates)


class _TokenizedLines:
    """The non-blank lines in a batch of texts, stored as 32-bit token hashes."""

    def __init__(self, texts: pa.Array, depth: int):
        lines, self._text_bounds = split_lines(texts)
        words = split_words(lines)
        is_variable = (words.bytes_in(_VARIABLE_FIELD_CHARS) > 0)[words.codes]
        self._filled = words.counts > 0
        self._bounds = offsets_from_sizes(words.counts[self._filled])
        self._tokens = np.where(
            is_variable, _WILDCARD, words.hashes().astype(np.int32) | 1
        )
        self._lines = _line_hashes(self._tokens, self._bounds)
        leaves = mix64(np.diff(self._bounds).view(np.uint64))
        for level in range(depth):
            leading = self._tokens[
                np.minimum(self._bounds[:-1] + level, self._bounds[1:] - 1)
            ]
            leaves = mix64(leaves + leading.view(np.uint32))
        self._leaves = leaves.view(np.int64)

    def by_text(self) -> pa.ListArray:
        """Return line metadata grouped by text, matching ``_LINES_SCHEMA``."""
        lines = to_struct(
            line_no=positions_in_row(self._text_bounds)[self._filled].astype(np.int32),
            leaf=self._leaves,
            line=self._lines,
            n_tokens=np.diff(self._bounds).astype(np.int32),
            n_fixed=row_sums(self._tokens != _WILDCARD, self._bounds).astype(np.int32),
        )
        return to_lists(
            lines, offsets_from_sizes(row_sums(self._filled, self._text_bounds))
        )

    def distinct(self) -> pa.RecordBatch:
        """Return the distinct lines with their tokens."""
        tokens = to_lists(self._tokens, self._bounds)
        batch = pa.record_batch(
            {"leaf": self._leaves, "line": self._lines, "tokens": tokens}
        )
        return batch.take(np.unique(self._lines, return_index=True)[1])


def _positional_hashes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each token together with its position in the line."""
    return mix64(
        (positions_in_row(offsets) << 32 | tokens.view(np.uint32)).view(np.uint64)
    )


def _line_hashes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(_positional_hashes(tokens, offsets).view(np.int64), offsets)


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the frequency of each element's value in ``keys``."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]
