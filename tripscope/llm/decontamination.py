"""Detect benchmark contamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its k-gram with the minimum hash. Identical windows have
identical fingerprints, so joining documents to benchmark items on fingerprint finds every shared
window. Each match is then extended word by word in both directions, which makes the result exact.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    zip_with,
)

from tripscope.llm import bloom
from tripscope.llm.arrays import (
    offsets_from_sizes,
    mix64,
    positions_in_row,
    concat_ranges,
    to_lists,
    to_struct,
)
from tripscope.llm.frames import (
    SLICE_BYTES,
    batched_arrow_udf,
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tripscope.llm.words import ALPHANUMERIC, Words, ngram_hashes, split_words
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint_with_count, checkpoint_with_metrics

_NGRAM_SIZE = 6
_MAX_BLOOM_BLOCKS = 1 << 22
# Each entry holds a fingerprint, its word position, its window length and its context words:
# those before the position (in reverse order) and those from the position onwards.
_FINGERPRINT_CONTEXTS_SCHEMA = """array<struct<
    fingerprint long, place long, length int, backwards array<string>, onwards array<string>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to the documents.

    ``benchmark`` has columns ``item_id`` and ``text``. A window is any ``window_size`` consecutive
    words of an item, or the whole item if it is shorter. A document word is contaminated if it lies
    within an occurrence of a window. ``hit_spans`` lists the runs of contaminated words as 0-based,
    half-open ``[start, stop)`` ranges. ``item_ids`` lists the sorted, distinct matching item ids.

    Null texts and texts without words never match. Rows that share an ``item_id`` form one item
    with the union of their windows. An item with a null id can match but is left out of
    ``item_ids``.
    """
    hits, n_bytes = _find_contaminated_spans(docs, benchmark, window_size)
    n_words = batched_arrow_udf(lambda texts: pa.array(_words(texts).counts), "long")(
        sanitize_text()
    )
    keyed_docs = pack_columns(docs, key=document_key(), text=col("text"))
    return unpack_columns(
        size_aware_join(keyed_docs, hits, ["key"], n_bytes, "left"),
        n_words=n_words,
        n_hit=coalesce("n_hit", lit(0)),
        hit_spans=coalesce("hit_spans", array()),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving the columns unchanged."""
    hits, n_bytes = _find_contaminated_spans(docs, benchmark, window_size)
    keyed_docs = pack_columns(docs, key=document_key())
    return unpack_columns(
        size_aware_join(keyed_docs, hits.select("key"), ["key"], n_bytes, "anti")
    )


def winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window, without consecutive duplicates.

    Windows begin at ``starts`` and cover ``width`` n-gram hashes.
    """
    min_hashes = hashes[starts]
    min_offsets = np.zeros(len(starts), np.int32)
    for shift in range(1, width):
        candidates = hashes[starts + shift]
        min_offsets[candidates < min_hashes] = shift
        np.minimum(min_hashes, candidates, out=min_hashes)
    positions = starts + min_offsets
    return positions[np.diff(positions, prepend=-1) > 0]


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, int]:
    """Return spans and item ids per contaminated document, and their estimated size in bytes."""
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    item_fingerprint_udf = batched_arrow_udf(
        lambda texts: _fingerprint_items(texts, window_size),
        _FINGERPRINT_CONTEXTS_SCHEMA,
        SLICE_BYTES // 4,
    )
    # Deduplicate passages shared by multiple items so that each is compared only once.
    item_fingerprints, metrics = checkpoint_with_metrics(
        benchmark.select(
            "item_id", item_fingerprint_udf(sanitize_text()).alias("sites")
        )
        .select("item_id", inline("sites"))
        .groupBy("fingerprint", "length", "backwards", "onwards")
        .agg(sort_array(collect_set("item_id")))
        .toDF("fingerprint", "length", "item_backwards", "item_onwards", "item_ids"),
        n_sites="count(*)",
        lengths="collect_set(length)",
        n_bytes=f"""sum(128 + {32 * window_size} + 16 * size(item_ids)
            + octet_length(concat_ws('', item_backwards, item_onwards)))""",
    )
    lengths = metrics["lengths"]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, metrics["n_sites"])
    )
    doc_fingerprint_udf = batched_arrow_udf(
        lambda texts: _fingerprint_documents(texts, lengths, bloom_filter.value),
        _FINGERPRINT_CONTEXTS_SCHEMA,
    )
    candidates = docs.select(
        document_key().alias("key"), doc_fingerprint_udf(sanitize_text()).alias("sites")
    )

    matches = size_aware_join(
        candidates.select("key", inline("sites")),
        item_fingerprints,
        ["fingerprint", "length"],
        metrics["n_bytes"] or 0,
    )
    spans = matches.select(
        "key",
        "item_ids",
        "length",
        (col("place") - _common_prefix_length("backwards", "item_backwards")).alias(
            "start"
        ),
        (col("place") + _common_prefix_length("onwards", "item_onwards")).alias("stop"),
    ).filter("stop - start >= length")
    return checkpoint_with_count(
        _merge_spans(spans), "128 + 32 * size(hit_spans) + 16 * size(item_ids)"
    )


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter (at most 32 MB) to drop non-matching fingerprints before the join."""
    n_blocks = min(4 * n_fingerprints + 1, _MAX_BLOOM_BLOCKS)

    def compute_block_masks(batches):
        for batch in batches:
            keys = batch["fingerprint"].to_numpy().view(np.uint64)
            indices = bloom.block_indices(keys, n_blocks)
            masks = bloom.bit_masks(keys).view(np.int64)
            yield pa.record_batch({"cell": indices, "mask": masks})

    block_masks = (
        fingerprints.select("fingerprint")
        .mapInArrow(compute_block_masks, "cell long, mask long")
        .groupBy("cell")
        .agg(bit_or("mask").alias("mask"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.uint64)
    blocks[block_masks["cell"].to_numpy()] = (
        block_masks["mask"].to_numpy().view(np.uint64)
    )
    return blocks


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document (gaps and islands).

    A span begins a new run if its start is greater than the stop of every preceding span.
    """
    doc_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = array_distinct(flatten(collect_set("item_ids"))).alias("item_ids")
    return (
        spans.groupBy("key", "start", "stop")
        .agg(item_ids)
        .withColumn("opens", col("start") > prev_max_stop)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), item_ids)
        .groupBy("key")
        .agg(
            F.sum(col("stop") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("hit_spans"),
            sort_array(item_ids).alias("item_ids"),
        )
    )


def _words(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _fingerprint_items(texts: pa.Array, window_size: int) -> pa.ListArray:
    """Fingerprint each item's windows. An item shorter than ``window_size`` is a single window."""
    words = _words(texts)
    hashes = words.hashes()
    positions = positions_in_row(words.bounds)
    window_lengths = np.repeat(np.minimum(words.counts, window_size), words.counts)
    fingerprint_groups = [
        _select_fingerprints(
            hashes, (window_lengths == length) & (positions >= length - 1), length
        )
        for length in np.unique(window_lengths).tolist()
    ]
    return _attach_context(words, fingerprint_groups)


def _fingerprint_documents(
    texts: pa.Array, lengths: Sequence[int], bloom_filter: np.ndarray
) -> pa.ListArray:
    """Fingerprint each document's windows of the given lengths, keeping Bloom filter matches."""
    words = _words(texts)
    hashes = words.hashes()
    positions = positions_in_row(words.bounds)
    fingerprint_groups = (
        _select_fingerprints(hashes, positions >= length - 1, length)
        for length in lengths
    )
    return _attach_context(
        words,
        [
            group[:, bloom.might_contain(bloom_filter, group[0].view(np.uint64))]
            for group in fingerprint_groups
        ],
    )


def _select_fingerprints(
    word_hashes: np.ndarray, is_window_end: np.ndarray, length: int
) -> np.ndarray:
    """Fingerprint the windows that end at the words marked by ``is_window_end``.

    Return an array with three rows: fingerprints, word positions and window lengths.
    """
    ngram_size = min(length, _NGRAM_SIZE)
    hashes = ngram_hashes(word_hashes, ngram_size)
    positions = winnow(
        hashes, np.flatnonzero(is_window_end) - length + 1, length - ngram_size + 1
    )
    fingerprints = mix64(hashes[positions], seed=length).view(np.int64)
    return np.stack([fingerprints, positions, np.full(len(positions), length)])


def _attach_context(words: Words, fingerprint_groups: list[np.ndarray]) -> pa.ListArray:
    """Attach enough context words to each fingerprint to cover any window containing its n-gram."""
    combined = np.hstack([np.zeros((3, 0), np.int64), *fingerprint_groups])
    fingerprints, positions, lengths = combined[
        :, np.argsort(combined[1], kind="stable")
    ]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    n_backward = np.minimum(
        np.maximum(lengths - _NGRAM_SIZE, 0), positions - words.bounds[text_indices]
    )
    n_forward = np.minimum(lengths, words.bounds[text_indices + 1] - positions)

    def decode_words(indices: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        return to_lists(
            words.vocabulary.take(words.codes[indices]), offsets_from_sizes(sizes)
        )

    contexts = to_struct(
        fingerprint=fingerprints,
        place=positions - words.bounds[text_indices],
        length=lengths.astype(np.int32),
        backwards=decode_words(-concat_ranges(1 - positions, n_backward), n_backward),
        onwards=decode_words(concat_ranges(positions, n_forward), n_forward),
    )
    return to_lists(contexts, np.searchsorted(positions, words.bounds))
