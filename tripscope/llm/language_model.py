"""An n-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram with count c is inserted once for each level from 0 to log2(c). Its count is estimated by
probing successive levels until the first miss. Unigram counts are stored exactly.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Tokens and n-grams are identified by 64-bit hashes whose high 32 bits select the shard. Within a
shard, n-grams are keyed by the low 32 bits only; collisions there are far rarer than Bloom filter
false positives.
"""

import itertools
from collections import ChainMap
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripscope.llm import bloom
from tripscope.llm.arrays import (
    offsets_from_sizes,
    from_lists,
    mix64,
    positions_in_row,
    concat_ranges,
    row_sums,
    run_offsets,
    to_lists,
    to_struct,
)
from tripscope.llm.frames import (
    batched_arrow_udf,
    document_key,
    pack_columns,
    configure_arrow_batch_size,
    slice_batches,
    unpack_columns,
    sanitize_text,
    with_struct_fields,
)
from tripscope.llm.words import split_words
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint_with_count, checkpoint_with_metrics

_END_TOKEN_HASH = mix64(np.zeros(1, np.uint64))[0]
_BITS_PER_ENTRY = 12
_MIN_SHARDS = 64
_SHARDS_PER_BROADCAST = 8
# Bytes of text counted per block, and bytes of text per shard for a single n-gram order.
_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 8 << 20
_KEYS_AT_ONCE = 1 << 20
# By Heaps' law, a history seen c times is followed by about K * c ** BETA distinct tokens.
_HEAPS_K, _HEAPS_BETA = 10.0, 0.8
# Estimated count by number of levels in the filter: the geometric mean of the count range's bounds.
_LEVEL_COUNTS = np.sqrt(
    [0, *(2.0**level * (2.0 ** (level + 1) - 1) for level in range(63))]
)

_KEYS_SCHEMA = "shard int, tokens array<long>, grams array<int>"
_COUNTS_SCHEMA = f"{_KEYS_SCHEMA}, token_counts array<int>, gram_counts array<int>"
_LOOKUP_RESULTS_SCHEMA = (
    "asker long, shard int, token_counts array<long>, levels array<byte>"
)
_SHARD_SCHEMA = "shard int, tokens binary, counts binary, cells binary, n_tokens long, n_distinct long"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Maps (sorted tokens, sorted n-grams) to (token counts, n-gram levels).
CountLookup = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a DataFrame with one row per shard, plus training token totals."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    order: int
    n_tokens: int
    n_distinct: int


def fit_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Fit a model on all n-grams of up to ``order`` tokens, without deduplicating rows.

    Nothing is pruned and each shard's Bloom filter is sized to its contents, so the model grows
    with the corpus while the false positive rate stays at about 1%.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    configure_arrow_batch_size(docs.sparkSession)
    n_shards = max(_total_text_bytes(docs) * (order - 1) // _SHARD_BYTES, _MIN_SHARDS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slice_batches((batch["text"] for batch in batches), _BLOCK_BYTES):
            yield _NGrams(texts, order).tally(n_shards)

    shards, totals = checkpoint_with_metrics(
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA),
        n_bytes="sum(length(tokens) + length(counts) + length(cells))",
        n_tokens="sum(n_tokens)",
        n_distinct="sum(n_distinct)",
    )
    totals = {name: total or 0 for name, total in totals.items()}
    return LanguageModel(shards, n_shards, order=order, **totals)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the text. ``base_score`` uses unigrams with add-one
    smoothing. ``score`` interpolates each order with the next lower one, giving more weight to
    frequent histories. A null or empty text is scored as just the end token, and a model fitted on
    an empty corpus scores every text as 0.

    A model of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. For a larger model,
    lookups are shuffled to the shards instead, with identical results.
    """
    scorer = _Scorer(model.order, model.n_tokens, model.n_distinct)
    if model.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(docs, model, scorer)
    broadcasts = _broadcast_shards(model.shards)
    n_shards = model.n_shards

    def lookup(tokens: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shards_by_id = ChainMap(*(broadcast.value for broadcast in broadcasts))
        shard_ids, token_offsets, gram_offsets = _shard_bounds(tokens, grams, n_shards)
        shards = [
            shards_by_id.get(shard_id, _EMPTY_SHARD) for shard_id in shard_ids.tolist()
        ]
        counts = map(_Shard.token_counts, shards, np.split(tokens, token_offsets[1:-1]))
        levels = map(_Shard.levels, shards, np.split(grams, gram_offsets[1:-1]))
        return np.concatenate(list(counts)), np.concatenate(list(levels))

    score_udf = batched_arrow_udf(
        lambda texts: scorer.score(texts, lookup), _SCORES_SCHEMA
    )
    return with_struct_fields(docs, score_udf(sanitize_text()))


def _broadcast_shards(shards: DataFrame) -> list[Broadcast[dict[int, "_Shard"]]]:
    """Broadcast the shards in small batches to avoid collecting them all on the driver."""
    sc = shards.sparkSession.sparkContext
    rows = shards.toLocalIterator(prefetchPartitions=True)
    return [
        sc.broadcast({row["shard"]: _Shard.of(row) for row in batch})
        for batch in itertools.batched(rows, _SHARDS_PER_BROADCAST)
    ]


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, scorer: "_Scorer"
) -> DataFrame:
    """Score texts in blocks, shuffling each block's n-gram lookups to the model's shards."""
    n_shards = model.n_shards
    n_blocks = _total_text_bytes(docs) // _BLOCK_BYTES + 1
    texts = (
        docs.select(document_key().alias("key"), sanitize_text().alias("text"))
        .withColumn("block", pmod(xxhash64("key"), lit(n_blocks)))
        .repartition("block")
        .withColumn(
            "copy", row_number().over(Window.partitionBy("block", "key").orderBy("key"))
        )
        .filter("copy = 1")
    )
    blocks = texts.groupBy("block")

    def build_requests(block_key: tuple, rows: pa.Table) -> pa.Table:
        counts = _NGrams(rows["text"].combine_chunks(), scorer.order).tally(n_shards)
        lookup_keys = pa.table(counts).drop_columns(["token_counts", "gram_counts"])
        return lookup_keys.append_column(
            "asker", pa.repeat(block_key[0], len(lookup_keys))
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        # Shards are key ranges, so sorting by shard aligns the responses with the sorted keys.
        responses = responses.sort_by("shard")
        results = (
            from_lists(responses["token_counts"])[0],
            from_lists(responses["levels"])[0],
        )
        scores = scorer.score(
            rows["text"].combine_chunks(), lambda tokens, grams: results
        )
        return pa.Table.from_struct_array(scores).append_column("key", rows["key"])

    requests = blocks.applyInArrow(build_requests, f"{_KEYS_SCHEMA}, asker long")
    # A shard row has a null `asker`, so it sorts before the requests for that shard.
    responses = (
        model.shards.select("shard", struct(*_Shard._fields).alias("held"))
        .unionByName(requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "asker")
        .mapInArrow(_lookup_counts, _LOOKUP_RESULTS_SCHEMA)
    )
    output_schema = StructType.fromDDL(_SCORES_SCHEMA).add(texts.schema["key"])
    scores, n_texts = checkpoint_with_count(
        blocks.cogroup(responses.groupBy("asker")).applyInArrow(
            score_block, output_schema
        )
    )
    scored = size_aware_join(
        pack_columns(docs, key=document_key()), scores, ["key"], 96 * n_texts
    )
    return unpack_columns(scored, **{name: col(name) for name in scores.columns[:-1]})


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(sanitize_text()) + 1)).first()[0] or 0


class _NGrams:
    """Token and n-gram hashes for a batch of texts, each padded with an end token on both sides.

    ``grams`` holds the n-gram hashes, lowest order first. ``ends`` has one boolean mask per order,
    starting at 2, marking the positions in ``tokens`` where an n-gram of that order ends.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(texts, lower=True)
        self.bounds = offsets_from_sizes(words.counts + 2)
        self.place = positions_in_row(self.bounds)
        self.tokens = np.full(self.bounds[-1], _END_TOKEN_HASH)
        self.tokens[concat_ranges(self.bounds[:-1] + 1, words.counts)] = words.hashes()
        self.ends = self.place >= np.arange(1, order)[:, None]
        keys, keys_by_order = self.tokens, []
        for end_mask in self.ends:
            keys = mix64(np.roll(keys, 1)) + self.tokens
            keys_by_order.append(keys[end_mask])
        self.grams = np.concatenate(keys_by_order)

    def tally(self, n_shards: int) -> pa.RecordBatch:
        """Return the distinct tokens and n-grams with their counts, one row per shard."""
        tokens, token_counts = np.unique(
            self.tokens[self.place > 0], return_counts=True
        )
        grams, gram_counts = np.unique(self.grams, return_counts=True)
        shard_ids, token_offsets, gram_offsets = _shard_bounds(tokens, grams, n_shards)
        return pa.record_batch(
            {
                "shard": shard_ids,
                "tokens": to_lists(tokens, token_offsets),
                "grams": to_lists(grams.astype(np.int32), gram_offsets),
                "token_counts": to_lists(token_counts.astype(np.int32), token_offsets),
                "gram_counts": to_lists(gram_counts.astype(np.int32), gram_offsets),
            }
        )


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_tokens: int
    n_distinct: int

    def score(self, texts: pa.Array, lookup: CountLookup) -> pa.StructArray:
        """Compute the ``_SCORES_SCHEMA`` fields for each text."""
        grams = _NGrams(texts, self.order)
        is_scored = grams.place > 0
        tokens, token_indices = np.unique(grams.tokens, return_inverse=True)
        keys, key_indices = np.unique(grams.grams, return_inverse=True)
        token_counts, levels = lookup(tokens, keys)
        counts = np.zeros((self.order, len(is_scored)))
        counts[0] = token_counts[token_indices]
        counts[1:][grams.ends] = _LEVEL_COUNTS[levels][key_indices]

        unigram_prob = prob = (counts[0] + 1) / (self.n_tokens + self.n_distinct + 1)
        for lower_counts, higher_counts in zip(counts, counts[1:]):
            history_counts = np.roll(lower_counts, 1) * is_scored
            # Cap each n-gram's count at its prefix and suffix counts to fix most false positives.
            np.minimum(
                higher_counts,
                np.minimum(history_counts, lower_counts),
                out=higher_counts,
            )
            backoff_weight = _HEAPS_K * np.maximum(history_counts, 1) ** _HEAPS_BETA
            prob = (higher_counts + backoff_weight * prob) / (
                history_counts + backoff_weight
            )
        return to_struct(
            n_tokens=np.diff(grams.bounds) - 1,
            n_known=row_sums(is_scored & (counts[0] > 0), grams.bounds),
            base_score=row_sums(is_scored * np.log10(unigram_prob), grams.bounds),
            score=row_sums(is_scored * np.log10(prob), grams.bounds),
        )


class _Shard(NamedTuple):
    """Sorted token hashes, their counts, and the cells of the n-gram Bloom filter."""

    tokens: np.ndarray
    counts: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, row: Row | dict) -> "_Shard":
        """Deserialize a shard from a row of ``LanguageModel.shards``."""
        return cls(*(np.frombuffer(row[name], np.uint64) for name in cls._fields))

    def token_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the exact count of each token, or 0 if it is unknown."""
        indices = np.searchsorted(self.tokens, tokens)
        is_known = indices < np.searchsorted(self.tokens, tokens, "right")
        counts = np.zeros(len(tokens), np.int64)
        counts[is_known] = self.counts[indices[is_known]]
        return counts

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Return the number of levels found in the filter for each n-gram before the first miss."""
        levels = np.zeros(len(grams), np.int8)
        present = np.arange(len(grams))
        for level in range(len(_LEVEL_COUNTS) - 1):
            present = present[
                bloom.might_contain(self.cells, _bloom_keys(grams[present], level))
            ]
            if not len(present):
                break
            levels[present] += 1
        return levels

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Look up the token counts and n-gram levels for each request."""
        tokens, token_offsets = from_lists(requests["tokens"])
        grams, gram_offsets = from_lists(requests["grams"])
        counts = self.token_counts(tokens.view(np.uint64))
        return (
            requests.select(["asker", "shard"])
            .append_column("token_counts", to_lists(counts, token_offsets))
            .append_column("levels", to_lists(self.levels(grams), gram_offsets))
        )


_EMPTY_SHARD = _Shard.of({"tokens": b"", "counts": b"", "cells": bytes(8)})


def _shard_bounds(
    tokens: np.ndarray, grams: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard IDs for sorted tokens and n-grams, and the shard offsets into each array."""
    assignments = [
        ((keys >> 32) * n_shards >> 32).astype(np.int32) for keys in (tokens, grams)
    ]
    shard_ids = np.union1d(*(ids[run_offsets(ids)[:-1]] for ids in assignments))
    return shard_ids, *(
        np.append(np.searchsorted(ids, shard_ids), len(ids)) for ids in assignments
    )


def _bloom_keys(grams: np.ndarray, level: int) -> np.ndarray:
    """Return the Bloom filter keys for n-grams at ``level``, using only their low 32 bits."""
    return mix64(grams.astype(np.uint32).astype(np.uint64), seed=level)


class _CountAccumulator:
    """Sums counts by key, compacting periodically so memory scales with the distinct keys."""

    def __init__(self, key_type: type):
        self._keys = [np.zeros(0, key_type)]
        self._counts = [np.zeros(0, np.int64)]
        self._n_waiting = 0

    def add(self, keys: pa.ListArray, counts: pa.ListArray) -> None:
        """Buffer lists of keys and their counts, compacting when the buffer is full."""
        self._keys.append(from_lists(keys)[0].view(self._keys[0].dtype))
        self._counts.append(from_lists(counts)[0])
        self._n_waiting += len(self._keys[-1])
        if self._n_waiting > _KEYS_AT_ONCE:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Compact the buffer and return the sorted distinct keys with their total counts."""
        keys = np.concatenate(self._keys)
        counts = np.concatenate(self._counts)
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        self._keys, self._counts = [keys[order[offsets[:-1]]]], [
            row_sums(counts[order], offsets)
        ]
        self._n_waiting = 0
        return self._keys[0], self._counts[0]


def _build_shard(tallies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's partial counts into exact token counts and an n-gram Bloom filter.

    Common tokens appear in every block of the corpus, so partial counts are merged incrementally.
    """
    token_acc = _CountAccumulator(np.uint64)
    gram_acc = _CountAccumulator(np.uint32)
    for batch in tallies:
        token_acc.add(batch["tokens"], batch["token_counts"])
        gram_acc.add(batch["grams"], batch["gram_counts"])
    (tokens, token_counts), (grams, counts) = token_acc.totals(), gram_acc.totals()
    entries = [_bloom_keys(grams, 0)]
    while len(grams):
        grams = grams[counts > 1]
        counts = counts[counts > 1] // 2
        entries.append(_bloom_keys(grams, len(entries)))
    row = {
        "tokens": tokens.tobytes(),
        "counts": token_counts.tobytes(),
        "cells": bloom.build_filter(np.concatenate(entries), _BITS_PER_ENTRY).tobytes(),
        "n_tokens": int(token_counts.sum()),
        "n_distinct": len(tokens),
    }
    yield pa.RecordBatch.from_pylist([row]).add_column(0, "shard", batch["shard"][:1])


def _lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the counts and levels for each lookup request, with one shard in memory at a time."""
    loaded: dict[int, _Shard] = {}
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_shard_row = np.asarray(batch["asker"].is_null())
        for start, stop in itertools.pairwise(run_offsets(shard_ids, is_shard_row)):
            if is_shard_row[start]:
                loaded = {shard_ids[start]: _Shard.of(batch["held"][start].as_py())}
            else:
                yield loaded.get(shard_ids[start], _EMPTY_SHARD).answer(
                    batch[start:stop]
                )
