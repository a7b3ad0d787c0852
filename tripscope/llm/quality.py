"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Only documents are labelled, so in training a line inherits its document's label. Training documents
are concatenated in pairs so that the CRF sees transitions between good and bad lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tripscope.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    from_lists,
    parent_indices,
    positions_in_row,
    row_sums,
    run_offsets,
    to_lists,
    to_struct,
)
from tripscope.llm.crf import LinearChainCRF, fit_crf
from tripscope.llm.frames import (
    batched_arrow_udf,
    labelled_sample,
    sanitize_text,
    with_struct_fields,
)
from tripscope.llm.words import Words, byte_class, split_lines, split_words

_N_FEATURES = 14
_DIGITS = byte_class(rb"[0-9]")
_PUNCTUATION = byte_class(rb"""[.,;:'"()-]""")
_EMPHASIS = byte_class(rb"[!?]")
_SYMBOLS = byte_class(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]")
_SENTENCE_ENDS = byte_class(rb'[.!?"]')
# Standardised features are clipped so that one outlier line cannot dominate a whole sequence.
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to standardise line features."""

    chain: LinearChainCRF
    mean: np.ndarray
    spread: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's quality score and the marginal probabilities of its lines."""
        lines = _LineBatch(texts)
        features = _build_context_features(
            lines.features(), lines.chain_bounds, self.mean, self.spread
        )
        line_scores = np.zeros(len(lines.filled))
        line_scores[lines.filled] = self.chain.marginals(features, lines.chain_bounds)
        text_lengths = np.maximum(row_sums(lines.lengths, lines.bounds), 1)
        return to_struct(
            score=np.clip(
                row_sums(line_scores * lines.lengths, lines.bounds) / text_lengths, 0, 1
            ),
            line_scores=to_lists(
                pa.array(line_scores, mask=~lines.filled), lines.bounds
            ),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a quality model on ``labels`` with ``doc_id`` and ``label`` (1 for a good document).

    The CRF is fitted on a deterministic sample of at most ``max_documents`` labelled texts and
    ``max_lines`` lines. If there are no labelled lines, every line scores 0.5.
    """
    features_udf = batched_arrow_udf(_feature_lists, "array<array<double>>")
    sample = (
        labelled_sample(docs, labels, max_documents)
        .select(
            "draw",
            "label",
            posexplode(features_udf(col("text"))).alias("line", "features"),
        )
        # Sort the later lines of very long texts last so that one text cannot fill the sample.
        .orderBy(col("line") >= max_lines // 100, "draw", "line")
        .limit(max_lines)
        .toArrow()
    )
    features = from_lists(sample["features"])[0].reshape(-1, _N_FEATURES)
    mean = features.sum(axis=0) / max(len(features), 1)
    std = np.sqrt(np.square(features - mean).sum(axis=0) / max(len(features), 1)) + 0.01
    sequence_offsets = np.append(
        run_offsets(sample["draw"].to_numpy())[:-1:2], len(sample)
    )
    inputs = _build_context_features(features, sequence_offsets, mean, std)
    crf = fit_crf(inputs, sample["label"].to_numpy(), sequence_offsets, penalty)
    return QualityModel(crf, mean, std)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and their mean ``score``.

    The mean is weighted by each line's non-whitespace character count. Blank lines are excluded
    from the CRF sequence and score null; a blank or null text scores 0. No shuffle is
    required.
    """
    score_udf = batched_arrow_udf(
        model.judge, "score double, line_scores array<double>"
    )
    return with_struct_fields(docs, score_udf(sanitize_text()))


class _LineBatch:
    """The lines of a batch of texts. Non-blank lines (``filled``) form the CRF sequences."""

    def __init__(self, texts: pa.Array):
        lines, self.bounds = split_lines(texts)
        words = split_words(lines)
        self.filled = words.counts > 0
        self.lengths = words.totals(pc.utf8_length(words.vocabulary))
        self.chain_bounds = offsets_from_sizes(row_sums(self.filled, self.bounds))
        self._words = Words(
            words.vocabulary, words.codes, offsets_from_sizes(words.counts[self.filled])
        )
        self._codes = lines.dictionary_encode().indices.to_numpy()[self.filled]

    def features(self) -> np.ndarray:
        """Return one row of language-independent features for each non-blank line."""
        words = self._words
        n_words = self._words.counts
        n_chars = self.lengths[self.filled]
        data, word_offsets = from_binary(words.vocabulary)
        first_letters = pc.utf8_slice_codeunits(words.vocabulary, 0, 1)
        repeats_previous = (words.codes == np.roll(words.codes, 1)) & (
            positions_in_row(words.bounds) > 0
        )
        return np.column_stack(
            [
                np.log(n_words),
                np.log(n_chars / n_words),
                words.totals(pc.utf8_is_upper(words.vocabulary)) / n_words,
                words.totals(pc.utf8_is_title(words.vocabulary)) / n_words,
                words.totals(pc.utf8_is_alpha(words.vocabulary)) / n_words,
                *(
                    np.sqrt(words.totals(words.bytes_in(char_class)) / n_chars)
                    for char_class in (_DIGITS, _PUNCTUATION, _EMPHASIS, _SYMBOLS)
                ),
                row_sums(repeats_previous, words.bounds) / n_words,
                row_sums(_is_duplicate_in_row(words.codes, words.bounds), words.bounds)
                / n_words,
                np.asarray(pc.utf8_is_upper(first_letters))[
                    words.codes[words.bounds[:-1]]
                ],
                _SENTENCE_ENDS[data[word_offsets[1:] - 1]][
                    words.codes[words.bounds[1:] - 1]
                ],
                _is_duplicate_in_row(self._codes, self.chain_bounds),
            ]
        )


def _is_duplicate_in_row(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that duplicate an earlier one in the same row."""
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[
        np.unique(parent_indices(offsets) << 32 | codes, return_index=True)[1]
    ] = False
    return is_duplicate


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    lines = _LineBatch(texts)
    features = lines.features()
    rows = to_lists(features.ravel(), _N_FEATURES * np.arange(len(features) + 1))
    return to_lists(rows, lines.chain_bounds)


def _build_context_features(
    features: np.ndarray, offsets: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Concatenate the bias and standardised features of the current, previous and next lines."""
    z_scores = np.clip((features - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    current = np.column_stack([np.ones(len(features)), z_scores])
    non_first = np.flatnonzero(positions_in_row(offsets))
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    previous[non_first], following[non_first - 1] = (
        current[non_first - 1],
        current[non_first],
    )
    return np.hstack([current, previous, following])
