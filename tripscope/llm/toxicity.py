"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

In addition to fixed word lists, the features use a lexicon learnt from the labelled documents, so
abuse is detected in any language that they cover. Training features use an out-of-fold lexicon to
avoid target leakage: otherwise the trees would overfit to terms flagged by a document's own label.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    substring,
    when,
)

from tripscope.llm import lexicons
from tripscope.llm.arrays import (
    from_binary,
    parent_indices,
    positions_in_row,
    row_sums,
    run_offsets,
    to_lists,
)
from tripscope.llm.frames import (
    batched_arrow_udf,
    labelled_sample,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tripscope.llm.words import Words, byte_class, ngram_hashes, split_words
from tripscope.scaling.lineage import checkpoint, checkpoint_with_metrics

_N_FOLDS = 5
# The trees' training texts act as a calibration prior, with a total weight of about this many texts.
_PRIOR_TEXTS = 100
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_PROXIMITY_WINDOW = 4
_MAX_TERMS = 20_000
# Minimum count and fraction of a learnt term's occurrences that must be in toxic documents.
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.7
# A log-likelihood ratio that hardly any of a million non-toxic terms would reach by chance.
_STRONG_EVIDENCE = 12

_STRIP_CHARS = string.punctuation + "¡¿«»‘’“”…"
_EXCLAMATIONS = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_REPEATED_LETTERS = re.compile(r"([^\W\d])\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Learnt words and stems, each weighted by its log-likelihood ratio for toxic text."""

    terms: pa.Array
    evidence: np.ndarray

    def features(self, text: Column) -> Column:
        """Return the features of a text as a dense vector."""
        return array_to_vector(
            batched_arrow_udf(self._feature_lists, "array<double>")(text)
        )

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute lexicon, second-person proximity, case, punctuation and obfuscation features."""
        words = split_words(texts)
        normalized, is_obfuscated = _normalize_words(words.vocabulary)
        whole_words = _append_word_boundary(normalized)
        stems = [
            pc.utf8_slice_codeunits(whole_words, 0, n_letters)
            for n_letters in _STEM_LENGTHS
        ]
        evidence = np.max(
            [self._weigh(terms) for terms in (whole_words, *stems)], axis=0
        )
        category_masks = {
            "insults": _is_listed(normalized, _expand_variants(lexicons.INSULTS)),
            "profanity": _is_listed(normalized, _expand_variants(lexicons.PROFANITY)),
            "threats": _is_listed(normalized, _expand_variants(lexicons.THREATS)),
            "learnt": evidence >= _STRONG_EVIDENCE,
        }
        is_abusive = np.any(list(category_masks.values()), axis=0)
        is_second_person = _is_listed(normalized, lexicons.SECOND_PERSON)
        word_features = {
            "abusive": is_abusive,
            "suspect": np.maximum(
                is_abusive, np.minimum(evidence / _STRONG_EVIDENCE, 1) ** 2
            ),
            **category_masks,
            "addressing": is_second_person,
            "capitals": pc.utf8_is_upper(words.vocabulary),
            "exclamations": words.bytes_in(_EXCLAMATIONS),
            "punctuation": words.bytes_in(_PUNCTUATION),
            "disguised": is_obfuscated,
        }
        n_words = np.maximum(words.counts, 1)
        return {
            **{
                name: words.totals(values) / n_words
                for name, values in word_features.items()
            },
            "n_abusive": words.totals(is_abusive),
            "n_disguised_abusive": words.totals(is_abusive & is_obfuscated),
            "n_directed": _count_near(words, is_abusive, is_second_person),
        }

    def _feature_lists(self, texts: pa.Array) -> pa.ListArray:
        features = np.column_stack(list(self.measure(texts).values()))
        return to_lists(features.ravel(), features.shape[1] * np.arange(len(texts) + 1))

    def _weigh(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms))
        return np.append(self.evidence, 0)[indices.to_numpy()]


@dataclass(frozen=True)
class ToxicityModel:
    """The learnt lexicon, the gradient-boosted trees and their probability calibration model."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    n_trees: int = 15,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` with ``doc_id`` and ``label`` (1 for a toxic document).

    The model is fitted on a deterministic sample of at most ``max_documents`` labelled texts: the
    trees on four fifths of it and the calibration on the rest. The empty text is always included
    as a negative example, so every text scores 0 if there are no toxic examples.
    """
    spark = docs.sparkSession
    minhash = batched_arrow_udf(_minhash, "long")(col("text"))
    # Deduplicate by MinHash and label so that near duplicates do not inflate term counts.
    sample = checkpoint(
        labelled_sample(docs, labels, max_documents)
        .withColumn("family", minhash)
        .groupBy("family", "label")
        .agg(min_by("text", "draw").alias("text"))
        .withColumn("fold", pmod("family", lit(_N_FOLDS)))
    )
    full_lexicon, out_of_fold_lexicons = _learn_lexicons(sample)

    empty_example = spark.range(0, 1, 1, 1).selectExpr(
        "id AS family", "0 label", "'' AS text", "1 AS fold"
    )
    fold_features = [
        sample.union(empty_example)
        .filter(col("fold") == fold)
        .select(
            "family", "fold", "label", lexicon.features(col("text")).alias("features")
        )
        for fold, lexicon in enumerate(out_of_fold_lexicons)
    ]
    # A fixed row order keeps training deterministic regardless of input partitioning.
    examples, metrics = checkpoint_with_metrics(
        reduce(DataFrame.union, fold_features)
        .repartition(1)
        .sortWithinPartitions("family", "label"),
        n_texts="count(*)",
        n_toxic="sum(label)",
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        # Features are sparse, so many quantile bins are needed to separate the non-zero values.
        maxBins=512,
        # Smaller leaves would overfit to the punctuation of mislabelled texts.
        minInstancesPerNode=metrics["n_toxic"] // 5 + 1,
        stepSize=0.3,
        seed=0,
    )
    trees = classifier.fit(examples.filter("fold != 0"))
    weight = when(col("fold") == 0, 1.0).otherwise(
        min(_PRIOR_TEXTS / metrics["n_texts"], 1.0)
    )
    calibrator = IsotonicRegression(
        featuresCol="margin", predictionCol="score", weightCol="weight"
    )
    calibration = calibrator.fit(
        _with_margin(examples, trees).withColumn("weight", weight)
    )
    return ToxicityModel(full_lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. No shuffle is required.

    A null or empty text gets the model's baseline score for texts with no sign of abuse.
    """
    with_features = pack_columns(docs, features=model.lexicon.features(sanitize_text()))
    scored = model.calibration.transform(_with_margin(with_features, model.trees))
    return unpack_columns(scored, score=col("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(pack_columns(docs, text=col("text")), model)
    return unpack_columns(scored.filter(col("score") < threshold))


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("margin", vector_to_array("probability")[1])


def _learn_lexicons(sample: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full-sample lexicon and an out-of-fold lexicon for each fold.

    Word counts are document frequencies, and a stem's count is the sum over its words. A stem is
    kept only if toxic words diverge right after it; a shorter one would just add false positives.
    """
    words = batched_arrow_udf(_distinct_words, "array<string>")(col("text"))
    count_exprs = {
        f"{name}_{fold}": count_if((col("fold") == fold) & (col("label") == label))
        for label, name in enumerate(("clean", "toxic"))
        for fold in range(_N_FOLDS)
    }
    word_counts, metrics = checkpoint_with_metrics(
        sample.select("fold", "label", words.alias("words"))
        .selectExpr("fold", "label", "explode(words) AS word")
        .groupBy("word")
        .agg(
            *(count.alias(name) for name, count in count_exprs.items()),
            F.sum("label").alias("support"),
            F.count("*").alias("total"),
        ),
        toxic_share="(nvl(sum(support), 0) + 1) / (nvl(sum(total), 0) + 2)",
    )
    base_rate = metrics["toxic_share"]
    terms = array_distinct(
        array("word", *(substring("word", 1, n) for n in _STEM_LENGTHS))
    )
    next_char = "IF(support > 0, substring(word, length(term) + 1, 1), NULL)"
    is_branching = expr(f"min({next_char}) < max({next_char}) AS branches")
    candidates = (
        word_counts.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in word_counts.columns[1:]), is_branching
        )
        .filter("branches OR endswith(term, ' ')")
        .filter(f"support >= greatest({_MIN_SUPPORT}, total * {_MIN_PRECISION / 2})")
        .orderBy(desc("support"), "term")
        .limit(_MAX_TERMS)
        .toArrow()
    )
    counts = np.array([candidates[name].to_numpy() for name in count_exprs])
    counts = counts.reshape(2, _N_FOLDS, len(candidates))

    def build_lexicon(n_clean: np.ndarray, n_toxic: np.ndarray) -> Lexicon:
        precision = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
        # Log-likelihood ratio of the term's toxic rate against the overall base rate.
        evidence = n_toxic * np.log(precision / base_rate)
        evidence += n_clean * np.log((1 - precision) / (1 - base_rate))
        is_selected = (
            n_toxic >= np.maximum(_MIN_SUPPORT, _MIN_PRECISION * (n_toxic + n_clean))
        ) & (precision > base_rate)
        return Lexicon(
            candidates["term"].combine_chunks().filter(is_selected),
            evidence[is_selected],
        )

    totals = counts.sum(axis=1)
    return build_lexicon(*totals), [
        build_lexicon(*(totals - fold_counts)) for fold_counts in counts.swapaxes(0, 1)
    ]


def _minhash(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word 5-grams, which near duplicates are likely to share."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, 5).view(np.int64)
    ends = np.flatnonzero(positions_in_row(words.bounds) >= 4)
    min_hashes = row_sums(hashes.view(np.int64), words.bounds)
    np.minimum.at(min_hashes, _get_text_indices(words, ends), ngrams[ends - 4])
    return pa.array(min_hashes)


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    encoded = _append_word_boundary(
        _normalize_words(words.vocabulary)[0]
    ).dictionary_encode()
    pairs = np.sort(
        parent_indices(words.bounds) << 32 | encoded.indices.to_numpy()[words.codes]
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_lists(encoded.dictionary.take(pairs & 0xFFFFFFFF), offsets)


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and deobfuscate words such as ``5tup1d``; also return which were obfuscated."""
    trimmed = pc.utf8_lower(pc.utf8_trim(vocabulary, _STRIP_CHARS))
    data, offsets = from_binary(trimmed)
    tripled = (
        (data == np.roll(data, 1))
        & (data == np.roll(data, 2))
        & (positions_in_row(offsets) > 1)
    )
    is_candidate = ~np.asarray(pc.utf8_is_alpha(trimmed)) | (
        row_sums(tripled, offsets) > 0
    )
    is_candidate &= np.asarray(pc.utf8_is_lower(trimmed))
    originals = trimmed.filter(is_candidate).to_pylist()
    replacements = [
        _REPEATED_LETTERS.sub(r"\1", word.translate(lexicons.LEETSPEAK_TRANSLATION))
        for word in originals
    ]
    is_obfuscated = np.zeros(len(trimmed), bool)
    is_obfuscated[is_candidate] = [
        normalized != word or "*" in word
        for normalized, word in zip(replacements, originals)
    ]
    return (
        pc.replace_with_mask(
            trimmed, is_candidate, pa.array(replacements, pa.string())
        ),
        is_obfuscated,
    )


def _append_word_boundary(words: pa.Array) -> pa.Array:
    """Append a space to each word to distinguish whole words from stems."""
    return pc.binary_join_element_wise(words, "", " ")


def _expand_variants(words: Sequence[str]) -> list[str]:
    """Return the words, their plurals, and variants with one inner letter masked by ``*``."""
    masked = [
        f"{word[:n]}*{word[n + 1 :]}" for word in words for n in range(1, len(word) - 1)
    ]
    return [*words, *(f"{word}s" for word in words), *masked]


def _is_listed(words: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(word_list)))


def _get_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, "right") - 1


def _count_near(
    words: Words, is_target: np.ndarray, is_anchor: np.ndarray
) -> np.ndarray:
    """Count each text's target words within ``_PROXIMITY_WINDOW`` words of an anchor word."""
    positions, anchor_positions = (
        np.flatnonzero(mask[words.codes]) for mask in (is_target, is_anchor)
    )
    text_indices = _get_text_indices(words, positions)
    starts = np.maximum(positions - _PROXIMITY_WINDOW, words.bounds[text_indices])
    stops = np.minimum(
        positions + _PROXIMITY_WINDOW + 1, words.bounds[text_indices + 1]
    )
    is_near = np.searchsorted(anchor_positions, stops) > np.searchsorted(
        anchor_positions, starts
    )
    return np.bincount(text_indices[is_near], minlength=len(words.counts))
