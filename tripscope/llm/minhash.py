"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import numpy as np
import pyarrow as pa
import xxhash

from tripscope.llm.arrays import (
    offsets_from_sizes,
    mix64,
    parent_indices,
    to_binary,
    to_struct,
)
from tripscope.llm.words import ngram_hashes, split_words

N_HASHES = 160
_HASHES_PER_STEP = 32
_SHINGLE_BATCH_SIZE = 1024
_MATRIX_CELLS = 1 << 22
_MULTIPLIERS = (mix64(np.arange(N_HASHES, dtype=np.uint64)).astype(np.uint32) | 1)[
    :, None
]
# Signatures store one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``size``-word shingle hashes.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    grams = ngram_hashes(hashes, size)
    sets = []
    for start, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if stop - start < size:
            sets.append(ngram_hashes(hashes[start:stop], stop - start))
        else:
            shingles = np.sort(grams[start : stop - size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def sketch(texts: pa.Array, size: int) -> pa.StructArray:
    """Return a 128-bit digest (null if empty) and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, size)
    min_hashes = np.full((len(sets), N_HASHES), 2**32 - 1, np.uint32)
    for row_mins, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(row_mins, (_MULTIPLIERS * batch).min(axis=1), out=row_mins)
    signatures = mix64(min_hashes.astype(np.uint64).ravel()).astype(np.uint8)
    digests = [
        xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
        for hashes in sets
    ]
    return to_struct(
        digest=pa.array(digests, pa.binary()),
        signature=to_binary(signatures, N_HASHES * np.arange(len(sets) + 1)),
    )


def band_size(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band size whose miss rate at ``threshold`` is within ``tolerance``."""
    sizes = range(1, _HASHES_PER_STEP + 1)
    return max(
        (n for n in sizes if (1 - threshold**n) ** (N_HASHES // n) <= tolerance),
        default=1,
    )


def probability_above_threshold(matches: int, compared: int, threshold: float) -> float:
    """Return the posterior probability that similarity >= ``threshold``, given a uniform prior."""
    similarity = (np.arange(2000) + 0.5) / 2000
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    log_likelihood = matches * np.log(match_prob) + (compared - matches) * np.log1p(
        -match_prob
    )
    weight = np.exp(log_likelihood - log_likelihood.max())
    return weight[similarity >= min(threshold, similarity[-1])].sum() / weight.sum()


class BayesLSHPruner:
    """Prunes pairs by comparing signatures incrementally (Satuluri and Parthasarathy, 2012).

    After each step, a pair is dropped if its posterior probability of reaching the threshold is
    below the tolerance. This is equivalent to requiring a minimum match count at each step.
    """

    def __init__(self, threshold: float, tolerance: float):
        self._min_matches = [
            next(
                (
                    m
                    for m in range(n)
                    if probability_above_threshold(m, n, threshold) >= tolerance
                ),
                n,
            )
            for n in range(_HASHES_PER_STEP, N_HASHES + 1, _HASHES_PER_STEP)
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (``left``, ``right``) row index pairs that may reach the threshold."""
        steps = signatures.reshape(-1, len(self._min_matches), _HASHES_PER_STEP)
        matches = np.zeros(len(left), np.uint8)
        for step, min_matches in enumerate(self._min_matches):
            matches += (steps[left, step] == steps[right, step]).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarity per pair using an incidence matrix of shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = parent_indices(offsets_from_sizes(sizes))[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]

    intersection = np.zeros(len(left))
    n_shared = int(is_shared.sum())
    chunk_width = _MATRIX_CELLS // len(sets)
    for start in range(0, n_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence @ incidence.T)[left, right]
    return intersection / (sizes[left] + sizes[right] - intersection)
