"""Word tokenization for batches of texts.

Texts are split at the byte level and their words are dictionary-encoded, so per-word Python code
runs only once for each distinct word in a batch.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripscope.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    mix64,
    row_sums,
    to_binary,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_SPACE = byte_class(rb"[^ \t-\r]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class Words:
    """Tokenized texts: ``codes`` index into ``vocabulary``; ``bounds`` holds per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def bytes_in(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each vocabulary word that belong to the given byte class."""
        data, offsets = from_binary(self.vocabulary)
        return row_sums(byte_mask.take(data), offsets)

    def totals(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return row_sums(np.asarray(values)[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        words = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]


def split_words(
    texts: pa.Array, byte_mask: np.ndarray = NON_SPACE, lower: bool = False
) -> Words:
    """Split texts into runs of the bytes in ``byte_mask``. ``lower`` lowercases A-Z only."""
    data, offsets = from_binary(texts)
    in_word = byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = (
        np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
        if lower
        else data[in_word]
    )
    encoded = to_binary(
        word_bytes, offsets_from_sizes(ends - starts + 1)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    return Words(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds and return the flattened lines with per-text offsets."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), offsets_from_sizes(lines.value_lengths().to_numpy())


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for every complete window of ``size`` consecutive words."""
    n_windows = max(len(hashes) - size + 1, 0)
    window_hashes = hashes[:n_windows]
    for shift in range(1, size):
        window_hashes = mix64(window_hashes) + hashes[shift : shift + n_windows]
    return window_hashes
