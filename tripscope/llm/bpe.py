"""Byte-level byte-pair encoding (BPE) and decoding.

The tokenizers library merges characters, so each byte is mapped to a printable character and a
rank file is converted to a vocabulary and merges over them. Decoding inverts that mapping.
"""

import base64
from array import array
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tripscope.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    from_lists,
    concat_ranges,
    to_binary,
    to_lists,
    to_struct,
)
from tripscope.llm.frames import batched_arrow_udf, sanitize_text, with_struct_fields
from tripscope.llm.words import NON_SPACE

_CHUNKS_PER_CALL = 256
_IDS_PER_SLICE = 1 << 20
_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Lookup table of bytes that can end a UTF-8 whitespace character. There is none above U+3000.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        (
            character
            if character.isprintable() and character != " "
            else next(fallback_chars)
        )
        for character in map(chr, range(256))
    ]


class ByteCodec:
    """A byte-level BPE tokenizer that encodes and decodes Arrow arrays.

    Text is pre-tokenized with the standard byte-level pattern (contractions, letters, numbers,
    symbols and whitespace) and each match is encoded independently. There are no special tokens.
    """

    def __init__(self, tokens: Sequence[bytes]):
        """``tokens`` must be ordered by rank, which is the token ID, and include all 256 bytes."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        byte_to_char = bytes_to_unicode()
        self._tokens = [
            token.decode("latin-1").translate(byte_to_char) for token in tokens
        ]
        vocab = set(tokens)
        # Every possible merge of two tokens, as (merged token's rank, left token's length).
        self._cuts = np.array(
            [
                (rank, split)
                for rank, token in enumerate(tokens)
                for split in range(1, len(token))
                if token[:split] in vocab and token[split:] in vocab
            ],
            np.int32,
        )

    def __getstate__(self) -> dict:
        """Exclude the tokenizer from pickling, since unpickling would re-enable its cache."""
        return {"_tokens": self._tokens, "_cuts": self._cuts}

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteCodec":
        """Load a driver-local file with one base64-encoded token and its rank per line."""
        fields = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens = {int(rank): base64.b64decode(token) for token, rank in fields}
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as token IDs with start and end character offsets."""
        id_lists = self.token_ids(texts)
        ids, row_offsets = from_lists(id_lists)
        starts, ends = (
            to_lists(offsets, row_offsets)
            for offsets in self._offsets(ids, row_offsets)
        )
        return to_struct(token_ids=id_lists, token_starts=starts, token_ends=ends)

    def token_ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, text_offsets = from_binary(texts)
        # Chunks between word ends repeat heavily, so deduplicate them and encode each only once.
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary(data, boundaries).dictionary_encode()
        chunk_ids, chunk_offsets = self._encode_chunks(chunks.dictionary)

        codes = chunks.indices.to_numpy()
        sizes = np.diff(chunk_offsets)[codes]
        ids = chunk_ids[concat_ranges(chunk_offsets[codes], sizes)]
        return to_lists(
            ids, offsets_from_sizes(sizes)[np.searchsorted(boundaries, text_offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = offsets_from_sizes(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        unknown_id = len(self._token_bytes) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, token_offsets = from_binary(self._token_bytes.take(lookup_ids))
        return to_binary(data, token_offsets[row_offsets])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning its token IDs, offsets and decoded bytes."""
        ids, starts, ends = self.encode(texts).flatten()
        return to_struct(
            token_ids=ids,
            token_starts=starts,
            token_ends=ends,
            decoded_bytes=self.decode(ids),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        vocab = {token: rank for rank, token in enumerate(self._tokens)}
        merges = [
            (self._tokens[rank][:split], self._tokens[rank][split:])
            for rank, split in self._cuts
        ]
        # Disable the word cache: it outlives the tokenizer and leaks a few MB per task on a worker.
        tokenizer = Tokenizer(
            models.BPE(vocab, merges, cache_capacity=0, ignore_merges=True)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token ID to raw bytes. The last entry is used for unknown IDs."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        tokens = [
            token.translate(char_to_byte).encode("latin-1") for token in self._tokens
        ]
        return pa.array([*tokens, _REPLACEMENT_CHAR_BYTES])

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the chunks, returning flat token IDs and each chunk's offsets into them."""
        data, chunk_offsets = from_binary(chunks)
        # Chunks that meet at a word end tokenize independently, so they can be batched in one call.
        is_batch_boundary = ~_word_ends(data)[chunk_offsets]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        id_buffer = array("i")
        for batch in (
            to_binary(data, chunk_offsets[is_batch_boundary])
            .view(pa.string())
            .to_pylist()
        ):
            id_buffer.fromlist(self._tokenizer.encode(batch).ids)
        ids = np.asarray(id_buffer, np.int32)
        byte_offsets = offsets_from_sizes(
            np.diff(from_binary(self._token_bytes)[1])[ids]
        )
        return ids, np.searchsorted(byte_offsets, chunk_offsets)

    def _offsets(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute character offsets from UTF-8 lead bytes; spans include partial characters."""
        data, token_offsets = from_binary(self._token_bytes)
        is_lead_byte = data & 0xC0 != 0x80
        char_counts = np.add.reduceat(is_lead_byte, token_offsets[:-1], dtype=np.int32)[
            ids
        ]
        char_offsets = offsets_from_sizes(char_counts)
        ends = (
            char_offsets[1:]
            - np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)
        return ends - char_counts - ~is_lead_byte[token_offsets[:-1]][ids], ends


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark positions where whitespace follows non-whitespace. No pre-tokenizer match spans one."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = ~NON_SPACE.take(data[1:]) & ~_IS_WHITESPACE_END_BYTE.take(
        data[:-1]
    )
    return is_word_end


def encode(docs: DataFrame, codec: ByteCodec, offsets: bool = True) -> DataFrame:
    """Add ``token_ids`` and, optionally, the character offsets ``token_starts`` and ``token_ends``.

    Offsets are zero-based and end-exclusive. Tokens that share a character each span the whole
    character. Null or empty text produces no tokens. No shuffle is required.
    """
    if not offsets:
        return docs.withColumn(
            "token_ids",
            batched_arrow_udf(codec.token_ids, "array<int>")(sanitize_text()),
        )
    return with_struct_fields(
        docs, batched_arrow_udf(codec.encode, _ENCODED_SCHEMA)(sanitize_text())
    )


def decode(df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Decode the ``token_ids`` column, adding ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A truncated character is preserved in the bytes and becomes U+FFFD in the text. A null or
    unknown ID becomes U+FFFD in both, and a null list is treated as empty.
    """
    decode_udf = batched_arrow_udf(codec.decode, "binary", _IDS_PER_SLICE)
    decoded = df.withColumn("decoded_bytes", decode_udf(col("token_ids")))
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def round_trip(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add the token IDs and offsets from ``encode``, plus ``decoded_bytes`` to verify tokenization.

    This uses one Python worker per task, whereas ``encode`` followed by ``decode`` uses two.
    """
    round_trip_udf = batched_arrow_udf(
        codec.round_trip, f"{_ENCODED_SCHEMA}, decoded_bytes binary"
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text()))
