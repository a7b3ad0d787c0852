"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents,
    create_edge_case_documents,
    collect_edge_case_results,
)
from tripscope.llm import bpe, queries
from tripscope.sources.tables import create_small_dataframe

# Pre-tokenization regex for the BPE rank file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000aSé7.'\x00語🚕",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec() -> bpe.ByteCodec:
    return queries.load_standard_codec()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_and_decodes_losslessly(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string())).field("token_ids")
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_offsets_match_tokenizers_library(codec):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = ["Déjà  vu:\n語🚕 isn't far", "", "🚕"]
    for text, row in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == reference_tokenizer.encode(text).offsets
        )


def test_round_trip_includes_offsets(spark, codec):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = ["Déjà  vu:\n語🚕 isn't far", "", None, "🚕"]
    for text, row in zip(
        texts,
        collect_sorted_by_id(bpe.round_trip(create_documents(spark, texts), codec)),
        strict=True,
    ):
        expected = reference_tokenizer.encode(text or "")
        assert list(zip(row["token_starts"], row["token_ends"])) == expected.offsets
        assert (row["token_ids"], row["decoded_bytes"]) == (
            expected.ids,
            (text or "").encode(),
        )


def test_decode_joins_multi_token_characters_and_replaces_invalid_sequences(
    spark, codec, expected_ids
):
    emoji_ids = expected_ids("🚕")
    token_id_lists = [emoji_ids, emoji_ids[:-1], [None, 10**6, -1], None]
    encoded_df = create_small_dataframe(
        spark,
        list(enumerate(token_id_lists)),
        {"doc_id": "INT", "token_ids": "ARRAY<INT>"},
    )
    complete, truncated, unknown, null = collect_sorted_by_id(
        bpe.decode(encoded_df, codec)
    )
    assert len(emoji_ids) > 1 and complete["decoded_text"] == "🚕"
    assert truncated["decoded_text"] == "\ufffd" and "🚕".encode().startswith(
        truncated["decoded_bytes"]
    )
    assert (unknown["decoded_text"], null["decoded_text"]) == ("\ufffd" * 3, "")


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    encoded_df = bpe.encode(
        create_edge_case_documents(spark, "TOKEN_IDS", "decoded_text"), codec
    )
    for row in collect_edge_case_results(bpe.decode(encoded_df, codec)):
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded_text"] == (row["text"] or "")
    assert (
        bpe.decode(bpe.encode(create_documents(spark, []), codec), codec).collect()
        == []
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec, expected_ids):
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    assert bpe.encode(malformed_df, codec).first().token_ids == expected_ids("a\ufffdb")


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.ByteCodec([b"a"])


def test_corpus_digests_match_reference(spark, small_data_dir, expected_ids):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(
            queries.read(spark, small_data_dir, "documents")
        )
    ]
    rows = collect_sorted_by_id(queries.token_round_trip(spark, small_data_dir))
    for text, row in zip(texts, rows, strict=True):
        ids = expected_ids(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()
