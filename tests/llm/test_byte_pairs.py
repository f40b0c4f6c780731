"""Tests that the backtracking and word-level BPE encoders match the reference tokenizer libraries."""

import json
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retentia.errors import SettingsError
from retentia.llm import byte_pairs, tokenizing
from retentia.llm.jobs import BYTE_PAIR_RANKS, FILE_TOKENIZER, PACKING_TOKENIZER
from retentia.llm.tokenizing import WordwiseEncoder, library_encoder, read_vocabulary
from retentia.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_rows,
    generate_text,
)

edge_case_texts = st.text("ab'sL.,1 \n\t\xa0 　́é日😀", max_size=30)


def build_tiktoken_encoder(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = byte_pairs.parse_ranks(ranks_file)
    return tiktoken.Encoding(
        "own",
        pat_str=byte_pairs.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("file_name", [BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_backtracking_encoder_matches_tiktoken(file_name):
    ranks_file = read_vocabulary(file_name)
    encoder = byte_pairs.BacktrackingEncoder(byte_pairs.parse_ranks(ranks_file))
    reference = build_tiktoken_encoder(ranks_file)

    @settings(max_examples=600, deadline=None, database=None)
    @given(
        edge_case_texts
        | st.text("etaoinsr", max_size=60)
        | st.text("=-.0", max_size=200)
    )
    def assert_matches_reference(text):
        assert encoder.encode_text(text) == reference.encode_ordinary(text)

    assert_matches_reference()


def test_ignores_tokens_unreachable_by_merges():
    ranks = {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256, b"cd": 257}
    assert byte_pairs.BacktrackingEncoder(ranks).encode_piece(b"abce") == [
        97,
        98,
        99,
        101,
    ]


def test_encodes_large_piece_in_linear_time():
    encoder = byte_pairs.BacktrackingEncoder(
        byte_pairs.parse_ranks(read_vocabulary(BYTE_PAIR_RANKS))
    )
    start_time = time.process_time()
    assert len(encoder.encode_piece(b"ab" * 200_000)) == 200_000
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("file_name", [PACKING_TOKENIZER, FILE_TOKENIZER])
def test_wordwise_encoding_matches_full_text_encoding(file_name):
    tokenizer_json = read_vocabulary(file_name)
    encoder = library_encoder(tokenizer_json)
    reference = Tokenizer.from_buffer(tokenizer_json)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(edge_case_texts, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    encoder = WordwiseEncoder(lambda words: [list(word.encode()) for word in words])
    for text in (generate_text(seed, 50, vocabulary=200) for seed in range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())


def test_rejects_tokenizer_with_add_prefix_space():
    tokenizer_config = json.loads(read_vocabulary(FILE_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(SettingsError):
        library_encoder(json.dumps(tokenizer_config).encode())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], []])
def test_encode_decode_round_trip_is_lossless(spark, rows):
    ranks_file = read_vocabulary(BYTE_PAIR_RANKS)
    reference = build_tiktoken_encoder(ranks_file)
    encoded = byte_pairs.encode_documents(documents(spark, rows), ranks_file)
    decoded = byte_pairs.decode_documents(encoded, ranks_file).collect()
    assert sort_rows(
        (doc_id, unpack_token_ids(ids), bytes(text)) for doc_id, ids, text in decoded
    ) == sort_rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decodes_null_and_unknown_token_ids(spark):
    rows = [(1, None), (2, np.array([64, 4_000_000_000], "<u4").tobytes())]
    encoded = create_local_dataframe(spark, rows, "doc_id long, token_ids binary")
    decoded = (
        byte_pairs.decode_documents(encoded, read_vocabulary(BYTE_PAIR_RANKS))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded.decode() for row in decoded] == ["", "a�"]
