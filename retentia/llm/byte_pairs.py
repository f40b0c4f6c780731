"""Byte-level BPE encoding and decoding, using a longest-match encoder with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation,
yields the same two tokens. Instead of replaying merges, the encoder therefore picks the longest token at
each position, found with an Aho-Corasick automaton, and falls back to shorter ones when it is incompatible
with the previous token. Exhausted positions are never explored again, which keeps the running time linear.
"""

import base64
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from retentia.errors import ModelError
from retentia.llm.batches import (
    TOKEN_ID,
    to_binary_array,
    get_byte_buffers,
    select_id_and_text,
    from_binary_array,
    map_slices,
)
from retentia.llm.tokenizing import WordwiseEncoder

# Pre-tokenization pattern of the public byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PAIR_CACHE_SIZE = 600_000

_ENCODED_SCHEMA = "doc_id long, token_ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def encode_documents(documents: DataFrame, ranks_file: bytes) -> DataFrame:
    """Encode documents to ``doc_id`` and ``token_ids`` (binary, little-endian 32-bit) using ``.tiktoken`` ranks.

    Returns one row per input row, regardless of its id, and ignores other columns. Null or empty text
    produces no token ids, and long text is never truncated. No shuffle is required.
    """
    ranks_bc = documents.sparkSession.sparkContext.broadcast(ranks_file)
    return map_slices(
        select_id_and_text(documents),
        lambda batch: _encoded(batch, ranks_bc.value),
        _ENCODED_SCHEMA,
    )


def decode_documents(encoded_df: DataFrame, ranks_file: bytes) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``token_ids`` and ``decoded``.

    Null ``token_ids`` are treated as empty. Out-of-vocabulary ids decode to the Unicode replacement character.
    """
    ranks_bc = encoded_df.sparkSession.sparkContext.broadcast(ranks_file)
    tokens_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return map_slices(
        tokens_df,
        lambda batch: _decode_batch(batch, ranks_bc.value),
        _DECODED_SCHEMA,
        sized_by="token_ids",
    )


def encode_and_decode(documents: DataFrame, ranks_file: bytes) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker per task instead of two."""
    ranks_bc = documents.sparkSession.sparkContext.broadcast(ranks_file)
    texts_df = select_id_and_text(documents)
    return map_slices(
        texts_df,
        lambda batch: _decode_batch(_encoded(batch, ranks_bc.value), ranks_bc.value),
        _DECODED_SCHEMA,
    )


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Parse ``<Base64 token> <rank>`` lines into a token-to-rank mapping."""
    lines = (line.split() for line in ranks_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BacktrackingEncoder:
    """Backtracking BPE encoder. Bytes are stored as Latin-1 characters because the automaton operates on strings."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ModelError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._spellings = {rank: token for token, rank in self._ranks.items()}
        self._no_rank = max(self._spellings) + 1
        # Empty sentinel token that precedes the first token of a piece.
        self._spellings[self._no_rank] = ""
        self._known_pairs: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token), rank))
        self._automaton.make_automaton()

    def encode_text(self, text: str) -> list[int]:
        """Pre-tokenize ``text`` with ``SPLIT_PATTERN`` and return the token ids of all pieces in order."""
        return [
            rank
            for piece in SPLIT_PATTERN.findall(text)
            for rank in self.encode_piece(piece.encode())
        ]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids that repeatedly merging the lowest-ranked pair would produce."""
        chars = piece.decode("latin-1")
        if chars in self._ranks:
            return [self._ranks[chars]]
        # Stack of untried candidate tokens for each start position, with the longest on top.
        candidates: list[list[tuple[int, int]]] = [[] for _ in chars]
        for end_index, match in self._automaton.iter(chars):
            candidates[end_index + 1 - match[0]].append(match)

        token_ids, position = [], 0
        while position < len(chars):
            if not candidates[position]:
                position -= len(self._spellings[token_ids.pop()])
                continue
            length, rank = candidates[position].pop()
            if self._are_compatible(
                token_ids[-1] if token_ids else self._no_rank, rank
            ):
                token_ids.append(rank)
                position += length
        return token_ids

    def _are_compatible(self, left: int, right: int) -> bool:
        cache_key = left * self._no_rank + right
        is_compatible = self._known_pairs.get(cache_key)
        if is_compatible is None:
            if len(self._known_pairs) >= PAIR_CACHE_SIZE:
                self._known_pairs.clear()
            is_compatible = self._known_pairs[cache_key] = self._stay_apart(
                self._spellings[left], self._spellings[right]
            )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the concatenation of two tokens yields the same two tokens."""
        get_rank, no_rank = self._ranks.get, self._no_rank
        parts = list(left + right)
        pair_ranks = [
            get_rank(first + second, no_rank) for first, second in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < no_rank:
            merge_index = pair_ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del pair_ranks[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(pair_ranks))
            ):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], no_rank)
        return parts == ([left, right] if left else [right])


def _encoded(batch: pa.RecordBatch, ranks_file: bytes) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "token_ids": to_binary_array(
            *_build_text_encoder(ranks_file).encode(batch["text"])
        ),
    }


def _decode_batch(batch: pa.RecordBatch | dict, ranks_file: bytes) -> dict:
    token_bytes = _spellings(ranks_file)
    token_ids, doc_offsets = from_binary_array(batch["token_ids"], TOKEN_ID)
    data, token_offsets = get_byte_buffers(
        token_bytes.take(np.minimum(token_ids, len(token_bytes) - 1))
    )
    return {
        "doc_id": batch["doc_id"],
        "token_ids": batch["token_ids"],
        "decoded": to_binary_array(data, token_offsets[doc_offsets]),
    }


@lru_cache(maxsize=1)
def _build_text_encoder(ranks_file: bytes) -> WordwiseEncoder:
    encoder = BacktrackingEncoder(parse_ranks(ranks_file))
    return WordwiseEncoder(lambda words: [encoder.encode_text(word) for word in words])


@lru_cache(maxsize=1)
def _spellings(ranks_file: bytes) -> pa.Array:
    """Build the id-to-bytes lookup table, with a final fallback entry for out-of-vocabulary ids."""
    tokens_by_id = {rank: token for token, rank in parse_ranks(ranks_file).items()}
    return pa.array(
        [tokens_by_id.get(rank, "�".encode()) for rank in range(max(tokens_by_id) + 2)],
        pa.binary(),
    )
