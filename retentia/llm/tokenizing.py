"""Tokenization with a per-worker cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from retentia.errors import SettingsError, SourceError
from retentia.llm.batches import (
    TOKEN_ID,
    to_binary_array,
    lengths_to_offsets,
    get_byte_buffers,
    from_binary_array,
)

MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 10_000

# Used to detect unsupported tokenizers, which use context across word boundaries or add a start-of-text marker.
_PROBE_TEXT = "It's  a test,of\n\nword borders. Ünïcode 12 345\t<end> "

# UTF-8 lead bytes that cannot start a whitespace character. C2 and E1 to E3 may start a Unicode space.
_IS_NON_SPACE_START = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_vocabulary(file_name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need a local copy."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
    if not path.is_file():
        raise SourceError(
            f"The tokenizer file {path} is missing. Name its folder or set TOKENIZER_DIR."
        )
    return path.read_bytes()


class WordwiseEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    Natural text repeats a small set of words, so this produces the same ids as encoding each full text
    and is an order of magnitude faster. The cache is a pair of Arrow arrays bounded by ``MEMO_BYTES``.
    """

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != list(
            encode_words([_PROBE_TEXT])[0]
        ):
            raise SettingsError("This tokenizer does not encode each word on its own.")

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = get_byte_buffers(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                array.slice(0, len(array) // 2) for array in (self._words, self._ids)
            )
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_batches = (
            new_words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._ids, self._words = (
            pa.concat_arrays([self._ids, *map(self._encoded, word_batches)]),
            pa.concat_arrays([self._words, new_words]),
        )
        return self._ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        encoded = self._encode_words(
            [word.decode(errors="replace") for word in words.to_pylist()]
        )
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID),
            lengths_to_offsets(map(len, encoded)),
        )


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> WordwiseEncoder:
    """Return this worker's cached encoder for a Hugging Face ``tokenizers`` JSON definition.

    Special tokens in the input are encoded as plain text, so documents cannot inject control tokens.
    """
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordwiseEncoder(
        lambda words: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets no token spans: before a space or newline preceding a word, and between a letter and ``.``/``,``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_positions = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_boundary[whitespace_positions] = _IS_NON_SPACE_START[
        data[whitespace_positions + 1]
    ]
    # Discard the lookahead result for the last byte of each text, since the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    punctuation_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
