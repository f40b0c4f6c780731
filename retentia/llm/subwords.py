"""Feature hashing of words, word bigrams and character n-grams for a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from retentia.llm.batches import lengths_to_offsets, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE_CODE = ord(" ")


class Features(NamedTuple):
    """Features of one type: the hash bucket of each occurrence, and the per-text offsets."""

    buckets: np.ndarray
    bounds: np.ndarray


def hashed_features(
    texts: list[str], bucket_bits: int, gram_lengths: tuple[int, ...]
) -> Iterator[Features]:
    """Yield the features of lowercased ``texts`` by type: words, word bigrams, then character n-grams of each length.

    Character n-grams stay within a single word and its surrounding spaces. All bigrams of a repeated
    word share one bucket, so repetition is detected even for out-of-vocabulary words.
    """
    padded_texts = [" ".join(["", *text.lower().split(), ""]) for text in texts]
    text_offsets = lengths_to_offsets(map(len, padded_texts))
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    is_non_space = code_points != _SPACE_CODE

    def to_features(hashes: np.ndarray, positions: np.ndarray) -> Features:
        buckets = (hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bucket_bits)
        return Features(
            buckets.view(np.int64), np.searchsorted(positions, text_offsets)
        )

    word_starts = np.flatnonzero(is_non_space[1:] & ~is_non_space[:-1]) + 1
    word_hashes = _word_hashes(code_points, is_non_space, word_starts)
    yield to_features(word_hashes, word_starts)

    # Consecutive spaces occur only between texts.
    has_predecessor = is_non_space[word_starts[1:] - 2]
    bigram_hashes = np.where(
        word_hashes[1:] == word_hashes[:-1],
        np.uint64(1),
        mix64(word_hashes[:-1]) + word_hashes[1:],
    )
    yield to_features(bigram_hashes[has_predecessor], word_starts[1:][has_predecessor])

    ngram_hashes = code_points
    is_within_word = is_non_space[:-1] | is_non_space[1:]
    for length in range(2, max(gram_lengths) + 1):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
        if length > 2:
            is_within_word = is_within_word[:-1] & is_non_space[length - 2 : -1]
        if length in gram_lengths:
            positions = np.flatnonzero(is_within_word)
            yield to_features(ngram_hashes[positions], positions)


def _word_hashes(
    code_points: np.ndarray, is_non_space: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its (character, position in word) pairs."""
    position = np.arange(len(code_points), dtype=np.uint64)
    position_in_word = position - np.maximum.accumulate(position * ~is_non_space)
    return np.add.reduceat(
        mix64(code_points + (position_in_word << np.uint64(32))) * is_non_space,
        word_starts,
    )
