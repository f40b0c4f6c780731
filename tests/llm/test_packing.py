"""Tests that sequence packing includes every token exactly once and needs little padding."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retentia.errors import SettingsError
from retentia.llm.jobs import PACKING_TOKENIZER
from retentia.llm.packing import PackingSettings, pack_documents
from retentia.llm.packing_plan import (
    enumerate_exact_fits,
    layout_stripes,
    plan_runs,
    solve_nnls,
)
from retentia.llm.tokenizing import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_rows,
    encode_with_tokenizers,
    generate_text,
)

histograms = st.lists(st.integers(0, 60), min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


@pytest.fixture(scope="module")
def tokenizer() -> bytes:
    return read_vocabulary(PACKING_TOKENIZER)


def test_exact_fits_are_integer_partitions_of_window_size():
    assert set(enumerate_exact_fits(6, 3)) == {
        (6,),
        (1, 5),
        (2, 4),
        (3, 3),
        (1, 1, 4),
        (1, 2, 3),
        (2, 2, 2),
    }


@settings(deadline=None, database=None)
@given(histograms)
def test_nnls_solution_satisfies_kkt_conditions(histogram):
    patterns = np.array(
        [(*sizes, 0, 0)[:3] for sizes in enumerate_exact_fits(len(histogram) - 1, 3)]
    )
    matrix = np.array(
        [np.bincount(sizes, minlength=len(histogram))[1:] for sizes in patterns]
    ).T
    repeat_counts = solve_nnls(patterns, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeat_counts)
    assert (
        repeat_counts.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.allclose(neg_gradient[repeat_counts > 0], 0, atol=1e-5)
    )


@settings(deadline=None, database=None)
@given(histograms, st.integers(1, 4))
def test_plan_places_all_pieces_within_capacity(histogram, depth):
    placed_counts = np.zeros_like(histogram)
    sequence_lengths = Counter()
    for run in plan_runs(histogram, depth):
        placed_counts[run.size] += run.per_sequence * run.sequences
        sequence_ids = range(run.first_sequence, run.first_sequence + run.sequences)
        sequence_lengths.update(
            dict.fromkeys(sequence_ids, run.size * run.per_sequence)
        )
    assert (placed_counts == histogram).all()
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths))) and max(
        sequence_lengths.values(), default=0
    ) < len(histogram)


def test_least_squares_uses_fewer_sequences_than_best_fit():
    # With capacity 10, best fit packs (4, 4) and needs 117 sequences; packing (4, 3, 3) needs only 100.
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert (
        max(run.first_sequence + run.sequences for run in plan_runs(histogram, 3))
        == 100
    )


@settings(deadline=None, database=None)
@given(histograms, st.sampled_from([0, 0.01, 0.2]))
def test_layout_places_all_pieces_within_max_padding(histogram, max_padding):
    capacity = len(histogram) - 1
    placed_counts = np.zeros_like(histogram)
    sequence_lengths = Counter()
    for stripe in layout_stripes(plan_runs(histogram, 3), capacity, max_padding):
        placed_counts[stripe.size] += stripe.pieces
        for piece_index in range(stripe.pieces):
            position = stripe.origin + piece_index // stripe.together * stripe.stride
            sequence_lengths.update(
                slot // capacity for slot in range(position, position + stripe.size)
            )
    assert (placed_counts == histogram).all()
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    assert (
        len(sequence_lengths) * capacity
        < (1 + max_padding) * sequence_lengths.total() + capacity
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicates_longer_than_half_window_are_split_instead_of_padded(
    spark, tokenizer
):
    texts = [generate_text(n if n % 10 == 0 else 0, 38 + n % 3) for n in range(200)]
    expected_ids = encode_with_tokenizers(tokenizer, texts, 1)
    window = 4 * (min(map(len, expected_ids)) // 2 - 1)
    input_df = documents(spark, list(enumerate(texts)))
    unsplit_packing = pack_documents(
        input_df, tokenizer, PackingSettings(window, max_padding=math.inf)
    )
    assert (
        unsplit_packing.pieces.count()
        == unsplit_packing.sequences().count()
        == len(texts)
    )

    packing = pack_documents(input_df, tokenizer, PackingSettings(window))
    pieces = packing.pieces.join(packing.places, "piece_id").collect()
    reassembled_ids = [[] for _ in texts]
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(reassembled_ids[piece.doc_id]),
            len(unpack_token_ids(piece.token_ids)),
        )
        reassembled_ids[piece.doc_id] += unpack_token_ids(piece.token_ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert reassembled_ids == expected_ids
    assert max(
        sequence_lengths.values()
    ) <= window and sequence_lengths.total() > 0.97 * window * len(sequence_lengths)


@pytest.mark.usefixtures("as_if_large")
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_text(n, n % 90)) for n in range(300)),
        *((500 + n, "a copy") for n in range(150)),
    ]
    packing = pack_documents(
        documents(spark, rows), tokenizer, PackingSettings(window=256)
    )
    pieces = packing.pieces.join(packing.places, "piece_id").orderBy("offset").collect()

    encoded_rows = zip(
        rows,
        encode_with_tokenizers(tokenizer, [text for _, text in rows], 1),
        strict=True,
    )
    expected = [
        (row[0], start, len(ids), ids[start : start + 256])
        for row, ids in encoded_rows
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, unpack_token_ids(piece.token_ids))
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)

    pieces_by_sequence = defaultdict(list)
    for piece in pieces:
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence in packing.sequences(pad_id=7).collect():
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        ids = [
            token
            for piece in sequence_pieces
            for token in unpack_token_ids(piece.token_ids)
        ]
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(sequence.lengths),
        ][:-1]
        assert len(ids) <= 256 and unpack_token_ids(sequence.token_ids) == ids + [7] * (
            256 - len(ids)
        )
    assert sum(piece.length for piece in pieces) > 0.99 * 256 * len(pieces_by_sequence)


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).sequences().count() == 0


def test_rejects_window_not_divisible_by_step():
    with pytest.raises(SettingsError):
        PackingSettings(window=10, step=4)
