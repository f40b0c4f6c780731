"""Build a sequence packing plan from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends only on the number of distinct sizes, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class Run(NamedTuple):
    """A range of ``sequences`` consecutive sequences that each hold ``per_sequence`` pieces of one size."""

    size: int
    per_sequence: int
    first_sequence: int
    sequences: int


class Stripe(NamedTuple):
    """A strided layout of ``pieces`` equal-sized pieces, in groups of ``together`` every ``stride`` from ``origin``.

    Positions are global offsets into the concatenation of all sequences.
    """

    size: int
    pieces: int
    together: int
    origin: int
    stride: int


class _OpenSequences(NamedTuple):
    room: int
    first: int
    sequences: int


def plan_runs(histogram: np.ndarray, depth: int) -> list[Run]:
    """Return runs that pack exactly ``histogram[size]`` pieces of each size, with capacity ``len(histogram) - 1``.

    Each combination of up to ``depth`` sizes that exactly fills a sequence is repeated according to the
    rounded NNLS solution, capped by the available pieces. The remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    combinations = [
        (*sizes, *[0] * (depth - len(sizes)))
        for sizes in enumerate_exact_fits(capacity, depth)
    ]
    repeats = solve_nnls(np.array(combinations), histogram)
    remaining = histogram.astype(np.int64)
    runs = []
    next_sequence = 0
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        size_counts = Counter(size for size in combinations[index] if size)
        n_sequences = min(
            round(repeats[index]),
            *(
                int(remaining[size]) // per_sequence
                for size, per_sequence in size_counts.items()
            ),
        )
        if n_sequences:
            for size, per_sequence in size_counts.items():
                runs.append(Run(size, per_sequence, next_sequence, n_sequences))
                remaining[size] -= per_sequence * n_sequences
            next_sequence += n_sequences
    return [*runs, *_best_fit_decreasing(remaining, next_sequence)]


def layout_stripes(runs: list[Run], capacity: int, max_padding: float) -> list[Stripe]:
    """Convert ``runs`` to stripes, limiting padding to the ratio ``max_padding`` plus less than one sequence.

    If the runs exceed that limit, the least-filled sequences are dropped and their pieces are concatenated
    after the remaining sequences. A piece that then crosses a sequence boundary must be split there.
    """
    if not runs:
        return []
    size, per_sequence, first_sequence, n_sequences = np.array(runs).T
    # All sequences between two adjacent boundaries hold the same piece sizes.
    boundaries = np.unique([first_sequence, first_sequence + n_sequences])
    run_starts, run_ends = np.searchsorted(
        boundaries, [first_sequence, first_sequence + n_sequences]
    )
    fill_deltas = np.zeros(len(boundaries), np.int64)
    np.add.at(fill_deltas, run_starts, size * per_sequence)
    np.subtract.at(fill_deltas, run_ends, size * per_sequence)
    retained_counts = _select_sequences_to_keep(
        np.diff(boundaries), np.cumsum(fill_deltas)[:-1], capacity, max_padding
    )
    retained_offsets = [0, *np.cumsum(retained_counts).tolist()]

    stripes = []
    next_position = retained_offsets[-1] * capacity
    for run, start, end in zip(runs, run_starts, run_ends, strict=True):
        n_retained = run.per_sequence * (
            retained_offsets[end] - retained_offsets[start]
        )
        n_relocated = run.per_sequence * run.sequences - n_retained
        stripes.append(
            Stripe(
                run.size,
                n_retained,
                run.per_sequence,
                retained_offsets[start] * capacity,
                capacity,
            )
        )
        stripes.append(Stripe(run.size, n_relocated, 1, next_position, run.size))
        next_position += n_relocated * run.size
    return [stripe for stripe in stripes if stripe.pieces]


def enumerate_exact_fits(
    capacity: int, depth: int, min_size: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of ``capacity`` into at most ``depth`` sizes, each sorted in ascending order."""
    yield (capacity,)
    if depth > 1:
        for size in range(min_size, capacity // 2 + 1):
            for rest in enumerate_exact_fits(capacity - size, depth - 1, size):
                yield (size, *rest)


def solve_nnls(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the non-negative repeat counts that best approximate ``histogram`` (Lawson-Hanson algorithm).

    ``combinations`` has one zero-padded row of sizes per combination. An active-set method uses at most
    one combination per size, so rounding the solution affects only a bounded number of pieces.
    """
    target = np.concatenate([[0], histogram[1:] / max(histogram.max(), 1)])
    active_set = _ActiveSet(target)
    for _ in range(5 * len(histogram)):
        negative_gradient = (target - active_set.repeats @ active_set.columns)[
            combinations
        ].sum(axis=1)
        best_idx = int(negative_gradient.argmax())
        if negative_gradient[best_idx] <= _TOLERANCE or not active_set.add(
            best_idx, combinations[best_idx]
        ):
            break
        active_set.settle()
    repeats = np.zeros(len(combinations))
    repeats[active_set.members] = active_set.repeats * histogram.max()
    return repeats


class _ActiveSet:
    """The combinations in the current solution, with an incrementally updated inverse of their Gram matrix."""

    def __init__(self, target: np.ndarray):
        self.members: list[int] = []
        self.repeats = np.zeros(0)
        self.columns = np.zeros((0, len(target)))
        self._target = target
        self._inverse = np.zeros((0, 0))

    def add(self, combination_idx: int, sizes: np.ndarray) -> bool:
        """Add a combination, or return False if it is linearly dependent on the current members."""
        column = np.bincount(sizes[sizes > 0], minlength=len(self._target))
        inner_products = self.columns @ column
        direction = np.append(self._inverse @ inner_products, -1)
        schur_complement = column @ column - inner_products @ direction[:-1]
        if schur_complement <= _TOLERANCE:
            return False
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        self.members.append(combination_idx)
        self.repeats = np.append(self.repeats, 0)
        self.columns = np.vstack([self.columns, column])
        return True

    def settle(self) -> None:
        """Step towards the least-squares solution until it is feasible, dropping combinations whose repeats reach 0."""
        while (solution := self._inverse @ (self.columns @ self._target)).min() < 0:
            negative_idx = np.flatnonzero(solution < 0)
            step_sizes = self.repeats[negative_idx] / (
                self.repeats[negative_idx] - solution[negative_idx]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (solution - self.repeats), 0
            )
            self._drop(negative_idx[step_sizes.argmin()])
        self.repeats = solution

    def _drop(self, index: int) -> None:
        keep_mask = np.arange(len(self.members)) != index
        pivot_column = self._inverse[keep_mask, index]
        self._inverse = self._inverse[keep_mask][:, keep_mask] - np.outer(
            pivot_column, pivot_column / self._inverse[index, index]
        )
        del self.members[index]
        self.repeats, self.columns = self.repeats[keep_mask], self.columns[keep_mask]


def _select_sequences_to_keep(
    counts: np.ndarray, fill_levels: np.ndarray, capacity: int, max_padding: float
) -> np.ndarray:
    """Return ``counts`` with the least-filled groups beyond the padding budget zeroed, if that saves a sequence."""
    padding = counts * (capacity - fill_levels)
    fullest_first = np.argsort(-fill_levels, kind="stable")
    is_over_budget = np.zeros(len(counts), bool)
    is_over_budget[fullest_first] = np.cumsum(padding[fullest_first]) > max_padding * (
        counts @ fill_levels
    )
    return (
        counts * ~is_over_budget
        if padding[is_over_budget].sum() >= capacity
        else counts
    )


def _best_fit_decreasing(histogram: np.ndarray, next_sequence: int) -> Iterator[Run]:
    """Run best-fit-decreasing bin packing, processing groups of equally full sequences in bulk."""
    capacity, open_groups = len(histogram) - 1, set()
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            group = min(
                (group for group in open_groups if group.room >= size), default=None
            )
            if group is None:
                group = _OpenSequences(
                    capacity, next_sequence, -(-remaining // (capacity // size))
                )
                next_sequence += group.sequences
            open_groups.discard(group)
            per_sequence = min(group.room // size, remaining)
            n_filled = min(group.sequences, remaining // per_sequence)
            yield Run(size, per_sequence, group.first, n_filled)
            remaining -= per_sequence * n_filled
            open_groups.add(
                _OpenSequences(group.room - per_sequence * size, group.first, n_filled)
            )
            if n_filled < group.sequences:
                open_groups.add(
                    _OpenSequences(
                        group.room, group.first + n_filled, group.sequences - n_filled
                    )
                )
