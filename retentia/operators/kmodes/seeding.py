"""Huang and Cao initialization for k-modes. Both take weighted combinations and are independent of row order."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    log,
    posexplode,
    sequence,
    struct,
)

from retentia.functions.columns import column, nested_literal, quoted
from retentia.functions.numbers import hashed_uniform
from retentia.operators.frequencies import value_counts
from retentia.operators.joins import join_column_lookups
from retentia.operators.kmodes.model import (
    DISTANCES_COLUMN,
    RUN_COLUMN,
    Mode,
    SegmentModel,
    to_run_indexed_list,
    replicate_per_run,
    with_distances,
)
from retentia.operators.ordering import top_n_per_group
from retentia.runtime import materialize

SHORTLIST_SIZE = 250


class HuangInit(NamedTuple):
    """The sampled modes (``drawn``) and the observed combinations that replace them as initial modes (``start``)."""

    drawn: SegmentModel
    start: SegmentModel


class CaoSeed(NamedTuple):
    """A candidate mode with its density and its distance to the nearest previously selected seed."""

    mode: Mode
    density: int
    distance: int

    @property
    def priority(self) -> tuple[int, Mode]:
        """Sort key that orders by descending density times distance, then by mode."""
        return -self.density * self.distance, self.mode


def init_huang_modes(
    combinations: DataFrame,
    features: Sequence[str],
    clusters: int,
    starts: int,
    seed: int,
) -> list[HuangInit]:
    """Sample modes by value frequency and replace each with the nearest unused combination (Huang 1998).

    All ``starts`` share the same three passes, regardless of the number of clusters.
    """
    sampled_models = _sample_modes(combinations, features, clusters, starts, seed)
    if not sampled_models:
        return [
            HuangInit(SegmentModel(tuple(features)), SegmentModel(tuple(features)))
        ] * starts
    nearest = _find_nearest_combinations(combinations, sampled_models, seed)
    results = []
    for run, model in sampled_models.items():
        selected_modes: list[Mode] = []
        for position in range(clusters):
            if unused_mode := next(
                (mode for mode in nearest[run, position] if mode not in selected_modes),
                None,
            ):
                selected_modes.append(unused_mode)
        truncated_model = SegmentModel.numbered(
            features, model.modes[: len(selected_modes)]
        )
        results.append(
            HuangInit(truncated_model, SegmentModel.numbered(features, selected_modes))
        )
    return results


def select_cao_seeds(
    combinations: DataFrame,
    features: Sequence[str],
    clusters: int,
    runs: Iterable[int] = (0,),
) -> dict[int, list[CaoSeed]]:
    """Select seeds for each run: the densest combination first, then those maximizing density times distance.

    Implements Cao, Liang and Bai (2009). A candidate's score never increases as seeds are added,
    so each pass collects a shortlist of top candidates and selects from it until a candidate outside
    the shortlist could rank higher. The result is exact and avoids a separate pass for each seed.
    """
    seeds_by_run: dict[int, list[CaoSeed]] = {run: [] for run in runs}
    candidates_df = materialize(
        _with_density(replicate_per_run(combinations, seeds_by_run), features)
    )
    pending_runs = dict(seeds_by_run)
    while pending_runs:
        shortlists = _rank_seed_candidates(candidates_df, features, pending_runs)
        for run, seeds in list(pending_runs.items()):
            seeds += _select_guaranteed_seeds(shortlists[run], clusters - len(seeds))
            if len(seeds) == clusters or len(shortlists[run]) < SHORTLIST_SIZE:
                del pending_runs[run]
    return seeds_by_run


def _sample_modes(
    combinations: DataFrame,
    features: Sequence[str],
    clusters: int,
    starts: int,
    seed: int,
) -> dict[int, SegmentModel]:
    """Sample feature values by frequency: draw an exponential key per value with its weight as the rate, and take the minimum."""
    counts_df = value_counts(combinations, features, weight="weight")
    draws_df = counts_df.withColumn(
        "draw", explode(sequence(lit(0), lit(starts * clusters - 1)))
    )
    sampling_key = -log(hashed_uniform(seed, "draw", "column_name", "category")) / col(
        "weight"
    )
    sampled_df = draws_df.groupBy("draw", "column_name").agg(
        F.min(struct(sampling_key, "category"))["category"]
    )
    values = {
        (draw, feature): category for draw, feature, category in sampled_df.collect()
    }
    if not values:
        return {}
    modes = [
        [values[draw, feature] for feature in features]
        for draw in range(starts * clusters)
    ]
    return {
        run: SegmentModel.numbered(
            features, modes[run * clusters : (run + 1) * clusters]
        )
        for run in range(starts)
    }


def _find_nearest_combinations(
    combinations: DataFrame, sampled_models: Mapping[int, SegmentModel], seed: int
) -> dict[tuple[int, int], list[Mode]]:
    """Return the ``p + 1`` nearest combinations for each run's mode at position ``p``, so at least one is unused."""
    features = sampled_models[0].features
    clusters = len(sampled_models[0].modes)
    distances_df = with_distances(combinations, sampled_models).select(
        "*", posexplode(DISTANCES_COLUMN).alias("_position", "distance")
    )

    # Derive a search radius from the distance histogram, so that only the few combinations within it are sorted.
    histograms = {
        run: [[0] * (len(features) + 1) for _ in range(clusters)]
        for run in sampled_models
    }
    for run, position, distance, count in (
        distances_df.groupBy(RUN_COLUMN, "_position", "distance").count().collect()
    ):
        histograms[run][position][distance] = count
    radii = {
        run: [
            sum(cumulative <= position for cumulative in accumulate(counts))
            for position, counts in enumerate(run_histograms)
        ]
        for run, run_histograms in histograms.items()
    }
    radius = get(
        get(
            nested_literal(to_run_indexed_list(radii), "array<array<int>>"), RUN_COLUMN
        ),
        "_position",
    )
    candidates_df = distances_df.filter(col("distance") <= radius)
    candidates_df = candidates_df.select(
        RUN_COLUMN, "_position", "distance", array(*map(quoted, features)).alias("mode")
    )

    ranked_df = top_n_per_group(
        candidates_df,
        [RUN_COLUMN, "_position"],
        ["distance", hashed_uniform(seed, "mode"), "mode"],
        clusters,
    )
    nearest = defaultdict(list)
    for row in sorted(
        ranked_df.filter("place <= _position + 1").collect(),
        key=lambda row: row["place"],
    ):
        nearest[row[RUN_COLUMN], row["_position"]].append(tuple(row["mode"]))
    return nearest


def _with_density(combinations: DataFrame, features: Sequence[str]) -> DataFrame:
    counts_df = materialize(
        value_counts(combinations, features, keys=[RUN_COLUMN], weight="weight")
    )
    joined_df = join_column_lookups(
        combinations,
        counts_df,
        {name: column(name) for name in features},
        "_rows",
        [RUN_COLUMN],
    )
    density_sql = " + ".join(quoted(f"{name}_rows") for name in features)
    return joined_df.selectExpr(
        RUN_COLUMN, *map(quoted, features), f"{density_sql} AS _density"
    )


def _rank_seed_candidates(
    candidates_df: DataFrame,
    features: Sequence[str],
    seeds_by_run: Mapping[int, list[CaoSeed]],
) -> dict[int, list[CaoSeed]]:
    """Return the top unselected candidates per run. If a run has no seeds yet, all get the maximum distance."""
    models = {
        run: SegmentModel.numbered(features, (seed.mode for seed in seeds))
        for run, seeds in seeds_by_run.items()
    }
    distances_df = with_distances(candidates_df, models).select(
        RUN_COLUMN,
        array(*map(quoted, features)).alias("mode"),
        "_density",
        coalesce(array_min(DISTANCES_COLUMN), lit(len(features))).alias("distance"),
    )
    top_df = top_n_per_group(
        distances_df,
        [RUN_COLUMN],
        [expr("-_density * distance"), "mode"],
        SHORTLIST_SIZE,
    )
    shortlists: dict[int, list[CaoSeed]] = {run: [] for run in seeds_by_run}
    for run, mode, density, distance, _ in top_df.collect():
        if distance:
            shortlists[run].append(CaoSeed(tuple(mode), density, distance))
    return shortlists


def _select_guaranteed_seeds(shortlist: list[CaoSeed], max_seeds: int) -> list[CaoSeed]:
    priority_cutoff = (
        max(seed.priority for seed in shortlist)
        if len(shortlist) == SHORTLIST_SIZE
        else None
    )
    selected: list[CaoSeed] = []
    while shortlist and len(selected) < max_seeds:
        best = min(shortlist, key=lambda seed: seed.priority)
        if priority_cutoff and best.priority > priority_cutoff:
            break
        selected.append(best)
        shortlist = [
            seed._replace(
                distance=min(
                    seed.distance, sum(a != b for a, b in zip(seed.mode, best.mode))
                )
            )
            for seed in shortlist
            if seed is not best
        ]
    return selected
