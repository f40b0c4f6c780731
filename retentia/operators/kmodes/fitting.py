"""K-modes fitting by alternating cluster assignment and mode updates.

Rows are first aggregated into weighted distinct combinations, which removes skew from duplicates.
Each iteration is then one aggregation over those, shared by all active runs, and only the new modes
are collected to the driver. Modes are updated once per pass, so the result does not depend on row order.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, count, expr, posexplode

from retentia.functions.columns import quoted
from retentia.functions.numbers import sum_columns
from retentia.operators.kmodes.model import (
    RUN_COLUMN,
    SegmentModel,
    cast_to_categories,
    with_nearest_cluster,
)
from retentia.operators.kmodes.seeding import select_cao_seeds, init_huang_modes
from retentia.operators.ordering import most_frequent
from retentia.runtime import materialize
from retentia.settings import KModesSettings


@dataclass(frozen=True)
class ClusteringResult:
    """A model with each cluster's size (row count) and cost (sum of distances to its mode)."""

    model: SegmentModel
    sizes: tuple[int, ...]
    costs: tuple[int, ...]

    @property
    def cost(self) -> int:
        """The total cost across all clusters."""
        return sum(self.costs)

    @property
    def used_clusters(self) -> int:
        """The number of non-empty clusters."""
        return sum(size > 0 for size in self.sizes)


@dataclass(frozen=True)
class FitResult:
    """The initial and final clustering of a run, and its iteration count."""

    initial: ClusteringResult
    final: ClusteringResult
    iterations: int


def count_combinations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``features``, with their row count as ``weight``."""
    return (
        cast_to_categories(df, features)
        .groupBy(*map(quoted, features))
        .agg(count("*").alias("weight"))
    )


def materialize_combinations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Materialize the result of ``count_combinations`` for reuse across iterations."""
    return materialize(count_combinations(df, features))


def fit(
    combinations: DataFrame, features: Sequence[str], settings: KModesSettings
) -> FitResult:
    """Fit from each initialization and return the lowest-cost result. Ties go to the first run."""
    if settings.init.lower() == "cao":
        initial_models = init_cao_models(combinations, features, settings.clusters)
    else:
        huang_inits = init_huang_modes(
            combinations, features, settings.clusters, settings.starts, settings.seed
        )
        initial_models = {run: init.start for run, init in enumerate(huang_inits)}
    return min(
        fit_modes(combinations, initial_models, settings.max_iterations).values(),
        key=lambda result: result.final.cost,
    )


def init_cao_models(
    combinations: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    runs: Iterable[int] = (0,),
) -> dict[int, SegmentModel]:
    """Build the initial model for each run using deterministic Cao initialization."""
    seeds_by_run = select_cao_seeds(combinations, features, num_clusters, runs)
    return {
        run: SegmentModel.numbered(features, (seed.mode for seed in seeds))
        for run, seeds in seeds_by_run.items()
    }


def fit_modes(
    combinations: DataFrame,
    initial_models: Mapping[int, SegmentModel],
    max_iterations: int,
) -> dict[int, FitResult]:
    """Iterate each run until its modes converge or ``max_iterations`` is reached."""
    unevaluated = {
        run: ClusteringResult(model, (), ()) for run, model in initial_models.items()
    }
    results = {
        run: FitResult(clustering, clustering, 0)
        for run, clustering in unevaluated.items()
    }
    active_models = {run: model for run, model in initial_models.items() if model.modes}
    iteration = 0
    while active_models:
        mode_rows_by_run = _compute_cluster_modes(combinations, active_models)
        for run, model in list(active_models.items()):
            evaluation, updated_model = _update_modes(model, mode_rows_by_run[run])
            # After max_iterations, one extra pass evaluates the final modes without updating them.
            results[run] = FitResult(
                results[run].initial if iteration else evaluation,
                evaluation,
                min(iteration + 1, max_iterations),
            )
            if updated_model == model or iteration == max_iterations:
                del active_models[run]
            else:
                active_models[run] = updated_model
        iteration += 1
    return results


def _compute_cluster_modes(
    combinations: DataFrame, models: Mapping[int, SegmentModel]
) -> dict[int, list[Row]]:
    """Collect one row per run, cluster and feature, with the most frequent value and the cluster's size and cost."""
    feature_values = array(*map(quoted, next(iter(models.values())).features))
    modes_df = (
        with_nearest_cluster(combinations, models)
        .select(
            RUN_COLUMN,
            "cluster_id",
            "weight",
            "distance",
            posexplode(feature_values).alias("place", "value"),
        )
        .groupBy(RUN_COLUMN, "cluster_id", "place", "value")
        .agg(expr("sum(weight) AS size"), expr("sum(weight * distance) AS cost"))
        .groupBy(RUN_COLUMN, "cluster_id", "place")
        .agg(
            most_frequent("value", "size").alias("winner"), *sum_columns("size", "cost")
        )
    )
    mode_rows_by_run: dict[int, list[Row]] = {run: [] for run in models}
    for row in modes_df.collect():
        mode_rows_by_run[row[RUN_COLUMN]].append(row)
    return mode_rows_by_run


def _update_modes(
    model: SegmentModel, mode_rows: Sequence[Row]
) -> tuple[ClusteringResult, SegmentModel]:
    """Return the evaluation of the current model and a model with updated modes. Empty clusters keep their mode."""
    modes = {
        cluster_id: list(mode)
        for cluster_id, mode in zip(model.cluster_ids, model.modes)
    }
    sizes = dict.fromkeys(modes, 0)
    costs = dict.fromkeys(modes, 0)
    for row in mode_rows:
        cluster_id = row["cluster_id"]
        modes[cluster_id][row["place"]] = row["winner"]
        sizes[cluster_id], costs[cluster_id] = row["size"], row["cost"]
    evaluation = ClusteringResult(model, tuple(sizes.values()), tuple(costs.values()))
    return evaluation, replace(model, modes=tuple(map(tuple, modes.values())))
