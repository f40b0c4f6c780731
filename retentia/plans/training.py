"""Jobs for training segment models, including initialization, model selection and validation.

Jobs publish models to the registry at ``<output_dir>/models``. Pass that directory as
``Inputs.model_dir`` to use a published model for scoring or reporting.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retentia.errors import SourceError
from retentia.operators.cluster_reports import compute_cluster_stats
from retentia.operators.encoding import fit_dictionary
from retentia.operators.features import EXTRACT_RULES
from retentia.operators.kmodes import validation
from retentia.operators.kmodes.fitting import (
    ClusteringResult,
    fit,
    fit_modes,
    materialize_combinations,
)
from retentia.operators.kmodes.model import SegmentModel, assign
from retentia.operators.kmodes.seeding import select_cao_seeds, init_huang_modes
from retentia.plans.features import clustering_features
from retentia.plans.segmentation import Segmentation, build_model_rows
from retentia.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    store,
)
from retentia.settings import KModesSettings, require, validate_cluster_count
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.model_store import ModelRegistry
from retentia.sources.outputs import get_job_outputs
from retentia.vocabulary import (
    CONTRACT_CATEGORIES,
    MISSING,
    SEGMENT_FEATURES,
    TICKET_CATEGORIES,
)

DEFAULT_FIT_SETTINGS = KModesSettings()
CONFIGURED_FIT_SETTINGS = KModesSettings(clusters=7, starts=10)
REPRODUCIBLE_FIT_SETTINGS = KModesSettings(init="cao")

CLUSTERED_CONTRACTS_TABLE = "clustered_contracts"
OVERVIEW_COLUMNS = (
    "cluster_id",
    "contracts",
    "value_mean",
    "main_region",
    "churn_pct",
    "tickets_mean",
)


def train_segments(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    settings: KModesSettings = DEFAULT_FIT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster all contracts on the ten segment features, publish the model and return the assignments.

    Also writes the clustered rows as CSV for ``stored_label_check`` and a per-cluster summary report.
    """
    outputs = get_job_outputs(spark, inputs, "train_segments", output_dir)
    features_df = store(clustering_features(spark, inputs))
    model = fit(
        materialize_combinations(features_df, SEGMENT_FEATURES),
        SEGMENT_FEATURES,
        settings,
    ).final.model
    clustered_df = assign(features_df, model)
    if model.modes:
        overview_df = (
            compute_cluster_stats(clustered_df)
            .select(*OVERVIEW_COLUMNS)
            .orderBy("cluster_id")
        )
        actions = [
            partial(
                ModelRegistry(spark, outputs.path("models")).publish,
                model,
                asdict(settings),
            ),
            partial(outputs.csv, CLUSTERED_CONTRACTS_TABLE, clustered_df),
            partial(outputs.report, "trained_clusters", overview_df),
        ]
        run_concurrently(spark, actions)
    return clustered_df.select(
        "contract_id", *SEGMENT_FEATURES, "cluster_id", "distance"
    )


def train_configured_model(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    columns: Sequence[str] = (*CONTRACT_CATEGORIES, *TICKET_CATEGORIES),
    settings: KModesSettings = CONFIGURED_FIT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the contract view on ``columns`` and publish the modes, dictionary and settings as one version.

    Columns missing from the view are skipped. The view is also saved as a CSV snapshot.
    """
    catalog = Catalog(spark, inputs)
    outputs = get_job_outputs(spark, inputs, "train_configured_model", output_dir)
    contracts_df = build_model_rows(catalog, EXTRACT_RULES)
    features = [name for name in columns if name in contracts_df.columns]
    require(
        bool(features),
        f"The contract view has none of the columns {', '.join(columns)}.",
    )
    contracts_df = store(contracts_df)
    if contracts_df.isEmpty():
        raise SourceError("There are no contracts with an id to train on.")

    combinations_df = materialize_combinations(contracts_df, features)
    actions = [
        partial(fit, combinations_df, features, settings),
        partial(fit_dictionary, combinations_df, features, null_label=MISSING),
        partial(outputs.csv, "raw_extract", contracts_df),
    ]
    fit_result, dictionary, _ = run_concurrently(spark, actions)
    metadata = {
        **asdict(settings),
        "as_of": catalog.as_of,
        "cost": fit_result.final.cost,
    }
    model = replace(fit_result.final.model, rules=EXTRACT_RULES)
    ModelRegistry(spark, outputs.path("models")).publish(model, metadata, dictionary)
    return model.to_table(spark, _cluster_metric_columns(fit_result.final))


def kmodes_init_cao(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    clusters: int = DEFAULT_FIT_SETTINGS.clusters,
) -> DataFrame:
    """Select initial modes deterministically by density and distance (Cao initialization)."""
    validate_cluster_count(clusters)
    seeds = select_cao_seeds(
        _build_feature_combinations(spark, inputs), SEGMENT_FEATURES, clusters
    )[0]
    metric_columns = {
        "density bigint": [seed.density for seed in seeds],
        "nearest_distance int": [
            seed.distance if index else None for index, seed in enumerate(seeds)
        ],
    }
    return SegmentModel.numbered(
        SEGMENT_FEATURES, (seed.mode for seed in seeds)
    ).to_table(spark, metric_columns)


def kmodes_init_huang(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    clusters: int = DEFAULT_FIT_SETTINGS.clusters,
    seed: int = DEFAULT_FIT_SETTINGS.seed,
) -> DataFrame:
    """Sample initial modes by value frequency and return each with the observed combination that replaces it."""
    validate_cluster_count(clusters)
    sampled_model, initial_model = init_huang_modes(
        _build_feature_combinations(spark, inputs),
        SEGMENT_FEATURES,
        clusters,
        starts=1,
        seed=seed,
    )[0]
    rows = [
        (cluster_id, *values)
        for cluster_id, sampled_mode, initial_mode in zip(
            initial_model.cluster_ids, sampled_model.modes, initial_model.modes
        )
        for values in zip(SEGMENT_FEATURES, sampled_mode, initial_mode)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "cluster_id bigint, feature string, drawn_value string, start_value string",
    )


def kmodes_fit_cao(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    settings: KModesSettings = REPRODUCIBLE_FIT_SETTINGS,
) -> DataFrame:
    """Fit a model from deterministic initial modes and return its modes, cluster sizes and costs."""
    fit_result = fit(
        _build_feature_combinations(spark, inputs), SEGMENT_FEATURES, settings
    )
    iterations = [fit_result.iterations] * len(fit_result.final.sizes)
    return fit_result.final.model.to_table(
        spark, {**_cluster_metric_columns(fit_result.final), "rounds int": iterations}
    )


def kmodes_warm_start(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    max_iterations: int = DEFAULT_FIT_SETTINGS.max_iterations,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit the current model on the current contracts and publish it as a new version alongside the original.

    Cluster ids are preserved, so persona mappings remain valid. The result includes the number of
    features that changed in each mode.
    """
    require(max_iterations >= 1, "max_iterations must be at least 1.")
    segmentation = Segmentation(spark, inputs)
    current_model = segmentation.model
    fit_result = fit_modes(
        materialize(segmentation.combinations()), {0: current_model}, max_iterations
    )[0]
    updated_model = fit_result.final.model
    if updated_model.modes:
        outputs = get_job_outputs(spark, inputs, "kmodes_warm_start", output_dir)
        registry = ModelRegistry(spark, outputs.path("models"))
        registry.adopt(current_model)
        registry.publish(
            updated_model,
            {"evolved_from": current_model.version, "max_iterations": max_iterations},
        )
    change_counts = [
        sum(old != new for old, new in zip(*mode_pair))
        for mode_pair in zip(current_model.modes, updated_model.modes)
    ]
    metric_columns = {
        "changed_features int": change_counts,
        **_cluster_metric_columns(fit_result.initial, "_before"),
        **_cluster_metric_columns(fit_result.final),
    }
    return updated_model.to_table(spark, metric_columns)


def kmodes_choose_k(
    spark: SparkSession, inputs: InputsLike, *, fewest: int = 3, most: int = 15
) -> DataFrame:
    """Compare cluster counts from ``fewest`` to ``most`` (inclusive) by cost and categorical silhouette score."""
    validate_cluster_count(most)
    require(1 <= fewest < most, "fewest must be at least 1 and below most.")
    combinations_df = _build_feature_combinations(spark, inputs)
    cluster_counts = range(fewest, most + 1)
    return validation.compare_cluster_counts(
        combinations_df,
        SEGMENT_FEATURES,
        cluster_counts,
        DEFAULT_FIT_SETTINGS.max_iterations,
    )


def kmodes_cv_stability(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    clusters: int = DEFAULT_FIT_SETTINGS.clusters,
    folds: int = 5,
) -> DataFrame:
    """Measure the stability of the segments across refits using k-fold cross-validation."""
    require(folds >= 2, "folds must be at least 2.")
    validate_cluster_count(clusters)
    features_df = clustering_features(spark, inputs)
    return validation.cross_validate(
        features_df,
        SEGMENT_FEATURES,
        clusters,
        folds,
        DEFAULT_FIT_SETTINGS.max_iterations,
    )


def _build_feature_combinations(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    return materialize_combinations(
        clustering_features(spark, inputs), SEGMENT_FEATURES
    )


def _cluster_metric_columns(
    clustering: ClusteringResult, suffix: str = ""
) -> dict[str, Sequence[int]]:
    return {
        f"contracts{suffix} bigint": clustering.sizes,
        f"cost{suffix} bigint": clustering.costs,
    }
