"""K-modes validation: cluster count selection, cross-validated stability and assignment ambiguity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    get,
    posexplode,
)

from retentia.functions.columns import nested_literal, quoted
from retentia.functions.numbers import contract_fold, null_to_zero, percent
from retentia.operators.agreement import label_agreement
from retentia.operators.kmodes.fitting import init_cao_models, fit_modes
from retentia.operators.kmodes.model import (
    DISTANCES_COLUMN,
    RUN_COLUMN,
    SegmentModel,
    cast_to_categories,
    assign,
    with_nearest_cluster,
)
from retentia.operators.silhouette import mismatch_silhouette
from retentia.runtime import create_local_dataframe, materialize
from retentia.settings import MAX_UNCLASSIFIABLE_PCT, MIN_SILHOUETTE, MIN_STABILITY

# Frequency-weighted distances within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-12


def compare_cluster_counts(
    combinations: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    max_iterations: int,
) -> DataFrame:
    """Fit a model for each k in ``cluster_counts`` and flag the one with the highest silhouette score.

    The Cao seeds for a smaller k are a prefix of those for a larger k, so they are computed once.
    All models are then fitted and scored in the same passes.
    """
    seeds = init_cao_models(combinations, features, max(cluster_counts))[0].modes
    initial_models = {
        k: SegmentModel.numbered(features, seeds[:k]) for k in sorted(cluster_counts)
    }
    # Each row is processed for every k, which is CPU-heavy, so spread even a small table across all cores.
    parallelism = combinations.sparkSession.sparkContext.defaultParallelism
    if combinations.rdd.getNumPartitions() < parallelism:
        combinations = materialize(combinations.repartition(parallelism))
    clusterings = {
        k: fit.final
        for k, fit in fit_modes(combinations, initial_models, max_iterations).items()
    }

    assigned_df = with_nearest_cluster(
        combinations, {k: clustering.model for k, clustering in clusterings.items()}
    )
    silhouette_rows = mismatch_silhouette(assigned_df, features).dropna().collect()
    scores = {row[RUN_COLUMN]: row["overall_silhouette"] for row in silhouette_rows}
    # Round so that floating-point summation order cannot break ties between equivalent clusterings.
    best_k = max(sorted(scores), key=lambda k: round(scores[k], 12), default=None)

    rows = [
        (
            k,
            clustering.cost,
            clustering.used_clusters,
            scores.get(k),
            scores.get(k, -1) >= MIN_SILHOUETTE,
            k == best_k,
        )
        for k, clustering in clusterings.items()
    ]
    schema = """cluster_count int, cost bigint, used_clusters int, silhouette double,
        meets_target boolean, chosen boolean"""
    return create_local_dataframe(combinations.sparkSession, rows, schema)


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    clusters: int,
    num_folds: int,
    max_iterations: int,
) -> DataFrame:
    """Refit with each fold held out and compare the labels on that fold with those of the full model."""
    train_df, test_df = _split_into_folds(df, features, num_folds)
    fits = fit_modes(
        train_df,
        init_cao_models(train_df, features, clusters, range(num_folds + 1)),
        max_iterations,
    )
    full_clustering = fits.pop(num_folds).final
    fold_metrics = _evaluate_held_out_folds(
        test_df,
        {fold: fit.final.model for fold, fit in fits.items()},
        full_clustering.model,
    )

    rows = []
    for fold, fit in fits.items():
        train_count = sum(fit.final.sizes)
        cost, adjusted_rand = fold_metrics.get(fold, (None, None))
        is_stable = adjusted_rand is not None and adjusted_rand > MIN_STABILITY
        rows.append(
            (
                fold,
                train_count,
                sum(full_clustering.sizes) - train_count,
                cost,
                adjusted_rand,
                is_stable,
            )
        )
    schema = "fold int, train_rows bigint, test_rows bigint, test_cost bigint, adjusted_rand double, is_stable boolean"
    return create_local_dataframe(df.sparkSession, rows, schema)


def unclassifiable_rates(
    combinations: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Return each model's cost and the percentage of rows with a tie for the nearest mode."""
    version_rows = [
        (run, model.version, len(model.modes))
        for run, model in enumerate(models)
        if model.modes
    ]
    versions_df = create_local_dataframe(
        combinations.sparkSession,
        version_rows,
        f"{RUN_COLUMN} int, model_version string, clusters bigint",
    )
    is_tied = f"size({DISTANCES_COLUMN}) - size(array_remove({DISTANCES_COLUMN}, distance)) > 1"
    metrics_df = (
        with_nearest_cluster(combinations, dict(enumerate(models)))
        .groupBy(RUN_COLUMN)
        .agg(
            expr("count(DISTINCT cluster_id) AS used_clusters"),
            expr("sum(weight) AS contracts"),
            expr("sum(weight * distance) AS cost"),
            expr(f"sum(IF({is_tied}, weight, 0)) AS unclassifiable"),
        )
    )
    unclassifiable_pct = null_to_zero(percent("unclassifiable", "contracts"))
    report_df = (
        versions_df.join(metrics_df, RUN_COLUMN, "left").drop(RUN_COLUMN).fillna(0)
    )
    return report_df.withColumns(
        {
            "unclassifiable_pct": unclassifiable_pct,
            "meets_target": unclassifiable_pct <= MAX_UNCLASSIFIABLE_PCT,
        }
    )


def count_frequency_reassignments(
    combinations: DataFrame, model: SegmentModel
) -> DataFrame:
    """Count rows by original and new cluster after reassignment with a frequency-weighted distance.

    A matching value reduces the distance by its relative frequency within the cluster instead of
    by 1 (He, Deng and Xu 2005). Rows are never reassigned to empty clusters.
    """
    assigned_df = assign(combinations, model)
    distance_sql = " + ".join(
        f"IF({quoted(name)} = _target.mode[{i}], 1 - _target.shares[{i}], 1)"
        for i, name in enumerate(model.features)
    )
    targets = nested_literal(
        _compute_mode_frequencies(assigned_df, model),
        "array<struct<id:bigint,mode:array<string>,shares:array<double>>>",
    )
    reassigned_df = (
        assigned_df.withColumn("_targets", targets)
        .withColumn(
            "options",
            expr(
                f"transform(_targets, _target -> struct(_target.id, {distance_sql} AS gap))"
            ),
        )
        .withColumn("limit", array_min("options.gap") + TIE_TOLERANCE)
        .withColumn(
            "best",
            get(F.filter("options", lambda option: option["gap"] <= col("limit")), 0),
        )
    )
    return reassigned_df.groupBy(
        col("cluster_id").alias("from_cluster"), col("best.id").alias("to_cluster")
    ).agg(
        F.sum("weight").alias("contracts"),
        expr("sum(weight * best.gap) / sum(weight) AS mean_distance"),
    )


def _split_into_folds(
    df: DataFrame, features: Sequence[str], num_folds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted train and test combinations for each run, in a single pass over ``df``.

    Run ``f`` holds out fold ``f``. The extra run ``num_folds`` holds out nothing and trains the full model.
    """
    feature_cols = [quoted(feature) for feature in features]
    held_out_by_run = array(
        *(count_if(col("_fold") == run) for run in range(num_folds + 1))
    )
    counts_df = materialize(
        cast_to_categories(df, features)
        .withColumn("_fold", contract_fold(num_folds))
        .groupBy(*feature_cols)
        .agg(count("*").alias("_all"), held_out_by_run.alias("_by_run"))
    )
    runs_df = counts_df.select(
        "*", posexplode("_by_run").alias(RUN_COLUMN, "_held_out")
    )
    train_df = runs_df.selectExpr(
        *feature_cols, RUN_COLUMN, "_all - _held_out AS weight"
    )
    test_df = runs_df.selectExpr(*feature_cols, RUN_COLUMN, "_held_out AS weight")
    return train_df.filter("weight > 0"), test_df.filter("weight > 0")


def _evaluate_held_out_folds(
    test_df: DataFrame,
    fold_models: Mapping[int, SegmentModel],
    full_model: SegmentModel,
) -> dict[int, tuple[int, float]]:
    """Return the test cost and adjusted Rand index against ``full_model`` for each non-empty fold with a fitted model."""
    assigned_df = with_nearest_cluster(test_df, fold_models).filter(
        "cluster_id IS NOT NULL"
    )
    assigned_df = assigned_df.withColumnsRenamed(
        {"cluster_id": "refit_id", "distance": "refit_distance"}
    )
    contingency_df = materialize(
        assign(assigned_df.withColumnRenamed(RUN_COLUMN, "fold"), full_model)
        .groupBy("fold", "refit_id", "cluster_id")
        .agg(
            expr("sum(weight) AS members"), expr("sum(weight * refit_distance) AS cost")
        )
    )
    costs = dict(contingency_df.groupBy("fold").sum("cost").collect())
    agreement_rows = label_agreement(
        contingency_df, "refit_id", "cluster_id", ["fold"], "members"
    ).collect()
    return {
        row["fold"]: (costs[row["fold"]], row["adjusted_rand"])
        for row in agreement_rows
    }


def _compute_mode_frequencies(
    assigned_df: DataFrame, model: SegmentModel
) -> list[dict]:
    """Return each non-empty cluster's mode and the within-cluster relative frequency of its values, sorted by id."""
    cluster_position = array_position(
        nested_literal(model.cluster_ids, "array<bigint>"), col("cluster_id")
    )
    cluster_mode = element_at(
        nested_literal(model.modes, "array<array<string>>"),
        cluster_position.cast("int"),
    )
    frequency_exprs = (
        expr(f"sum(IF({quoted(name)} = _mode[{i}], weight, 0)) / sum(weight)")
        for i, name in enumerate(model.features)
    )
    frequency_rows = (
        assigned_df.withColumn("_mode", cluster_mode)
        .groupBy("cluster_id")
        .agg(array(*frequency_exprs))
        .collect()
    )
    modes = dict(zip(model.cluster_ids, model.modes))
    return [
        {"id": cluster_id, "mode": modes[cluster_id], "shares": frequencies}
        for cluster_id, frequencies in sorted(frequency_rows)
    ]
