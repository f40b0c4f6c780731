"""Jobs that evaluate segment separation, purity and stability."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from retentia.errors import SourceError
from retentia.operators import (
    agreement,
    cluster_composition,
    cluster_reports,
    silhouette,
)
from retentia.operators.kmodes import validation
from retentia.operators.kmodes.fitting import materialize_combinations
from retentia.operators.kmodes.model import assign, assign_under_each
from retentia.plans.segmentation import Segmentation
from retentia.plans.training import CLUSTERED_CONTRACTS_TABLE, train_segments
from retentia.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    materialize,
    store,
)
from retentia.settings import MAX_CLUSTERS, MIN_SILHOUETTE, require
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.csv_tables import load_csv
from retentia.sources.model_store import load_current_model, load_previous_model
from retentia.sources.outputs import OutputStore, get_job_outputs
from retentia.vocabulary import SEGMENT_FEATURES, SEGMENT_MEASURES

# Ratings and the threshold a metric must exceed for each, best first. Anything else gets LOW_RATING.
QUALITY_THRESHOLDS = {"BOA": MIN_SILHOUETTE, "MODERADA": 0.1}
STABILITY_THRESHOLDS = {"ALTA": 90, "MODERADA": 70}
LOW_RATING = "BAIXA"

_LABEL_CHECK_SCHEMA = """model string, contracts bigint, changed_rows bigint, cost bigint, adjusted_rand double,
    consistency_pct double, stability_verdict string"""


def evaluation_report(
    spark: SparkSession, inputs: InputsLike, *, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the current model's separation and agreement with the previous version, and write the segment reports.

    The silhouette score is an estimate; all other metrics and the reports are exact.
    """
    segmentation = Segmentation(spark, inputs, model_required=True)
    model = segmentation.model
    required_columns = dict.fromkeys(
        ("cluster_id", *model.features, *SEGMENT_FEATURES, *SEGMENT_MEASURES)
    )
    contracts = store(segmentation.contracts().select(*required_columns))
    if contracts.isEmpty():
        raise SourceError("There are no contracts with an id to evaluate the model on.")
    combinations = materialize_combinations(contracts, model.features)
    outputs = get_job_outputs(spark, inputs, "evaluation_report", output_dir)
    assignments = assign_under_each(
        combinations, [load_previous_model(segmentation.catalog, model), model]
    )

    tasks = [
        lambda: silhouette.estimate_euclidean_silhouette(
            assign(combinations, model), model.features
        ).collect(),
        lambda: agreement.model_agreement(assignments, model.features).first(),
        partial(_write_reports, outputs, contracts, segmentation.personas),
    ]
    cluster_silhouettes, stability, _ = run_concurrently(spark, tasks)
    metrics = {
        "model_version string": model.version,
        "contracts bigint": stability["contracts"],
        "clusters bigint": len(cluster_silhouettes),
        "silhouette double": cluster_silhouettes[0]["overall_silhouette"],
        "adjusted_rand double": stability["adjusted_rand"],
        "consistency_pct double": stability["consistency_pct"],
    }
    return create_local_dataframe(
        spark, [metrics.values()], ", ".join(metrics)
    ).withColumns(
        {
            "quality_verdict": _rating_label("silhouette", QUALITY_THRESHOLDS),
            "stability_verdict": _rating_label("consistency_pct", STABILITY_THRESHOLDS),
        }
    )


def stored_label_check(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    clustered_dir: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Rescore the saved training rows from their stored features and compare the predictions with their stored labels.

    ``clustered_dir`` and ``inputs.model_dir`` point to the output of an earlier ``train_segments`` run.
    If neither is given, training runs first. Rows are checked against that ``trained`` model and
    against the ``served`` model from the ``segment_modes`` table, if there is one.
    """
    resolved_inputs = Catalog(spark, inputs).inputs
    require(
        bool(clustered_dir) == bool(resolved_inputs.model_dir),
        "Give both clustered_dir and model_dir, or neither.",
    )
    if not clustered_dir:
        outputs = get_job_outputs(spark, inputs, "stored_label_check", output_dir)
        if train_segments(spark, inputs, output_dir=outputs.folder).isEmpty():
            return create_local_dataframe(spark, [], _LABEL_CHECK_SCHEMA)
        clustered_dir = outputs.path(CLUSTERED_CONTRACTS_TABLE)
        resolved_inputs = replace(
            resolved_inputs, model_dir=outputs.path("models"), model_version=None
        )
    models = {
        "trained": load_current_model(Catalog(spark, resolved_inputs), required=True),
        "served": load_current_model(
            Catalog(spark, replace(resolved_inputs, model_dir=None, model_version=None))
        ),
    }
    comparison = agreement.compare_model_assignments(
        load_csv(spark, clustered_dir), models
    )
    return comparison.withColumn(
        "stability_verdict", _rating_label("consistency_pct", STABILITY_THRESHOLDS)
    )


def silhouette_euclidean(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute the exact silhouette score using Euclidean distance on label-encoded features."""
    segmentation = Segmentation(spark, inputs)
    return silhouette.euclidean_silhouette(
        materialize(segmentation.points()), segmentation.model.features
    )


def silhouette_estimate(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Estimate the Euclidean silhouette score in time linear in the number of contracts."""
    segmentation = Segmentation(spark, inputs)
    return silhouette.estimate_euclidean_silhouette(
        materialize(segmentation.points()), segmentation.model.features
    )


def silhouette_mismatch(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute the exact silhouette score using the k-modes mismatch (Hamming) distance."""
    segmentation = Segmentation(spark, inputs)
    return silhouette.mismatch_silhouette(
        materialize(segmentation.points()), segmentation.model.features
    )


def cluster_purity(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute each segment's purity per feature and check whether its stored mode still matches the data."""
    segmentation = Segmentation(spark, inputs)
    return cluster_composition.purity(segmentation.points(), segmentation.model)


def kmodes_frequency_distance(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count the contracts that would be reassigned if matches were weighted by their frequency in the segment."""
    segmentation = Segmentation(spark, inputs)
    return validation.count_frequency_reassignments(
        materialize(segmentation.combinations()), segmentation.model
    )


def model_agreement(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute pairwise agreement between stored model versions on the current contracts."""
    segmentation = Segmentation(spark, inputs)
    assignments = segmentation.over_all_versions(
        partial(assign_under_each, segmentation.combinations())
    )
    return agreement.model_agreement(assignments, segmentation.model.features)


def unclassifiable_rate(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compare the stored models by cost and by the share of contracts with no unambiguous cluster assignment."""
    segmentation = Segmentation(spark, inputs)
    return segmentation.over_all_versions(
        partial(validation.unclassifiable_rates, segmentation.combinations())
    )


def _rating_label(metric_column: str, thresholds: dict[str, float]) -> Column:
    cases = (
        when(col(metric_column) > threshold, rating)
        for rating, threshold in thresholds.items()
    )
    return coalesce(*cases, lit(LOW_RATING))


def _write_reports(
    outputs: OutputStore, contracts: DataFrame, personas: DataFrame
) -> None:
    stats = cluster_reports.compute_cluster_stats(contracts, with_fee_spread=True)
    stats_rows = sorted(
        collect_bounded(stats, MAX_CLUSTERS, "cluster figures"),
        key=lambda row: row["cluster_id"],
    )
    local_stats = create_local_dataframe(outputs.spark, stats_rows, stats.schema)
    metrics = cluster_reports.business_metrics(local_stats)
    reports = {
        "cluster_profiles": cluster_reports.with_personas(
            cluster_reports.build_cluster_profiles(local_stats), personas
        ),
        "cluster_comparison": cluster_reports.build_comparison_report(
            local_stats, personas
        ),
        "value_by_cluster": metrics.select(
            "cluster_id", "value_mean", "value_median", "value_std"
        ),
        "churn_by_cluster": metrics.select("cluster_id", "churn_pct"),
        "support_by_cluster": metrics.select(
            "cluster_id", "tickets_mean", "negative_mean", "resolved_mean"
        ),
        "region_by_cluster": cluster_reports.region_shares(local_stats),
        "risk_distribution": cluster_reports.risk_distribution(
            local_stats, personas
        ).orderBy("risk"),
        "top_clusters": cluster_reports.top_clusters(local_stats, personas).orderBy(
            "ranking", "place"
        ),
    }
    profiles, *_ = run_concurrently(
        outputs.spark, (partial(outputs.report, *report) for report in reports.items())
    )
    outputs.report_text(
        "cluster_profiles.txt", cluster_reports.format_profiles(profiles)
    )
