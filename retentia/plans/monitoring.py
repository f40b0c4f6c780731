"""Jobs that monitor data drift and migration between segments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from retentia.functions.dates import elapsed_seconds, month_starts, period_start
from retentia.operators import behaviour_drift, drift, history
from retentia.operators.cluster_reports import deduplicate_by_contract
from retentia.operators.joins import union_tables
from retentia.operators.requests import parse_requests
from retentia.plans.segmentation import Segmentation, build_model_rows
from retentia.runtime import create_local_dataframe, materialize
from retentia.settings import (
    DRIFT_SIGNIFICANCE,
    RECENT_MONTHS,
    SNAPSHOT_MONTHS,
    require,
)
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.outputs import get_job_outputs
from retentia.vocabulary import SEGMENT_FEATURES


def ks_drift(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    recent_months: int = RECENT_MONTHS,
    alpha: float = DRIFT_SIGNIFICANCE
) -> DataFrame:
    """Run Kolmogorov-Smirnov tests of recent vs. older rows on fee, due day, resolution time and ticket opening time."""
    catalog = Catalog(spark, inputs)
    cutoff = period_start(catalog.as_of, recent_months)
    contracts = catalog.table("contracts").select(
        (col("creation_date") >= cutoff).alias("is_new"), "contract_value", "due_day"
    )
    tickets = catalog.table("tickets").select(
        (col("opening_date") >= cutoff).alias("is_new"),
        elapsed_seconds(col("opening_date"), col("closing_date")).alias(
            "resolution_seconds"
        ),
        expr("60 * hour(opening_date) + minute(opening_date) AS opening_minute"),
    )
    samples = [
        df.unpivot("is_new", None, "metric", "value") for df in (contracts, tickets)
    ]
    all_metrics = create_local_dataframe(
        spark, zip(contracts.columns[1:] + tickets.columns[1:]), "metric string"
    )
    return drift.ks_test(union_tables([*samples, all_metrics]), ["metric"], alpha)


def ks_drift_by_cluster(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    recent_months: int = RECENT_MONTHS,
    alpha: float = DRIFT_SIGNIFICANCE
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per segment on the fees of recent vs. older contracts."""
    segmentation = Segmentation(spark, inputs)
    is_new = col("creation_date") >= period_start(
        segmentation.catalog.as_of, recent_months
    )
    samples = segmentation.contracts().withColumns(
        {"is_new": is_new, "value": col("contract_value")}
    )
    return drift.ks_test(samples, ["cluster_id"], alpha)


def category_drift(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compare category distributions between deduplicated online scoring requests and the contract base."""
    catalog = Catalog(spark, inputs)
    requests = parse_requests(
        catalog.table("score_requests").drop("received_at"), SEGMENT_FEATURES
    ).distinct()
    return drift.category_drift(build_model_rows(catalog), requests, SEGMENT_FEATURES)


def cluster_evolution(
    spark: SparkSession, inputs: InputsLike, *, months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Track monthly size and churn per segment, and flag when the segment distribution warrants retraining."""
    segmentation = Segmentation(spark, inputs)
    return history.compute_cluster_evolution(
        _build_timeline(segmentation.catalog, months).snapshots(),
        segmentation.standard_model(),
    )


def cluster_migration(
    spark: SparkSession, inputs: InputsLike, *, months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Count month-over-month contract transitions between each pair of segments."""
    segmentation = Segmentation(spark, inputs)
    return history.compute_migration_matrix(
        _build_timeline(segmentation.catalog, months).transitions(
            segmentation.standard_model()
        )
    )


def high_risk_migration_alerts(
    spark: SparkSession, inputs: InputsLike, *, months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """List the contracts that moved into a high-risk segment in each month."""
    segmentation = Segmentation(spark, inputs)
    transitions = _build_timeline(segmentation.catalog, months).transitions(
        segmentation.standard_model(), only_changes=True
    )
    return history.filter_high_risk_transitions(transitions, segmentation.personas)


def segment_behaviour_alerts(
    spark: SparkSession,
    inputs: InputsLike,
    *,
    periods: int = 6,
    output_dir: str | None = None
) -> DataFrame:
    """Track daily usage, late payments and complaints per segment over the last ``periods`` 30-day periods.

    An alert is reported when a period's mean deviates by more than 10% from the mean of all earlier periods.
    """
    require(periods >= 1, "periods must be at least 1.")
    segmentation = Segmentation(spark, inputs)
    catalog = segmentation.catalog
    outputs = get_job_outputs(spark, inputs, "segment_behaviour_alerts", output_dir)
    end = catalog.as_of.date()
    start = end - timedelta(periods * behaviour_drift.PERIOD_DAYS)
    sources = list(map(catalog.table, ("usage_records", "invoices", "tickets")))
    skewed_ids = behaviour_drift.find_skewed_contract_ids(*sources, start, end)
    observations = behaviour_drift.observations(*sources, start, end, skewed_ids)
    assignments = deduplicate_by_contract(segmentation.contracts())
    period_stats = materialize(
        behaviour_drift.behaviour_by_period(
            observations, assignments, start, skewed_ids
        )
    )
    outputs.report(
        "behaviour_alerts",
        period_stats.filter("alert").orderBy("period_start", "cluster_id", "measure"),
    )
    return period_stats


def _build_timeline(catalog: Catalog, months: int) -> history.ContractTimeline:
    return history.ContractTimeline(
        *catalog.sources(), month_starts(catalog.as_of, months)
    )
