"""Jobs that derive features and estimates for each contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from retentia.operators import enrichment, summaries
from retentia.operators.contract_views import filter_valid_contracts
from retentia.operators.features import (
    BAND_COLUMNS,
    EXTRACT_RULES,
    with_extract_features,
)
from retentia.operators.profiling import null_audit
from retentia.plans.segmentation import build_model_rows
from retentia.runtime import run_concurrently, store
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.outputs import get_job_outputs
from retentia.vocabulary import ADDON_FLAGS, SEGMENT_FEATURES, SEGMENT_MEASURES


def contract_features(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Derive tenure, speed, region, client type and the four band columns using the extract rules."""
    features = _build_extract_features(Catalog(spark, inputs))
    return features.select(
        "contract_id",
        "tenure_months",
        "speed_number",
        "region",
        "client_type",
        *BAND_COLUMNS
    )


def clustering_features(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Derive the ten features shared by training and scoring, along with their underlying measures."""
    return build_model_rows(Catalog(spark, inputs)).select(
        "contract_id", *SEGMENT_FEATURES, *SEGMENT_MEASURES
    )


def addon_flags(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Infer each contract's add-on service flags heuristically."""
    return enrichment.with_addon_flags(
        _build_extract_features(Catalog(spark, inputs))
    ).select("contract_id", *ADDON_FLAGS)


def loyalty_and_billing(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Estimate loyalty and billing method by comparing each contract with global fee statistics."""
    view, fee_stats = _load_view_and_fee_statistics(Catalog(spark, inputs))
    return enrichment.with_loyalty_and_billing(view, fee_stats).select(
        "contract_id",
        "contract_value",
        lit(fee_stats.median).cast("double").alias("value_median"),
        lit(fee_stats.p70).cast("double").alias("value_p70"),
        "loyal",
        "billing_method",
    )


def customer_estimates(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Estimate each customer's age, credit score and income."""
    return _build_enriched_contracts(Catalog(spark, inputs)).select(
        "contract_id", "age", "credit_score", "income"
    )


def enriched_features(
    spark: SparkSession, inputs: InputsLike, *, output_dir: str | None = None
) -> DataFrame:
    """Add all estimates and return the valid rows for analysis, reporting rows dropped per filter and null counts.

    Fee statistics are computed over the full contract base, before the validity filters are applied.
    """
    outputs = get_job_outputs(spark, inputs, "enriched_features", output_dir)
    enriched = _build_enriched_contracts(Catalog(spark, inputs))
    available_columns = [
        name for name in enrichment.ANALYSIS_COLUMNS if name in enriched.columns
    ]
    unfiltered_df = store(enriched.select(available_columns))
    analysis_df = enrichment.select_analysis_columns(
        enrichment.filter_valid_rows(unfiltered_df)
    )
    report_tasks = [
        lambda: outputs.report(
            "validity_funnel", enrichment.validity_funnel(unfiltered_df)
        ),
        lambda: outputs.report("enriched_nulls", null_audit(analysis_df)),
    ]
    run_concurrently(spark, report_tasks)
    return analysis_df


def value_tenure_tiers(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count contracts by value tier and tenure tier."""
    catalog = Catalog(spark, inputs)
    return summaries.summarize_tiers(
        filter_valid_contracts(catalog.table("contracts")), catalog.as_of
    )


def _build_extract_features(catalog: Catalog) -> DataFrame:
    return with_extract_features(
        filter_valid_contracts(catalog.table("contracts")), catalog.as_of
    )


def _load_view_and_fee_statistics(
    catalog: Catalog,
) -> tuple[DataFrame, enrichment.FeeStatistics]:
    """Build the contract view and compute the fee statistics concurrently.

    The view has exactly the same fees as the valid contracts, so the statistics can skip its joins.
    """
    contracts = filter_valid_contracts(catalog.table("contracts"))
    tasks = [
        lambda: build_model_rows(catalog, EXTRACT_RULES),
        lambda: enrichment.compute_fee_statistics(contracts),
    ]
    return tuple(run_concurrently(catalog.spark, tasks))


def _build_enriched_contracts(catalog: Catalog) -> DataFrame:
    view, fee_stats = _load_view_and_fee_statistics(catalog)
    return enrichment.enrich(view, catalog.as_of, fee_stats)
