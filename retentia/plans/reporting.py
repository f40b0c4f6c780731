"""Jobs that build business reports on the segments."""

from pyspark.sql import DataFrame, SparkSession

from retentia.operators import cluster_composition, cluster_reports, summaries
from retentia.operators.churn.predictors import CHURN_FEATURES
from retentia.operators.cluster_reports import compute_cluster_stats
from retentia.plans.segmentation import Segmentation, build_model_rows
from retentia.sources.catalog import Catalog, InputsLike


def cluster_distribution(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return each segment's contract count and percentage of all contracts."""
    return compute_cluster_stats(Segmentation(spark, inputs).contracts()).select(
        "cluster_id", "contracts", "share_pct"
    )


def cluster_profile(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Profile each segment: size, fee, tenure, churn, support load, region, speed and an estimated score."""
    return cluster_reports.build_cluster_profiles(
        compute_cluster_stats(
            Segmentation(spark, inputs).contracts(), with_fee_spread=True
        )
    )


def cluster_business_metrics(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Report each segment's fee statistics, churn rate and support quality."""
    stats = compute_cluster_stats(
        Segmentation(spark, inputs).contracts(), with_fee_spread=True
    )
    return cluster_reports.business_metrics(stats)


def cluster_comparison(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compare the segments side by side, formatted for business users."""
    segmentation = Segmentation(spark, inputs)
    return cluster_reports.build_comparison_report(
        compute_cluster_stats(segmentation.contracts()), segmentation.personas
    )


def risk_distribution(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Count the contracts at each persona risk level."""
    segmentation = Segmentation(spark, inputs)
    return cluster_reports.risk_distribution(
        compute_cluster_stats(segmentation.contracts()), segmentation.personas
    )


def region_crosstab(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Cross-tabulate segments by region (capital vs. interior)."""
    return cluster_reports.region_shares(
        compute_cluster_stats(Segmentation(spark, inputs).contracts())
    )


def top_clusters(
    spark: SparkSession, inputs: InputsLike, *, places: int = 3
) -> DataFrame:
    """Return the top segments by mean fee and by churn rate."""
    segmentation = Segmentation(spark, inputs)
    return cluster_reports.top_clusters(
        compute_cluster_stats(segmentation.contracts()), segmentation.personas, places
    )


def cluster_traits(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute category frequencies per segment and rank the categories by lift over the full contract base."""
    segmentation = Segmentation(spark, inputs)
    return cluster_composition.rank_categories_by_lift(
        segmentation.points(), segmentation.model.features
    )


def churn_by_category(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Summarize contract churn by feature and category."""
    return summaries.summarize_churn_by_category(
        build_model_rows(Catalog(spark, inputs)), CHURN_FEATURES
    )


def promotion_results_by_cluster(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compare each promotion's results with the no-promotion baseline in the same segment."""
    return summaries.summarize_promotions(Segmentation(spark, inputs).contracts())
