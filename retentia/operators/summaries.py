"""Summary statistics for contracts and dashboard records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when

from retentia import vocabulary as words
from retentia.functions.dates import timestamp_literal
from retentia.functions.numbers import null_to_zero, percent, window_total
from retentia.operators.distribution import mean, quantile, value_distribution
from retentia.operators.features import has_churned, model_tenure_months
from retentia.operators.joins import salted_join
from retentia.runtime import materialize

# Box plot outlier fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def dataset_summary(contract_view_df: DataFrame) -> DataFrame:
    """Compute contract counts and fee and ticket statistics overall, by region and by churn status."""
    dimensions_sql = "stack(3, 'all', 'all', 'region', region, 'churn_status', churn_status) AS (dimension, category)"
    aggregates = [
        expr("count(*) AS members"),
        expr("sum(total_tickets) AS tickets"),
        expr("count_if(total_tickets > 0) AS callers"),
    ]
    stacked_df = contract_view_df.selectExpr(
        dimensions_sql, "contract_value", "total_tickets"
    )
    stats_df = (
        value_distribution(
            stacked_df, ["dimension", "category"], "contract_value", aggregates
        )
        .groupBy("dimension", "category")
        .agg(
            F.sum("members").alias("contracts"),
            mean().alias("value_mean"),
            quantile(0.5).alias("value_median"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
            expr("sum(tickets) / sum(members) AS mean_tickets"),
            F.sum("callers").alias("with_ticket"),
            percent(F.sum("callers"), F.sum("members")).alias("with_ticket_pct"),
        )
    )
    share_pct = percent("contracts", window_total("contracts", "dimension")).alias(
        "share_pct"
    )
    return stats_df.select(*stats_df.columns[:3], share_pct, *stats_df.columns[3:])


def summarize_tiers(contracts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count contracts and sum monthly fees by value tier and tenure tier."""
    grouped_by_tier = contracts_df.withColumn(
        "tenure", model_tenure_months(timestamp_literal(as_of))
    ).groupBy(
        words.VALUE_TIERS.label(col("contract_value"), words.MISSING).alias(
            "value_tier"
        ),
        words.TENURE_TIERS.label(col("tenure"), words.MISSING).alias("tenure_tier"),
    )
    tier_totals_df = grouped_by_tier.agg(
        count("*").alias("contracts"), F.sum("contract_value").alias("fees")
    )
    return tier_totals_df.withColumns(
        {
            "share_pct": percent("contracts", window_total("contracts")),
            "monthly_value": when(col("value_tier") != words.MISSING, col("fees")),
        }
    ).drop("fees")


def summarize_churn_by_category(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute contract, churn and ticket metrics for each category of each feature."""
    labeled_df = df.withColumn("left", has_churned())
    unpivoted_df = labeled_df.unpivot(
        ["left", "total_tickets"], list(features), "feature", "category"
    )
    return unpivoted_df.groupBy("feature", "category").agg(
        count("*").alias("contracts"),
        count_if("left").alias("churned"),
        percent(count_if("left"), count("*")).alias("churn_pct"),
        F.sum("total_tickets").alias("tickets"),
    )


def summarize_promotions(segmented_df: DataFrame) -> DataFrame:
    """Compute churn rate and retained fees per cluster and promotion, with the cluster's no-promotion churn baseline."""
    stats_df = materialize(
        segmented_df.groupBy(
            "cluster_id", col("current_promotion").alias("promotion")
        ).agg(
            count("*").alias("contracts"),
            percent(count_if(has_churned()), count("*")).alias("churn_pct"),
            null_to_zero(F.sum(when(~has_churned(), col("contract_value")))).alias(
                "retained_value"
            ),
        )
    )
    baseline_df = stats_df.filter("promotion IS NULL").selectExpr(
        "cluster_id", "churn_pct AS baseline_churn_pct"
    )
    return stats_df.filter("promotion IS NOT NULL").join(
        broadcast(baseline_df), "cluster_id", "left"
    )


def count_category_pairs(df: DataFrame, group_col: str, category_col: str) -> DataFrame:
    """Count rows per group and category for a grouped bar chart, excluding rows where either is missing."""
    return (
        df.dropna(subset=[group_col, category_col])
        .groupBy(group_col, category_col)
        .agg(count("*").alias("customers"))
    )


def compute_box_plot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count per group for a box plot."""
    distribution_df = value_distribution(
        df.dropna(subset=[group_col, value_col]), [group_col], value_col
    )
    quartiles_df = distribution_df.groupBy(group_col).agg(
        *(quantile(quartile / 4).alias(f"q{quartile}") for quartile in (1, 2, 3))
    )
    lower_fence = f"q1 - {IQR_MULTIPLIER} * (q3 - q1)"
    upper_fence = f"q3 + {IQR_MULTIPLIER} * (q3 - q1)"
    return (
        salted_join(distribution_df, quartiles_df, [group_col])
        .groupBy(group_col)
        .agg(
            F.sum("weight").alias("customers"),
            F.max("q1").alias(f"{value_col}_q1"),
            F.max("q2").alias(f"{value_col}_median"),
            F.max("q3").alias(f"{value_col}_q3"),
            expr(
                f"min(IF(value >= {lower_fence}, least(value, q1), q1)) AS whisker_low"
            ),
            expr(
                f"max(IF(value <= {upper_fence}, greatest(value, q3), q3)) AS whisker_high"
            ),
            expr(
                f"sum(IF(value < {lower_fence} OR value > {upper_fence}, weight, 0)) AS outliers"
            ),
        )
    )
