"""Business reports on segmented contracts.

``compute_cluster_stats`` aggregates the contracts to one row per cluster in a single pass. The
reports are derived from that result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from retentia import vocabulary as words
from retentia.functions.columns import nested_literal
from retentia.functions.numbers import (
    clip,
    percent,
    round_half_even,
    window_total,
    sum_columns,
)
from retentia.functions.text import format_fixed_point, null_to_label
from retentia.operators.distribution import (
    quantile,
    standard_deviation,
    value_distribution,
)
from retentia.operators.features import has_churned
from retentia.operators.ordering import top_n_per_group

# Maps each mean column to its source column.
MEAN_SOURCE_COLUMNS = {
    "value_mean": "contract_value",
    "tenure_mean": "tenure_months",
    "speed_mean": "speed_number",
    "tickets_mean": "total_tickets",
    "negative_mean": "negative_tickets",
    "resolved_mean": "resolved_tickets",
}

# Heuristic cluster-level score and the range it is clipped to.
CLUSTER_SCORE_EXPR = "800 - 4 * churn_pct - 20 * tickets_mean + 2 * value_mean"
CLUSTER_SCORE_RANGE = (300, 900)


def with_personas(df: DataFrame, personas: DataFrame) -> DataFrame:
    """Add ``persona``, ``risk`` and ``recommended_action``, filling a missing persona or risk with a default."""
    defaults = {
        "persona": F.expr("coalesce(persona, 'Cluster ' || cluster_id)"),
        "risk": null_to_label("risk", words.NOT_AVAILABLE),
    }
    return df.join(personas, "cluster_id", "left").withColumns(defaults)


def deduplicate_by_contract(segmented_df: DataFrame) -> DataFrame:
    """Return one row per ``contract_id``, with its lowest ``cluster_id`` and its mean fee."""
    agg_exprs = F.min("cluster_id").alias("cluster_id"), avg("contract_value").alias(
        "contract_value"
    )
    return segmented_df.groupBy("contract_id").agg(*agg_exprs)


def compute_cluster_stats(
    segmented_df: DataFrame, with_fee_spread: bool = False
) -> DataFrame:
    """Compute each cluster's size, share, churn rate, region split and means, without rounding.

    ``with_fee_spread`` adds the exact median and the standard deviation of the fee.
    """
    additive_aggs = {
        "contracts": count("*"),
        "churned": count_if(has_churned()),
        "in_capital": count_if(col("region") == words.CAPITAL),
        **{
            f"{measure}_sum": F.sum(measure) for measure in MEAN_SOURCE_COLUMNS.values()
        },
        **{
            f"{measure}_count": count(measure)
            for measure in MEAN_SOURCE_COLUMNS.values()
        },
    }
    agg_exprs = [expr.alias(name) for name, expr in additive_aggs.items()]
    if with_fee_spread:
        fee_distribution_df = value_distribution(
            segmented_df, ["cluster_id"], "contract_value", agg_exprs
        )
        spread_exprs = [
            quantile(0.5).alias("value_median"),
            standard_deviation().alias("value_std"),
        ]
        totals_df = fee_distribution_df.groupBy("cluster_id").agg(
            *sum_columns(*additive_aggs), *spread_exprs
        )
    else:
        totals_df = segmented_df.groupBy("cluster_id").agg(*agg_exprs)
    return totals_df.withColumns(
        {
            "share_pct": percent("contracts", window_total("contracts")),
            "churn_pct": percent("churned", "contracts"),
            "main_region": when(
                F.expr("2 * in_capital >= contracts"), words.CAPITAL
            ).otherwise(words.INTERIOR),
            **{
                name: try_divide(f"{measure}_sum", f"{measure}_count")
                for name, measure in MEAN_SOURCE_COLUMNS.items()
            },
        }
    )


def build_cluster_profiles(stats_df: DataFrame) -> DataFrame:
    """Build a profile of each cluster with a heuristic score. Requires stats computed with ``with_fee_spread``."""
    score = col("score")
    quality = (
        when(score > 700, "Alto")
        .when(score > 500, "Médio")
        .when(score.isNotNull(), "Baixo")
    )
    return stats_df.select(
        "cluster_id",
        "contracts",
        "share_pct",
        "value_mean",
        "value_median",
        "tenure_mean",
        "churn_pct",
        "tickets_mean",
        "main_region",
        "speed_mean",
        clip(F.expr(CLUSTER_SCORE_EXPR), *CLUSTER_SCORE_RANGE).alias("score"),
    ).withColumn("score_quality", quality)


def business_metrics(stats_df: DataFrame) -> DataFrame:
    """Return fee, churn and support metrics to two decimals. Requires stats computed with ``with_fee_spread``."""
    metric_cols = (
        "value_mean",
        "value_median",
        "value_std",
        "churn_pct",
        "tickets_mean",
        "negative_mean",
        "resolved_mean",
    )
    return stats_df.select("cluster_id", *map(_round_two_decimals, metric_cols))


def region_shares(stats_df: DataFrame) -> DataFrame:
    """Return the percentage of each cluster's contracts in the capital and in the interior."""
    return stats_df.select(
        "cluster_id",
        percent("in_capital", "contracts").alias(f"{words.CAPITAL}_pct"),
        percent(F.expr("contracts - in_capital"), "contracts").alias(
            f"{words.INTERIOR}_pct"
        ),
    )


def build_comparison_report(stats_df: DataFrame, personas: DataFrame) -> DataFrame:
    """Build a cluster comparison table formatted for business readers."""
    return with_personas(stats_df, personas).select(
        "cluster_id",
        "persona",
        "risk",
        "contracts",
        format_fixed_point(col("share_pct"), 1, suffix="%").alias("share_text"),
        format_fixed_point(col("value_mean"), 2, prefix="R$ ").alias("value_text"),
        format_fixed_point(col("tenure_mean"), 1).alias("tenure_text"),
        format_fixed_point(col("churn_pct"), 1, suffix="%").alias("churn_text"),
        format_fixed_point(col("tickets_mean"), 1).alias("tickets_text"),
        "main_region",
    )


def risk_distribution(stats_df: DataFrame, personas: DataFrame) -> DataFrame:
    """Count contracts per risk level. Clusters without a persona count only toward the share's denominator."""
    labelled_df = stats_df.withColumn("everyone", window_total("contracts")).join(
        personas, "cluster_id"
    )
    share_pct = percent(F.sum("contracts"), F.max("everyone"))
    return labelled_df.groupBy("risk").agg(
        F.sum("contracts").alias("contracts"), share_pct.alias("share_pct")
    )


def top_clusters(stats_df: DataFrame, personas: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` clusters by mean fee and by churn rate, ranked on the rounded values."""
    rounded_df = stats_df.select(
        "cluster_id",
        _round_two_decimals("value_mean"),
        _round_two_decimals("churn_pct"),
    )
    rounded_df = rounded_df.withColumnsRenamed(
        {"value_mean": "value", "churn_pct": "churn"}
    )
    unpivoted_df = rounded_df.unpivot(
        "cluster_id", ["value", "churn"], "ranking", "metric_value"
    ).dropna()
    top_df = top_n_per_group(
        unpivoted_df, ["ranking"], [desc("metric_value"), "cluster_id"], top_n
    )
    return with_personas(top_df, personas).select(
        "ranking", "place", "cluster_id", "persona", "metric_value"
    )


def prediction_summary(scored_df: DataFrame) -> DataFrame:
    """Count the rows of a scoring run by cluster and by risk level."""
    counts_df = scored_df.groupBy("cluster_id", "persona", "risk").count()
    stack_sql = "stack(2, 'cluster', string(cluster_id), persona, 'risk', risk, NULL)"
    unpivoted_df = counts_df.selectExpr(
        f"{stack_sql} AS (dimension, category, persona)", "count"
    )
    totals_df = unpivoted_df.groupBy("dimension", "category", "persona").agg(
        F.sum("count").alias("contracts")
    )
    return totals_df.withColumn(
        "share_pct", percent("contracts", window_total("contracts", "dimension"))
    )


def fill_missing_clusters(
    counts_df: DataFrame, period_col: str, cluster_ids: Sequence[int]
) -> DataFrame:
    """Return one row per period and cluster in ``cluster_ids``, filling missing counts with 0."""
    metric_cols = [
        name for name in counts_df.columns if name not in (period_col, "cluster_id")
    ]
    metrics_by_cluster = map_from_entries(
        collect_list(struct("cluster_id", struct(*metric_cols)))
    )
    periods_df = counts_df.groupBy(period_col).agg(metrics_by_cluster.alias("present"))
    exploded_df = periods_df.withColumn(
        "cluster_id", explode(nested_literal(list(cluster_ids), "array<bigint>"))
    )
    fill_exprs = (
        f"coalesce(present[cluster_id].{name}, 0) AS {name}" for name in metric_cols
    )
    return exploded_df.selectExpr(period_col, "cluster_id", *fill_exprs)


def format_profiles(profiles: Sequence[Row]) -> str:
    """Format collected cluster profiles and their personas as one paragraph per cluster."""

    def format_number(value: float | None) -> str:
        return "unknown" if value is None else f"{value:.2f}"

    return "\n".join(
        f"Cluster {row.cluster_id}: {row.persona} (risk {row.risk})\n"
        f"  {row.contracts} contracts, {format_number(row.share_pct)}% of the base, mostly in {row.main_region}\n"
        f"  mean fee {format_number(row.value_mean)}, median fee {format_number(row.value_median)}, "
        f"mean tenure {format_number(row.tenure_mean)} months, mean speed {format_number(row.speed_mean)}\n"
        f"  churn {format_number(row.churn_pct)}%, {format_number(row.tickets_mean)} tickets per contract, score {format_number(row.score)}\n"
        for row in sorted(profiles, key=lambda row: row.cluster_id)
    )


def _round_two_decimals(name: str) -> Column:
    return round_half_even(col(name), 2).alias(name)
