"""Per-feature cluster composition, computed from weighted feature combinations with cluster labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from retentia.functions.numbers import percent, window_total
from retentia.operators.frequencies import value_counts
from retentia.operators.kmodes.model import SegmentModel
from retentia.operators.ordering import most_frequent, with_rank
from retentia.runtime import materialize


def purity(points_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute the top category, its share and the entropy for each cluster and feature.

    ``mode_holds`` is true if the stored mode still has the highest count, including ties.
    """
    modes_df = broadcast(model.to_long_table(points_df.sparkSession))
    entropy_sql = "IF(count(*) = 1, 0, log2(sum(contracts)) - sum(contracts * log2(contracts)) / sum(contracts))"
    return (
        _category_counts(points_df, model.features)
        .join(modes_df, ["cluster_id", "feature"])
        .groupBy("cluster_id", "feature")
        .agg(
            most_frequent("category", "contracts").alias("top_category"),
            expr("max(contracts) / sum(contracts) AS purity"),
            expr(f"{entropy_sql} AS entropy_bits"),
            expr(
                "max(IF(category = stored_value, contracts, 0)) = max(contracts) AS mode_holds"
            ),
        )
    )


def rank_categories_by_lift(points_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the categories in each cluster by lift: their share of the cluster divided by their overall share."""
    counts_df = materialize(_category_counts(points_df, features))
    sizes_df = (
        counts_df.filter(col("feature") == features[0])
        .groupBy("cluster_id")
        .agg(F.sum("contracts").alias("members"))
    )
    joined_df = counts_df.join(
        broadcast(sizes_df.withColumn("everyone", window_total("members"))),
        "cluster_id",
    )
    with_totals_df = joined_df.withColumn(
        "in_base", window_total("contracts", "feature", "category")
    )
    # A decimal scale of 25 distinguishes any two ratios of counts up to a trillion; doubles lack the precision.
    exact_lift = expr(
        "CAST(contracts AS decimal(38, 25)) / CAST(in_base AS decimal(13, 0))"
    )
    ranked_df = with_rank(
        with_totals_df,
        ["cluster_id"],
        [exact_lift.desc(), "feature", "category"],
        "trait_rank",
    )
    share_pct = percent("contracts", "members")
    base_pct = percent("in_base", "everyone")
    return ranked_df.select(
        *counts_df.columns,
        share_pct.alias("share_pct"),
        base_pct.alias("base_pct"),
        (share_pct / base_pct).alias("lift"),
        col("trait_rank").cast("int"),
    )


def proposed_modes(votes: DataFrame, model: SegmentModel) -> DataFrame:
    """Compare the stored mode with the category that has the most ``votes``, per cluster and feature."""
    top_categories_df = votes.groupBy("cluster_id", "feature").agg(
        most_frequent("category", "votes").alias("winner"),
        F.max("votes").alias("won"),
        F.sum("votes").alias("ballots"),
    )
    return (
        model.to_long_table(votes.sparkSession)
        .join(top_categories_df, ["cluster_id", "feature"], "left")
        .selectExpr(
            "cluster_id",
            "feature",
            "stored_value",
            "coalesce(winner, stored_value) AS proposed_value",
            "coalesce(won, 0) AS votes",
            "coalesce(ballots, 0) AS total_votes",
            "coalesce(winner != stored_value, false) AS changed",
        )
    )


def _category_counts(points_df: DataFrame, features: Sequence[str]) -> DataFrame:
    counts_df = value_counts(points_df, features, ["cluster_id"], "weight")
    return counts_df.withColumnsRenamed(
        {"column_name": "feature", "weight": "contracts"}
    )
