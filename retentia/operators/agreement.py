"""Agreement metrics between two labelings of the same rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    grouping_id,
    lit,
    posexplode,
    struct,
)

from retentia.functions.columns import column
from retentia.functions.numbers import percent
from retentia.operators.joins import combine_summaries, union_tables
from retentia.operators.kmodes.model import SegmentModel, assign
from retentia.runtime import materialize


def label_agreement(
    df: DataFrame,
    first_col: str,
    second_col: str,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the row count, adjusted Rand index (Hubert and Arabie 1985) and label match percentage per group.

    Pair counts are derived from the contingency table as doubles, because their products overflow
    64-bit integers at a few hundred thousand rows.
    """
    labels = [col(first_col).alias("first"), col(second_col).alias("second")]
    contingency = df.groupBy(*group_cols, *labels).agg(
        F.sum(weight_col or lit(1)).alias("members")
    )
    grouping_sets = [
        [*group_cols, "first", "second"],
        [*group_cols, "first"],
        [*group_cols, "second"],
    ]
    marginals = contingency.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping_id().alias("level"), F.sum("members").alias("n")
    )
    totals = marginals.groupBy(*group_cols).agg(
        expr("sum(IF(level = 0, n, 0)) AS contracts"),
        expr("sum(IF(level = 0 AND first <=> second, n, 0)) AS equal"),
        *(
            expr(f"sum(IF(level = {level}, n * (n - 1D) / 2, 0)) AS {name}")
            for level, name in enumerate(("in_both", "in_first", "in_second"))
        ),
    )
    expected_index = (
        "in_first * try_divide(in_second, contracts * (contracts - 1D) / 2)"
    )
    ari = expr(
        f"coalesce(try_divide(in_both - {expected_index}, (in_first + in_second) / 2 - {expected_index}), 1)"
    )
    return totals.select(
        *group_cols,
        "contracts",
        ari.alias("adjusted_rand"),
        percent("equal", "contracts").alias("consistency_pct"),
    )


def model_agreement(assignments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``label_agreement`` between each model version and every later version.

    ``assignments`` must have one row per weighted combination of ``features`` and ``model_version``.
    Combinations with the same sequence of labels across versions are aggregated before versions are paired.
    """
    labels = array_sort(collect_list(struct("model_version", "cluster_id"))).alias(
        "labels"
    )
    labelled = assignments.groupBy(*map(column, features), "weight").agg(labels)
    aggregated = labelled.groupBy("labels").agg(F.sum("weight").alias("weight"))
    version_pairs = aggregated.select(
        "*", posexplode("labels").alias("place", "own")
    ).selectExpr(
        "weight",
        "own.model_version AS older_version",
        "own.cluster_id AS older",
        "inline(slice(labels, place + 2, size(labels))) AS (newer_version, newer)",
    )
    return label_agreement(
        version_pairs, "older", "newer", ["older_version", "newer_version"], "weight"
    )


def compare_model_assignments(
    clustered: DataFrame, models: Mapping[str, SegmentModel]
) -> DataFrame:
    """Compare each model's assignments with the existing ``cluster_id`` and compute its clustering cost."""
    features = dict.fromkeys(
        name for model in models.values() for name in model.features
    )
    counts = clustered.groupBy(
        col("cluster_id").alias("stored_id"), *map(column, features)
    ).count()
    combinations = materialize(counts)
    assignments = union_tables(
        assign(combinations, model).withColumn("model", lit(name))
        for name, model in models.items()
    )
    losses = assignments.groupBy("model").agg(
        expr("sum(IF(cluster_id <=> stored_id, 0, count)) AS changed_rows"),
        expr("sum(count * distance) AS cost"),
    )
    agreements = label_agreement(
        assignments, "stored_id", "cluster_id", ["model"], "count"
    )
    metrics = combine_summaries(agreements, losses, keys=["model"])
    return metrics.select(
        "model", "contracts", "changed_rows", "cost", "adjusted_rand", "consistency_pct"
    )
