"""Evaluation metrics for churn classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from retentia.operators.ordering import with_running_totals
from retentia.settings import MIN_AUC, MIN_PRECISION, MIN_RECALL


def classification_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact ROC AUC per group, plus precision and recall at ``threshold`` (inclusive).

    Rows are weighted by ``weight_col`` if given. AUC is computed from ranks, with ties counting as
    half, which avoids a pairwise join. A group is marked ``degraded`` if any non-null metric
    falls below its minimum.
    """
    counts = predictions.groupBy(*group_cols, "churn_probability").agg(
        expr(f"sum(IF(churned, {weight_col or 1}, 0)) AS lost"),
        expr(f"sum(IF(churned, 0, {weight_col or 1})) AS kept"),
    )
    is_flagged = f"churn_probability >= {threshold}D"
    totals = (
        with_running_totals(counts, group_cols, ["churn_probability"], ["kept"])
        .groupBy(*group_cols)
        .agg(
            expr("sum(lost + kept) AS test_rows"),
            expr("sum(lost) AS churned_rows"),
            expr(
                "try_divide(sum(lost * (kept_through - kept / 2)), double(sum(lost)) * sum(kept)) AS auc"
            ),
            expr(f"sum(IF({is_flagged}, lost + kept, 0)) AS flagged_rows"),
            expr(f"sum(IF({is_flagged}, lost, 0)) AS caught_rows"),
        )
    )
    metrics = totals.selectExpr(
        "*",
        "try_divide(caught_rows, flagged_rows) AS test_precision",
        "try_divide(caught_rows, churned_rows) AS test_recall",
    )
    is_degraded = f"auc < {MIN_AUC} OR test_precision < {MIN_PRECISION} OR test_recall < {MIN_RECALL}"
    return metrics.withColumn("degraded", expr(f"coalesce({is_degraded}, false)"))
