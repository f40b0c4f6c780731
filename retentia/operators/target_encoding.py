"""Leave-one-contract-out target encoding of categorical columns by churn rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
)

from retentia.functions.columns import column, quoted
from retentia.operators.frequencies import value_counts
from retentia.operators.joins import broadcast_or_salted_join, join_column_lookups
from retentia.operators.kmodes.model import cast_to_categories
from retentia.runtime import run_concurrently, materialize, store


def compute_leave_contract_out_rates(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``<column>_rate`` for each row: the churn rate among other contracts' rows in the same category.

    All rows of a contract are excluded together to prevent target leakage. A category that occurs
    in only one contract falls back to the overall churn rate of all other contracts.
    """
    labeled_df = store(
        cast_to_categories(df, columns).select(
            "contract_id", "churned", *map(quoted, columns)
        )
    )
    jobs = [
        labeled_df.agg(count("*"), count_if("churned")).first,
        lambda: _count_churn_by_category(labeled_df, columns, []),
        lambda: _count_churn_by_contract(labeled_df, columns),
    ]
    (
        (row_count, churn_count),
        category_counts_df,
        (enriched_df, contract_category_counts_df),
    ) = run_concurrently(df.sparkSession, jobs)
    global_counts = struct(lit(row_count).alias("seen"), lit(churn_count).alias("lost"))

    category_columns = {name: column(name) for name in columns}
    joined_df = join_column_lookups(
        enriched_df, category_counts_df, category_columns, "_all"
    )
    joined_df = join_column_lookups(
        joined_df,
        contract_category_counts_df,
        category_columns,
        "_own",
        ["contract_id"],
    )
    fallback_rate = _leave_out_rate(global_counts, col("contract"))
    rates = (
        coalesce(
            _leave_out_rate(column(f"{name}_all"), column(f"{name}_own")), fallback_rate
        ).alias(f"{name}_rate")
        for name in columns
    )
    return joined_df.select("contract_id", "churned", *rates)


def _churn_counts_struct(weight_sql: str) -> Column:
    return expr(
        f"struct(sum({weight_sql}) AS seen, sum(IF(churned, {weight_sql}, 0)) AS lost)"
    )


def _count_churn_by_category(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    counts_df = value_counts(df, columns, [*keys, "churned"])
    return materialize(
        counts_df.groupBy(*keys, "column_name", "category").agg(
            _churn_counts_struct("weight").alias("tally")
        )
    )


def _count_churn_by_contract(
    labeled_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with per-contract churn counts in ``contract``, and the counts per contract and category.

    Only multi-row contracts get counts here. Most contracts have a single row, and
    ``_leave_out_rate`` derives their counts from that row.
    """
    contract_counts_df = labeled_df.groupBy("contract_id").agg(
        _churn_counts_struct("1").alias("contract")
    )
    enriched_df = broadcast_or_salted_join(
        labeled_df,
        materialize(contract_counts_df.filter("contract.seen > 1")),
        ["contract_id"],
    )
    return enriched_df, _count_churn_by_category(
        enriched_df.filter("contract IS NOT NULL"), columns, ["contract_id"]
    )


def _leave_out_rate(total_counts: Column, contract_counts: Column) -> Column:
    excluded_churned = coalesce(contract_counts["lost"], col("churned").cast("int"))
    excluded_rows = coalesce(contract_counts["seen"], lit(1))
    return try_divide(
        total_counts["lost"] - excluded_churned, total_counts["seen"] - excluded_rows
    )
