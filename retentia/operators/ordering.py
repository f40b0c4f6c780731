"""Running totals, ranks and top-N rows over groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from retentia.functions.numbers import null_to_zero, window_total, sum_columns
from retentia.runtime import is_single_partition, materialize

_RANGE_PARTITION_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_through`` (inclusive running sum) and ``<name>_total`` (group total) for each value column.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly,
    and the running sums within each partition are offset by the totals of the preceding partitions.
    The partitions are materialized so both steps see the same boundaries. Group columns must not be null.
    """
    materialized_df = materialize(df)
    if is_single_partition(materialized_df):
        return _with_group_totals(
            _with_running_sums(materialized_df, group_cols, order_by, value_cols),
            group_cols,
            value_cols,
        )

    # Break ties by source partition id, so that rows with the same sort key can span several range partitions.
    ranged_df = materialized_df.withColumn(
        _RANGE_PARTITION_COLUMN, spark_partition_id()
    ).repartitionByRange(*group_cols, *order_by, _RANGE_PARTITION_COLUMN)
    partitioned_df = materialize(
        ranged_df.withColumn(_RANGE_PARTITION_COLUMN, spark_partition_id())
    )
    keys = [*group_cols, _RANGE_PARTITION_COLUMN]
    num_partitions = partitioned_df.rdd.getNumPartitions() or 1
    partial_sums_df = _with_running_sums(
        partitioned_df.repartitionById(num_partitions, _RANGE_PARTITION_COLUMN),
        keys,
        order_by,
        value_cols,
    )
    offsets_df = _compute_partition_offsets(
        partitioned_df, group_cols, value_cols
    ).repartitionById(num_partitions, _RANGE_PARTITION_COLUMN)
    running_totals = {
        f"{name}_through": expr(f"{name}_through + _before.{name}")
        for name in value_cols
    }
    return (
        partial_sums_df.join(offsets_df, keys)
        .withColumns(running_totals)
        .drop(_RANGE_PARTITION_COLUMN, "_before")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, regardless of group size."""
    numbered_df = with_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_by, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_through", output_col).drop(
        "_row", "_row_total"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def most_frequent(category_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the category with the highest count, breaking ties by smallest value."""
    return expr(f"min(struct(-{count_col}, {category_col})).{category_col}")


def _compute_partition_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each group and partition, return the group totals and, in ``_before``, the sums over preceding partitions."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_RANGE_PARTITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(
            null_to_zero(F.sum(name).over(preceding_window)).alias(name)
            for name in value_cols
        )
    )
    partition_totals_df = partitioned_df.groupBy(
        *group_cols, _RANGE_PARTITION_COLUMN
    ).agg(*sum_columns(*value_cols))
    return (
        _with_group_totals(partition_totals_df, group_cols, value_cols)
        .withColumn("_before", offsets)
        .drop(*value_cols)
    )


def _with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            f"{name}_through": null_to_zero(F.sum(name).over(running_window))
            for name in value_cols
        }
    )


def _with_group_totals(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {f"{name}_total": window_total(name, *group_cols) for name in value_cols}
    )
