"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from retentia.functions.columns import column, get_columns_by_type, quoted
from retentia.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
_BYTES_PER_FIELD = 16

# A key is hot if its row count, estimated from a sample, reaches this threshold.
HOT_KEY_ROWS = 5_000
HOT_KEY_SAMPLE = 0.002

# Hot keys are split until no split holds more than a quarter of an average task's rows.
SPLITS_PER_TASK = 4


def hot_keys(df: DataFrame, *keys: Column | str) -> list:
    """Return the composite key values, including null, with too many rows for one task, most frequent first.

    Only the key columns are read. The n-th most frequent value has at most 1/n of the rows, so only
    a few values per task can need splitting.
    """
    sample_counts = (
        df.select(_composite_key(keys).alias("key"))
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = sample_counts.filter(
        col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE
    ).orderBy(desc("count"))
    return [row["key"] for row in hot_key_counts.take(_max_splits(df))]


def split_by_hot_keys(
    df: DataFrame, key: str, hot: Sequence | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a ``hot`` key (see ``hot_keys``) and all other rows, including null keys."""
    if hot is None:
        hot = hot_keys(df, key)
    is_hot = column(key).isNotNull() & column(key).isin(
        [value for value in hot if value is not None]
    )
    return df.filter(is_hot), df.filter(~is_hot)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti join where ``df`` may be heavily skewed on ``keys``.

    Rows with a ``hot`` key (see ``hot_keys``) are salted by input partition, and the matching rows
    in ``other`` are replicated for each salt. The result never depends on which keys are hot.
    With no hot keys this is a plain join, which reuses the partitioning or bucketing of either side.
    Spark can still broadcast ``other`` if it is small enough.
    """
    if hot is None:
        hot = hot_keys(df, *keys)
    if not hot:
        return df.join(other, list(keys), how)
    df, other = _with_salt(df, other, _composite_key(keys), hot)
    return df.join(other, [*keys, "_salt"], how).drop("_salt")


def fan_out_join(
    df: DataFrame, records: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` (one row per key) and to ``records`` (many rows per key).

    Each key yields the Cartesian product of its rows in ``df`` and ``records``, which can be huge
    even when neither side is large. Such products are split into tiles by two-dimensional salting:
    each row of ``df`` is assigned to one grid row and replicated across the grid columns, and each
    record is assigned to one grid column and replicated across the grid rows.
    """
    tagged_keys = union_tables(
        [df.selectExpr(key, "1 AS own"), records.selectExpr(key, "1 AS partners")]
    )
    left_count, right_count = (
        greatest(count(side), lit(1)).cast("double") for side in ("own", "partners")
    )
    num_tiles = least(
        ceil(left_count * right_count / HOT_KEY_ROWS),
        lit(SPLITS_PER_TASK * _max_splits(df)),
    )
    num_grid_rows = least(ceil(sqrt(num_tiles * left_count / right_count)), num_tiles)
    grid_shape = num_grid_rows.alias("_line"), ceil(num_tiles / num_grid_rows).alias(
        "_column"
    )
    grids = materialize(
        tagged_keys.groupBy(key).agg(*grid_shape).filter("_line * _column > 1")
    )
    if grids.isEmpty():
        return df.join(lookup, key, "left").join(records, key, "left")

    def salt_by_grid(table: DataFrame, split_axis: str | None) -> DataFrame:
        salted = broadcast_or_salted_join(
            table.withColumn("_place", monotonically_increasing_id()), grids, [key]
        )
        for axis in ("_line", "_column"):
            axis_size = coalesce(axis, lit(1))
            hashed_salt = pmod(xxhash64("_place"), axis_size) + 1
            all_salts = explode(sequence(lit(1), axis_size))
            salted = salted.withColumn(
                axis, hashed_salt if axis == split_axis else all_salts
            )
        return salted.drop("_place")

    join_keys = [key, "_line", "_column"]
    joined = (
        salt_by_grid(df, "_line")
        .join(salt_by_grid(lookup, None), join_keys, "left")
        .join(salt_by_grid(records, "_column"), join_keys, "left")
    )
    return joined.drop("_line", "_column")


def broadcast_or_salted_join(
    df: DataFrame, materialized_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized or cached table, broadcasting it if it is small and using ``salted_join`` otherwise."""
    if is_broadcastable(materialized_df):
        return df.join(broadcast(materialized_df), list(keys), how)
    return salted_join(df, materialized_df, keys, how)


def join_column_lookups(
    df: DataFrame,
    lookup: DataFrame,
    categories: Mapping[str, Column],
    suffix: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Look up several columns in one long-format table and add each result as ``<column><suffix>``.

    ``lookup`` is a materialized table with ``column_name``, ``category``, any additional ``keys`` and
    one result column. ``categories`` maps each column name to the expression to look up. The sizes of
    the per-column lookups are estimated in one pass, and each is then joined as in ``broadcast_or_salted_join``.
    """
    (result_column,) = set(lookup.columns) - {"column_name", "category", *keys}
    filtered_lookup = lookup.filter(col("column_name").isin(list(categories)))
    bytes_by_column = dict(
        filtered_lookup.groupBy("column_name")
        .agg(F.sum(_estimate_row_bytes(lookup)))
        .collect()
    )
    joined, join_keys = df, ["_category", *keys]
    for name, category in categories.items():
        column_lookup = lookup.filter(col("column_name") == name)
        column_lookup = column_lookup.selectExpr(
            "category AS _category",
            *keys,
            f"{result_column} AS {quoted(name + suffix)}",
        )
        joined = joined.withColumn("_category", category)
        if bytes_by_column.get(name, 0) <= MAX_BROADCAST_BYTES:
            joined = joined.join(broadcast(column_lookup), join_keys, "left")
        else:
            joined = salted_join(
                joined, column_lookup, join_keys, hot=hot_keys(df, category, *keys)
            )
    return joined.drop("_category")


def is_broadcastable(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated size is within the broadcast threshold."""
    return (
        table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine summaries that populate different columns into one row, or one per ``keys``, without a join."""
    unioned = union_tables(summaries)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def _composite_key(keys: Sequence[Column | str]) -> Column:
    """Return a single key unchanged, or hash multiple keys as strings so that type width does not matter."""
    key_columns = [column(key) if isinstance(key, str) else key for key in keys]
    return (
        key_columns[0]
        if len(key_columns) == 1
        else xxhash64(*(key_column.cast("string") for key_column in key_columns))
    )


def _max_splits(df: DataFrame) -> int:
    return SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _with_salt(
    df: DataFrame, other: DataFrame, key: Column, hot: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Salt ``df`` by partition ID and replicate the rows of ``other`` for each salt.

    The partition ID is stable across task retries and, unlike a content hash, spreads exact duplicates.
    Less frequent keys get fewer salts, which limits the replication of ``other`` when many keys are hot.
    """
    max_salts, num_salts, rank = _max_splits(df), lit(1), 1
    while rank <= len(hot):
        tier_keys = [
            value for value in hot[rank - 1 : 4 * rank - 1] if value is not None
        ]
        num_salts, rank = (
            when(key.isin(tier_keys), max(max_salts // rank, 1)).otherwise(num_salts),
            4 * rank,
        )
    salt = spark_partition_id() % when(key.isNull(), max_salts).otherwise(num_salts)
    return df.withColumn("_salt", salt), other.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    array_columns = [
        name for name, data_type in table.dtypes if data_type.startswith("array")
    ]
    num_fields = sum(data_type.count(",") + 1 for _, data_type in table.dtypes)
    size_exprs = [
        str(_BYTES_PER_FIELD * num_fields),
        *(
            f"coalesce(octet_length({quoted(name)}), 0)"
            for name in get_columns_by_type(table, "string", "binary")
        ),
        *(f"8 * coalesce(array_size({quoted(name)}), 0)" for name in array_columns),
    ]
    return expr(" + ".join(size_exprs))
