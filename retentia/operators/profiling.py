"""Table and column profiling: categorical columns, nulls, duplicates and join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from retentia.functions.columns import get_columns_by_type, nested_literal, quoted
from retentia.functions.numbers import null_to_zero, percent
from retentia.functions.text import null_to_label
from retentia.operators.frequencies import value_counts, with_placeholder_rows
from retentia.operators.joins import (
    broadcast_or_salted_join,
    combine_summaries,
    union_tables,
)
from retentia.operators.ordering import top_n_per_group
from retentia.runtime import materialize
from retentia.vocabulary import NOT_AVAILABLE

# A string column is categorical if its distinct count is below the threshold or its rows per value exceed ROWS_PER_CATEGORY.
CATEGORICAL_DISTINCT_THRESHOLD = 20
ROWS_PER_CATEGORY = 10

# Up to this many columns, shuffling full rows is cheaper than scanning the table twice.
NARROW_TABLE_COLUMNS = 6

# 2**14 HyperLogLog registers give a standard error of 0.8%. Estimates within 20% of a threshold are inconclusive.
SKETCH_PRECISION_BITS = 14
SKETCH_ERROR_MARGIN = 0.2

# Approximate percentiles have a relative rank error of 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

COLUMN_KINDS = {
    "text": StringType,
    "numeric": NumericType,
    "time": (DateType, TimestampType, TimestampNTZType),
}


def aggregate_per_name(
    rows: DataFrame,
    metrics_by_name: Mapping[str, Mapping[str, str]],
    name_col: str = "column_name",
) -> DataFrame:
    """Compute the SQL aggregates for all names in a single pass and return one row per name, even for empty input."""
    struct_fields = (
        ", ".join(f"{sql} AS {metric}" for metric, sql in metrics.items())
        for metrics in metrics_by_name.values()
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    metrics_map = map_from_arrays(
        nested_literal(list(metrics_by_name), "array<string>"),
        F.expr(f"array({structs_sql})"),
    )
    exploded_df = rows.agg(metrics_map.alias("by_name")).select(
        explode("by_name").alias(name_col, "figures")
    )
    return exploded_df.select(name_col, "figures.*")


def detect_categoricals(rows: DataFrame) -> DataFrame:
    """Return the exact distinct count of each string or boolean column and whether it is categorical."""
    columns = get_columns_by_type(rows, "string", "boolean")
    is_boolean = col("column_name").isin(get_columns_by_type(rows, "boolean"))
    totals_df = _compute_column_totals(value_counts(rows, columns), columns).drop(
        "null_count"
    )
    return totals_df.withColumn(
        "is_categorical", is_boolean | _is_categorical("distinct_values")
    )


def get_categorical_columns(rows: DataFrame) -> list[str]:
    """Return the names of the columns that ``detect_categoricals`` classifies as categorical, in schema order.

    Only columns with a borderline estimate are counted exactly, which avoids shuffling ids and free text.
    """
    categorical_cols = set(get_columns_by_type(rows, "boolean"))
    borderline_cols = []
    for row in (
        estimate_cardinalities(rows).collect()
        if get_columns_by_type(rows, "string")
        else ()
    ):
        threshold = max(
            CATEGORICAL_DISTINCT_THRESHOLD, row["total_rows"] / ROWS_PER_CATEGORY
        )
        if abs(row["distinct_estimate"] - threshold) <= SKETCH_ERROR_MARGIN * threshold:
            borderline_cols.append(quoted(row["column_name"]))
        elif row["is_categorical"]:
            categorical_cols.add(row["column_name"])
    if borderline_cols:
        confirmed_df = detect_categoricals(rows.select(borderline_cols)).filter(
            "is_categorical"
        )
        categorical_cols.update(row["column_name"] for row in confirmed_df.collect())
    return [name for name in rows.columns if name in categorical_cols]


def summarize_categoricals(rows: DataFrame) -> DataFrame:
    """Return the distinct count, null count and three most common values of each string or boolean column."""
    columns = get_columns_by_type(rows, "string", "boolean")
    counts_df = value_counts(rows, columns)
    # Rank nulls last instead of filtering them out, so that the totals and the top values share one shuffle.
    ranked_df = top_n_per_group(
        counts_df, ["column_name"], [isnull("category"), desc("weight"), "category"], 3
    )
    top_values_df = ranked_df.selectExpr(
        "column_name",
        *(f"IF(place = {n}, category, NULL) AS common_{n}" for n in (1, 2, 3)),
    )
    return combine_summaries(
        _compute_column_totals(counts_df, columns), top_values_df, keys=["column_name"]
    ).select(
        "column_name",
        "distinct_values",
        "null_count",
        null_to_zero(percent("null_count", "total_rows")).alias("null_pct"),
        null_to_label("common_1", NOT_AVAILABLE).alias("most_common"),
        F.expr("common_2 AS second_common"),
        F.expr("common_3 AS third_common"),
    )


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Estimate the distinct count of each string column with HyperLogLog. Only the sketches are shuffled."""

    def build_metrics(name: str) -> dict[str, str]:
        # Hash first: given raw strings, the sketch would copy each value and ignore empty strings.
        estimate = f"hll_sketch_estimate(hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {SKETCH_PRECISION_BITS}))"
        return {
            "total_rows": "count(*)",
            "non_null_rows": f"count({name})",
            "distinct_estimate": f"least({estimate}, count({name}))",
        }

    estimates_df = aggregate_per_name(
        rows,
        {
            name: build_metrics(quoted(name))
            for name in get_columns_by_type(rows, "string")
        },
    )
    return estimates_df.withColumn(
        "is_categorical", _is_categorical("distinct_estimate")
    )


def estimate_percentiles(rows: DataFrame, percentile_ranks: Sequence[int]) -> DataFrame:
    """Return an approximate percentile for each numeric column and rank. Estimates are always observed values."""
    fractions = ", ".join(f"{rank / 100}D" for rank in percentile_ranks)
    metrics_by_name = {
        name: {
            "value_count": f"count({expr})",
            "estimates": f"percentile_approx(double({expr}), array({fractions}), {PERCENTILE_ACCURACY})",
        }
        for name, expr in _values(rows).items()
    }
    exploded_df = aggregate_per_name(rows, metrics_by_name, "metric").select(
        "*", posexplode(nested_literal(list(percentile_ranks), "array<int>"))
    )
    return exploded_df.selectExpr(
        "metric", "col AS percentile_rank", "value_count", "estimates[pos] AS estimate"
    )


def null_audit(rows: DataFrame) -> DataFrame:
    """Return each column's kind, missing value count (null or NaN) and, if numeric, the mean of its non-missing values."""
    column_exprs = _values(rows)
    metrics_by_name = {
        name: {
            "column_kind": f"'{kind}'",
            "null_count": f"count(*) - count({column_exprs[name]})",
            "total_rows": "count(*)",
            "mean_value": (
                f"avg(double({column_exprs[name]}))"
                if kind == "numeric"
                else "double(NULL)"
            ),
        }
        for name, kind in _get_column_kinds(rows).items()
    }
    null_pct = null_to_zero(percent("null_count", "total_rows")).alias("null_pct")
    return aggregate_per_name(rows, metrics_by_name).select(
        "column_name", "column_kind", "null_count", null_pct, "mean_value"
    )


def row_checks(rows: DataFrame) -> DataFrame:
    """Return a single row with the total, duplicate and all-null row counts and the number of columns of each kind.

    Duplicates are always compared on all columns. Wide tables are prefiltered by row hash to reduce the shuffle.
    """
    fields = [f"field_{i}" for i in range(len(rows.columns))]
    values_df = rows.selectExpr(*_values(rows).values()).toDF(*fields)
    candidates_df, unique_count = (
        _find_duplicate_candidates(values_df)
        if len(fields) > NARROW_TABLE_COLUMNS
        else (values_df, 0)
    )
    is_all_null = " AND ".join(f"{field} IS NULL" for field in fields)
    kinds = list(_get_column_kinds(rows).values())
    counts_df = candidates_df.groupBy(*fields).count()
    return counts_df.selectExpr(
        f"coalesce(sum(count), 0) + {unique_count} AS total_rows",
        "coalesce(sum(count - 1), 0) AS duplicate_rows",
        f"coalesce(sum(IF({is_all_null}, count, 0)), 0) AS empty_rows",
        *(f"{kinds.count(kind)} AS {kind}_columns" for kind in COLUMN_KINDS),
    )


def audit_join_keys(tables: Mapping[str, DataFrame], join_key: str) -> DataFrame:
    """Report each table's null keys, duplicate keys, orphan keys (absent from the first table) and most frequent key.

    The keys of all tables are counted in a single shuffle, without joining the tables.
    """
    tagged_dfs = (
        df.selectExpr(f"{quoted(join_key)} AS id", f"{i} AS source")
        for i, df in enumerate(tables.values())
    )
    count_exprs = (
        F.expr(f"count_if(source = {i}) AS rows_{i}") for i in range(len(tables))
    )
    key_counts_df = union_tables(tagged_dfs).groupBy("id").agg(*count_exprs)

    def build_metrics(count_col: str) -> dict[str, str]:
        is_present = f"id IS NOT NULL AND {count_col} > 0"
        top_key = f"min(IF({is_present}, struct(-{count_col} AS rank, id), NULL))"
        return {
            "total_rows": f"sum({count_col})",
            "null_key_rows": f"sum(IF(id IS NULL, {count_col}, 0))",
            "distinct_keys": f"count_if({is_present})",
            "repeated_keys": f"count_if({is_present} AND {count_col} > 1)",
            "orphan_keys": f"count_if({is_present} AND rows_0 = 0)",
            "orphan_rows": f"sum(IF({is_present} AND rows_0 = 0, {count_col}, 0))",
            "top_key": f"{top_key}.id",
            "top_key_rows": f"-{top_key}.rank",
        }

    return aggregate_per_name(
        key_counts_df,
        {name: build_metrics(f"rows_{i}") for i, name in enumerate(tables)},
        "table_name",
    ).fillna(0)


def _compute_column_totals(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        with_placeholder_rows(counts_df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("weight").alias("total_rows"),
            count("category").alias("distinct_values"),
            F.expr("sum(IF(category IS NULL, weight, 0)) AS null_count"),
        )
    )


def _is_categorical(distinct_count_col: str) -> Column:
    return F.expr(
        f"{distinct_count_col} < {CATEGORICAL_DISTINCT_THRESHOLD} OR {ROWS_PER_CATEGORY} * {distinct_count_col} < total_rows"
    )


def _get_column_kinds(rows: DataFrame) -> dict[str, str]:
    return {
        field.name: next(
            (
                kind
                for kind, types in COLUMN_KINDS.items()
                if isinstance(field.dataType, types)
            ),
            "other",
        )
        for field in rows.schema
    }


def _find_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows that may be duplicates or all null, and the count of the remaining rows."""
    hashed_df = rows.withColumn("hash", xxhash64(*rows.columns))
    is_candidate = (col("count") > 1) | (col("hash") == xxhash64(lit(None)))
    # All other hashes are counted under a null key, which never matches in the join.
    candidate_hash = when(is_candidate, col("hash")).alias("hash")
    counts_df = materialize(
        hashed_df.groupBy("hash").count().groupBy(candidate_hash).count()
    )
    unique_count = counts_df.filter("hash IS NULL").agg(F.sum("count")).first()[0] or 0
    return (
        broadcast_or_salted_join(
            hashed_df, counts_df.select("hash"), ["hash"], "left_semi"
        ),
        unique_count,
    )


def _values(rows: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression that selects it, converting NaN to null."""
    float_cols = get_columns_by_type(rows, "float", "double")
    return {
        name: f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        for name in rows.columns
    }
