"""Audit stored tables for missing tables and columns."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, when

from retentia.runtime import run_concurrently, create_local_dataframe
from retentia.sources.catalog import Catalog

PRESENT = "present"
MISSING_COLUMN = "missing_column"
MISSING_TABLE = "missing_table"

_AUDIT_SCHEMA = """table_name string, column_name string, finding string, row_count bigint,
    column_position int, data_type string, is_nullable boolean"""


def audit_tables(
    catalog: Catalog, expected_tables: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per actual or expected column of each expected table, with the table's row count."""
    catalog.open_all(expected_tables)
    existing_tables = [name for name in expected_tables if catalog.exists(name)]
    row_counts = dict(
        zip(
            existing_tables,
            run_concurrently(
                catalog.spark, (catalog.stored(name).count for name in existing_tables)
            ),
        )
    )
    findings = [
        row
        for name, columns in expected_tables.items()
        for row in _iter_findings(catalog, name, columns, row_counts.get(name))
    ]
    return create_local_dataframe(catalog.spark, findings, _AUDIT_SCHEMA)


def summarize_audit(audit_df: DataFrame) -> DataFrame:
    """Aggregate an audit to one row per table: whether it exists, its row count and its missing columns."""
    missing_columns = collect_list(
        when(col("finding") == MISSING_COLUMN, col("column_name"))
    )
    return audit_df.groupBy("table_name").agg(
        F.max("row_count").isNotNull().alias("found"),
        F.max("row_count").alias("row_count"),
        array_join(sort_array(missing_columns), " ").alias("missing_columns"),
    )


def _iter_findings(
    catalog: Catalog, table: str, expected_columns: Sequence[str], row_count: int | None
) -> Iterator[tuple]:
    if not catalog.exists(table):
        yield from (
            (table, column, MISSING_TABLE, None, None, None, None)
            for column in expected_columns
        )
        return
    actual_types = dict(catalog.stored(table).dtypes)
    non_nullable_columns = catalog.required_columns(table)
    for position, (column, data_type) in enumerate(actual_types.items(), start=1):
        yield table, column, PRESENT, row_count, position, data_type, column not in non_nullable_columns
    for column in expected_columns:
        if column not in actual_types:
            yield table, column, MISSING_COLUMN, row_count, None, None, None
