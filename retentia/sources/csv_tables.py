"""Lossless CSV I/O with a header row, preserving types, nulls, whitespace and line breaks."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retentia.errors import SourceError
from retentia.functions.columns import quoted
from retentia.sources.filesystem import Location

SCHEMA_FILE = "_schema.json"

# RFC 4180 quoting. Null is written as \N to distinguish it from the empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Escape a leading backslash by doubling it, so strings cannot collide with the null marker.
_ESCAPE_TEXT_SQL = "IF(startswith({0}, chr(92)), chr(92) || {0}, {0}) AS {0}"
_UNESCAPE_TEXT_SQL = "IF(startswith({0}, chr(92)), substring({0}, 2), {0}) AS {0}"


def save_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files with a schema sidecar file, overwriting existing data."""
    location = Location(df.sparkSession, path)
    _transform_string_columns(df, _ESCAPE_TEXT_SQL).write.options(**CSV_OPTIONS).csv(
        location.claim(), mode="overwrite"
    )
    (location / SCHEMA_FILE).write_text(df.schema.json())


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``save_csv``. The schema is inferred for CSV files from other tools."""
    location = Location(spark, path)
    if not location.exists():
        raise SourceError(f"No CSV table is stored at {path}.")
    if location.is_file() or not (location / SCHEMA_FILE).exists():
        return spark.read.csv(
            path, header=True, escape='"', multiLine=True, inferSchema=True
        )
    schema = StructType.fromJson(json.loads((location / SCHEMA_FILE).read_text()))
    escaped_df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )
    return _transform_string_columns(escaped_df, _UNESCAPE_TEXT_SQL)


def _transform_string_columns(df: DataFrame, sql_template: str) -> DataFrame:
    return df.selectExpr(
        *(
            sql_template.format(quoted(name)) if data_type == "string" else quoted(name)
            for name, data_type in df.dtypes
        )
    )
