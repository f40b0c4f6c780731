"""Reader and parser for dashboard exports: pipe-delimited UTF-16LE files, each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from retentia.functions.columns import with_pushdown_barrier

# Maps output column names to source headers.
EXPORT_FIELDS = {
    "record_id": "registro",
    "segment": "Nome_Cluster.x",
    "age": "idade",
    "loyal": "cliente_fidelizado",
}
NULL_MARKERS = ("", "NA")

# Quoting applies only at the start of a field. Possessive quantifiers keep matching linear on any input.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^|\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_DELIMITED_FIELD_PATTERN = rf"\G({_FIELD_PATTERN})\|"
_AGE_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"

# Applied to bytes decoded as Latin-1. Captures a run of valid UTF-16LE characters, then matches the next malformed one.
_MALFORMED_UTF16_PATTERN = r"(?s)\G((?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+)..?"
_REPLACEMENT_CHARACTER = "\ufffd".encode("utf-16-le").decode("latin-1")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` into the ``file_name`` and ``file_bytes`` columns that ``parse_exports`` expects."""
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse export files into one typed row per record, without a shuffle.

    Malformed characters, such as at the end of a truncated file, are decoded as the Unicode replacement character.
    """
    text = regexp_replace(_decode_utf16(col("file_bytes")), "\\A\ufeff", "")
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")
    raw_df = (
        files_df.withColumn("records", with_pushdown_barrier(records))
        .withColumn("header", transform(_fields(get("records", 0)), _unquote))
        .select("file_name", "header", posexplode("records").alias("line", "record"))
        .filter("line > 0")
        .withColumn("fields", with_pushdown_barrier(_fields(col("record"))))
        .withColumn(
            "raw", with_pushdown_barrier(struct(*map(_extract_field, EXPORT_FIELDS)))
        )
    )
    parsed_df = raw_df.select(
        "file_name",
        *(_parse_field_value(col("raw")[name]).alias(name) for name in EXPORT_FIELDS),
    )
    return parsed_df.withColumn(
        "age",
        with_pushdown_barrier(
            when(col("age").rlike(_AGE_PATTERN), col("age")).cast("double")
        ),
    )


def _decode_utf16(content: Column) -> Column:
    sanitized = regexp_replace(
        decode(content, "ISO-8859-1"),
        _MALFORMED_UTF16_PATTERN,
        f"$1{_REPLACEMENT_CHARACTER}",
    )
    return decode(encode(sanitized, "ISO-8859-1"), "UTF-16LE")


def _fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit("|")), lit(_DELIMITED_FIELD_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)


def _extract_field(name: str) -> Column:
    position = array_position("header", EXPORT_FIELDS[name]).cast("int")
    return get("fields", position - 1).alias(name)


def _parse_field_value(field: Column) -> Column:
    return when(~_unquote(field).isin(*NULL_MARKERS), _unquote(field))
