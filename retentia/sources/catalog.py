"""Resolve input table locations and read the tables with their declared schemas."""

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from os import PathLike
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from retentia.errors import SourceError
from retentia.functions.columns import quoted
from retentia.runtime import run_concurrently
from retentia.settings import REPORT_DATE
from retentia.sources.filesystem import Location
from retentia.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, SOURCE_TABLES

# Process backlogs in bounded micro-batches, and never skip a file because of an old modification time.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}

# Substrings of the "table not found" errors raised by different databases.
_TABLE_NOT_FOUND_MESSAGES = ("does not exist", "doesn't exist", "invalid object name")


@dataclass(frozen=True)
class TableLocation:
    """Location of a table: a file ``path``, a Spark catalog ``table`` or a JDBC source.

    For JDBC, set ``format="jdbc"`` and pass Spark's JDBC ``options``; include a ``partitionColumn``
    and its bounds for parallel reads. ``columns`` maps physical column names to canonical ones.
    """

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Inputs:
    """Input configuration for a job. Every job also accepts a plain directory path instead.

    Tables are read from ``<folder>/<name>.parquet`` (a file or directory) unless overridden in
    ``tables``. Features are computed as of ``as_of``. Segment models are loaded from the registry in
    ``model_dir`` if set, otherwise from the ``segment_modes`` table; ``model_version`` defaults to the latest.

    If ``feature_dir`` is set, the first job for an as-of time caches the joined contracts and their
    features there. Later jobs read the cache instead of repeating the joins until the sources change.
    """

    folder: str | None = None
    as_of: datetime = REPORT_DATE
    tables: Mapping[str, TableLocation] = field(default_factory=dict)
    model_dir: str | None = None
    model_version: str | None = None
    feature_dir: str | None = None


InputsLike = Inputs | str | PathLike


def read_table_locations(path: str) -> dict[str, TableLocation]:
    """Read a JSON file that maps table names to the fields of ``TableLocation``."""
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: TableLocation(**fields) for name, fields in entries.items()}


class Catalog:
    """Provides access to the tables configured in an ``Inputs``, opening each at most once."""

    def __init__(self, spark: SparkSession, inputs: InputsLike):
        self.spark = spark
        self.inputs = inputs if isinstance(inputs, Inputs) else Inputs(str(inputs))
        self.as_of = self.inputs.as_of
        self._opened: dict[str, DataFrame | None] = {}

    def open_all(self, names: Iterable[str]) -> None:
        """Open several tables concurrently, since each lookup is a round trip to storage."""
        run_concurrently(
            self.spark,
            (partial(self.exists, name) for name in names if name not in self._opened),
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name] is not None

    def stored(self, name: str) -> DataFrame:
        """Return the table with all its stored columns and types, using canonical column names."""
        return self._renamed(name, self._physical(name))

    def table(self, name: str) -> DataFrame:
        """Return the table cast to its declared schema. Values that cannot be cast become null."""
        return _cast_to_declared_schema(name, self.stored(name))

    def sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the contracts, tickets and cancellations tables."""
        self.open_all(SOURCE_TABLES)
        return tuple(self.table(name) for name in SOURCE_TABLES)

    def stream(self, name: str, whole_backlog: bool = False) -> DataFrame:
        """Return the table as a streaming DataFrame cast to its declared schema.

        ``whole_backlog`` removes the per-trigger limits on file sources. Set it for infrequently
        triggered streams, which would otherwise fall behind.
        """
        physical_df = self._physical(name)
        location = self._location(name)
        if location.table:
            stream_df = self.spark.readStream.options(**location.options).table(
                location.table
            )
        elif location.path:
            options = {**FILE_STREAM_OPTIONS, **location.options}
            if whole_backlog:
                options = {
                    key: value
                    for key, value in options.items()
                    if not key.lower().endswith("pertrigger")
                }
            reader = self.spark.readStream.options(**options)
            stream_df = reader.load(
                self._as_listing(location.path), location.format, physical_df.schema
            )
        else:
            raise SourceError(
                f"Table {name} is in a database and cannot be read as a stream."
            )
        return _cast_to_declared_schema(name, self._renamed(name, stream_df))

    def required_columns(self, name: str) -> set[str]:
        """Return the canonical names of the non-nullable columns in the stored schema."""
        location = self._location(name)
        non_nullable_columns = {
            column.name for column in self._physical(name).schema if not column.nullable
        }
        if location.path and location.format == "parquet":
            non_nullable_columns |= Location(
                self.spark, location.path
            ).required_parquet_columns()
        return {location.columns.get(column, column) for column in non_nullable_columns}

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash for change detection, based on file paths, sizes and modification times, or on rows if there are no files."""
        states = run_concurrently(
            self.spark, (partial(self._state, name) for name in names)
        )
        return hashlib.sha256(repr(states).encode()).hexdigest()[:16]

    def _state(self, name: str) -> tuple:
        df = self.stored(name)
        location = self._location(name)
        files = df.inputFiles() if location.path else None
        checksum_input_df = (
            self.spark.read.load(files, "binaryFile").drop("content") if files else df
        )
        checksum = checksum_input_df.agg(
            F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
        ).first()[0]
        return df.dtypes, sorted(location.options.items()), checksum

    def _location(self, name: str) -> TableLocation:
        base_dir = self.inputs.folder
        return self.inputs.tables.get(name) or TableLocation(
            f"{base_dir}/{name}.parquet" if base_dir else None
        )

    def _physical(self, name: str) -> DataFrame:
        if not self.exists(name):
            location = self._location(name)
            location_label = (
                location.path
                or location.table
                or location.options.get("dbtable", "no location is given")
            )
            raise SourceError(f"Table {name} is missing ({location_label}).")
        return self._opened[name]

    def _open(self, name: str) -> DataFrame | None:
        location = self._location(name)
        reader = self.spark.read.options(**location.options)
        if location.table:
            return (
                reader.table(location.table)
                if self.spark.catalog.tableExists(location.table)
                else None
            )
        if location.format == "jdbc":
            return _load_jdbc_table(reader)
        if not (location.path and Location(self.spark, location.path).exists()):
            return None
        try:
            return reader.load(location.path, location.format)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or name not in SCHEMAS:
                raise
        # Treat a directory with no data files yet as an empty table with the declared schema.
        physical_names = {
            canonical: physical for physical, canonical in location.columns.items()
        }
        ddl_fields = (
            f"{quoted(physical_names.get(column, column))} {data_type}"
            for column, data_type in SCHEMAS[name].items()
        )
        return reader.load(location.path, location.format, ", ".join(ddl_fields))

    def _renamed(self, name: str, df: DataFrame) -> DataFrame:
        mapping = self._location(name).columns
        return (
            df.toDF(*(mapping.get(column, column) for column in df.columns))
            if mapping
            else df
        )

    def _as_listing(self, path: str) -> str:
        """Convert a single-file path to a glob, since file streams require a directory or glob pattern."""
        if not Location(self.spark, path).is_file():
            return path
        parent_dir, separator, file_name = path.rpartition("/")
        return f"{parent_dir}{separator}{{{file_name}}}"


def _load_jdbc_table(reader: DataFrameReader) -> DataFrame | None:
    try:
        return reader.load(format="jdbc")
    except (Py4JJavaError, PySparkException) as error:
        if any(phrase in str(error).lower() for phrase in _TABLE_NOT_FOUND_MESSAGES):
            return None
        raise


def _cast_to_declared_schema(name: str, df: DataFrame) -> DataFrame:
    declared_types = SCHEMAS[name]
    actual_types = dict(df.dtypes)
    missing_columns = [
        column
        for column in declared_types
        if column not in {*actual_types, *OPTIONAL_COLUMNS.get(name, ())}
    ]
    if missing_columns:
        raise SourceError(
            f"Table {name} lacks the columns {', '.join(missing_columns)}."
        )
    return df.selectExpr(
        *(
            (
                quoted(column)
                if actual_types[column] == data_type
                else f"try_cast({column} AS {data_type}) AS {column}"
            )
            for column, data_type in declared_types.items()
            if column in actual_types
        )
    )
