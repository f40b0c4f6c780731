"""Output locations and writers for job tables and reports."""

import csv
import hashlib
import io
import logging
import tempfile
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession

from retentia.runtime import collect_bounded, is_local
from retentia.settings import require
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.csv_tables import save_csv
from retentia.sources.filesystem import Location, to_safe_folder_name

OUTPUT_DIR_CONF_KEY = "spark.retentia.outputDir"
MAX_REPORT_ROWS = 10_000
COMPLETION_MARKER = "_COMPLETE"

logger = logging.getLogger(__name__)


def versioned_name(name: str, model_version: str | None) -> str:
    """Scope an output name to a model version, since cluster IDs are not comparable across versions."""
    return f"{name}/{to_safe_folder_name(model_version or 'none')}"


class OutputStore:
    """Writes a job's tables and reports to its output directory.

    Each output is stored under its own name. Rerunning a job overwrites only that job's outputs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        logger.info("Output folder: %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
        path = Location(self.spark, self.path(name)).claim()
        df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(df.columns) if partition_by else stored_df

    def table_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the Parquet table ``name``, building and writing it only if no previous run completed it."""
        marker = Location(self.spark, self.path(f"{name}/{COMPLETION_MARKER}"))
        if marker.exists():
            return self.spark.read.parquet(self.path(name))
        stored_df = self.table(name, build())
        marker.write_text("")
        return stored_df

    def csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a directory of CSV files, with no row limit."""
        save_csv(df, self.path(name))

    def report(self, name: str, summary_df: DataFrame) -> list[Row]:
        """Log a human-readable summary, write it to ``reports/<name>.csv`` and return its rows."""
        rows = collect_bounded(summary_df, MAX_REPORT_ROWS, f"the report {name}")
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([summary_df.columns, *rows])
        self.report_text(f"{name}.csv", buffer.getvalue())
        return rows

    def report_text(self, file_name: str, text: str) -> None:
        """Log ``text`` and write it to ``reports/<file_name>``."""
        logger.info("%s\n%s", file_name, text)
        Location(self.spark, self.path(f"reports/{file_name}")).write_text(text)


def get_job_outputs(
    spark: SparkSession, inputs: InputsLike, job_name: str, folder: str | None
) -> OutputStore:
    """Return a store for ``folder``, defaulting to a directory shared by all runs of the job on the same tables."""
    resolved = Catalog(spark, inputs).inputs
    locations = (
        resolved.folder,
        sorted((name, vars(location)) for name, location in resolved.tables.items()),
    )
    inputs_hash = hashlib.sha256(repr(locations).encode()).hexdigest()[:12]
    return OutputStore(
        spark, folder or f"{get_output_root(spark)}/{job_name}/tables-{inputs_hash}"
    )


def get_resumable_outputs(
    spark: SparkSession, job_name: str, folder: str | None, interval: str | None = None
) -> OutputStore:
    """Return a store that resumes the job's previous run in ``folder``, defaulting to a new, empty directory."""
    require(
        bool(folder or not interval),
        "A job that keeps running needs an output_dir to be read and resumed from.",
    )
    return OutputStore(
        spark, folder or f"{get_output_root(spark)}/{job_name}/run-{uuid.uuid4().hex}"
    )


def get_output_root(spark: SparkSession) -> str:
    """Return the root directory for jobs without an ``output_dir``.

    Uses the session's ``spark.retentia.outputDir`` if set. Otherwise, each Spark application gets its
    own directory to avoid accidental overwrites: under the warehouse on a cluster, or a temporary
    directory in local mode. Unlike the checkpoint directory, it is not meant to expire.
    """
    return (
        spark.conf.get(OUTPUT_DIR_CONF_KEY, None) or _get_application_dir(spark)
    ).rstrip("/")


@cache
def _get_application_dir(spark: SparkSession) -> str:
    if is_local(spark):
        return tempfile.mkdtemp(prefix="retentia-output-")
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/retentia/{spark.sparkContext.applicationId}"
