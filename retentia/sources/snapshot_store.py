"""A versioned feature store: one Parquet partition per snapshot date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retentia.errors import SourceError
from retentia.sources.filesystem import Location
from retentia.vocabulary import SEGMENT_FEATURES

STORED_COLUMNS = ("contract_id", *SEGMENT_FEATURES)
COMPLETION_MARKER = "_COMPLETE"


class SnapshotStore:
    """Segment features partitioned by ``snapshot_date``. Each snapshot is written, loaded and rebuilt independently."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def save(self, day: date, df: DataFrame) -> None:
        """Write ``df`` as the snapshot for ``day``, overwriting only that partition."""
        partition = self._version(day)
        df.select(*STORED_COLUMNS).write.parquet(partition.claim(), mode="overwrite")
        (partition / COMPLETION_MARKER).write_text("")

    def load(self, *days: date) -> DataFrame:
        """Load the snapshots for ``days``, listing and reading only those partitions."""
        partitions = [self._version(day) for day in days]
        for partition in partitions:
            if not (partition / COMPLETION_MARKER).exists():
                raise SourceError(f"No complete snapshot is stored at {partition}.")
        schema = ", ".join(
            [*(f"{name} string" for name in STORED_COLUMNS), "snapshot_date date"]
        )
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*(partition.path for partition in partitions)).select(
            "snapshot_date", *STORED_COLUMNS
        )

    def _version(self, day: date) -> Location:
        return self._root / f"snapshot_date={day}"
