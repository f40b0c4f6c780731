"""An incrementally loaded Parquet table with exactly-once semantics."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retentia.errors import SourceError
from retentia.operators.merging import KEEP_LATEST, MergeRule
from retentia.runtime import create_local_dataframe
from retentia.sources.filesystem import Location

METADATA_FILE = "_table.json"
COMMIT_MARKER = "_COMMITTED"
LOADS_PER_MERGE = 8


class IncrementalTable:
    """A merge-on-read table that stores one directory per load and combines them with ``merge``.

    Write cost scales with the size of the load, not the table. A load becomes visible only once its
    commit marker is written, so readers and retries never see a partial load.

    Every 8th load compacts the previous 7 into its directory, every 64th the previous 63, and so on,
    which limits read amplification. Superseded directories are not deleted; see ``superseded_folders``.
    Set ``sorted_by`` to the columns that readers filter on to enable Parquet data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: MergeRule,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._merge = merge
        self._sorted_by = sorted_by

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "IncrementalTable":
        """Open the existing table at ``path`` using its stored metadata."""
        metadata_file = Location(spark, path) / METADATA_FILE
        if not metadata_file.exists():
            raise SourceError(f"Nothing has been loaded into {path} yet.")
        metadata = json.loads(metadata_file.read_text())
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            MergeRule(**metadata["merge"]),
        )

    def next_load(self) -> int:
        """Return the id of the next load to apply. Load ids start at 0."""
        return max(self._committed_loads(), default=-1) + 1

    def apply(self, changes_df: DataFrame, load_id: int) -> None:
        """Merge ``changes_df`` into the table as load ``load_id``. No-op if that load is already committed."""
        if self._is_committed(load_id):
            return
        if load_id == 0:
            metadata = {
                "schema": self._schema.jsonValue(),
                "merge": asdict(self._merge),
            }
            (self._root / METADATA_FILE).write_text(json.dumps(metadata))
        elif not self._is_committed(load_id - 1):
            raise SourceError(
                f"Load {load_id} cannot be applied to {self._root}: load {load_id - 1} is missing."
            )
        loads_to_compact = (
            []
            if self._keeps_latest()
            else list(
                _iter_covering_folders(
                    load_id - _count_loads_in_folder(load_id) + 1, load_id - 1
                )
            )
        )
        merged_df = self._merge(
            changes_df.unionByName(self._read(loads_to_compact))
            if loads_to_compact
            else changes_df
        )
        if self._sorted_by:
            merged_df = merged_df.sortWithinPartitions(*self._sorted_by)
        merged_df.write.parquet(self._folder(load_id).path, mode="overwrite")
        (self._folder(load_id) / COMMIT_MARKER).write_text("")

    def read(
        self,
        before_load: int | None = None,
        narrowed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest snapshot of the table, or the snapshot preceding ``before_load``.

        ``narrowed`` is an optional key filter, applied to the stored rows before the merge shuffles them.
        """
        loads = self._state_after(
            (self.next_load() if before_load is None else before_load) - 1
        )
        if not loads:
            return create_local_dataframe(self._spark, [], self._schema)
        df = narrowed(self._read(loads)) if narrowed else self._read(loads)
        return self._merge(df) if len(loads) > 1 else df

    def superseded_folders(self) -> list[str]:
        """Return the directories a cleanup job can delete without affecting the latest snapshot or a replay of the last load."""
        loads = self._committed_loads()
        latest_load_id = max(loads, default=-1)
        retained_loads = {
            *self._state_after(latest_load_id),
            *self._state_after(latest_load_id - 1),
        }
        return [
            self._folder(load_id).path
            for load_id in loads
            if load_id not in retained_loads
        ]

    def _keeps_latest(self) -> bool:
        return self._merge.rule == KEEP_LATEST.rule

    def _state_after(self, load_id: int) -> list[int]:
        loads = list(_iter_covering_folders(0, load_id))
        return loads[:1] if self._keeps_latest() else loads

    def _committed_loads(self) -> list[int]:
        return [
            int(name.removeprefix("load-"))
            for name in self._root.folders_holding(COMMIT_MARKER)
        ]

    def _folder(self, load_id: int) -> Location:
        return self._root / f"load-{load_id:012d}"

    def _is_committed(self, load_id: int) -> bool:
        return (self._folder(load_id) / COMMIT_MARKER).exists()

    def _read(self, loads: list[int]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(load_id).path for load_id in loads)
        )


def _count_loads_in_folder(load_id: int) -> int:
    """Return the number of loads compacted into the directory for ``load_id``, including that load."""
    num_loads = 1
    while (load_id + 1) % (num_loads * LOADS_PER_MERGE) == 0:
        num_loads *= LOADS_PER_MERGE
    return num_loads


def _iter_covering_folders(first: int, last: int) -> Iterator[int]:
    while last >= first:
        yield last
        last -= _count_loads_in_folder(last)
