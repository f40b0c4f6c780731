"""Store a corpus as binary files of token ids, written and read on the executors.

The folder contains ``shards/*.planes`` (see ``plane_format``), one file per ``doc_id`` range, and
``manifest``, a Parquet table that lists them. Each task attempt writes a uniquely named file, and only
the attempt that Spark commits is recorded in the manifest, so task failures and retries are safe.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, lit

from retentia.errors import SettingsError
from retentia.llm.batches import select_id_and_text, ship_library, slice_batches
from retentia.llm.plane_format import PLANES, PlaneReader, PlaneWriter
from retentia.llm.tokenizing import library_encoder
from retentia.operators.ordering import with_running_totals
from retentia.sources.filesystem import Location

_MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_ids long, n_bytes long"
_RANGE_KEY_CHARACTERS = 32


@dataclass(frozen=True)
class TokenFileSettings:
    """Each document ends in ``end_id``. Chunks of ``chunk_ids`` ids are split into "byte" or "bit" ``planes``."""

    end_id: int = 2
    chunk_ids: int = 1 << 17
    planes: str = "byte"
    compression_level: int = 1

    def __post_init__(self) -> None:
        if self.planes not in PLANES or self.chunk_ids < 1:
            raise SettingsError(
                f"planes must be one of {', '.join(PLANES)}, and chunk_ids must be positive."
            )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: bytes,
    settings: TokenFileSettings = TokenFileSettings(),
) -> None:
    """Tokenize every row and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not already contain a corpus and must be accessible to both Spark and Arrow. A null
    or empty text produces only ``end_id``, and a long text spans multiple chunks. Null ids sort first,
    and rows with duplicate ids are all written, ordered by text. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = documents.sparkSession
    shards_uri = (Location(spark, folder) / "shards").uri()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "text")
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.planes"
        fs, path = _resolve_arrow_path(shards_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = PlaneWriter(
                stream,
                settings.chunk_ids,
                PLANES[settings.planes],
                settings.compression_level,
            )
            for batch in chain([first_slice], slices):
                writer.append(
                    batch["doc_id"],
                    *library_encoder(broadcast_tokenizer.value).encode(
                        batch["text"], settings.end_id
                    ),
                )
            entry = {"shard": shard_id, "file": file_name, **writer.finish()}
        yield pa.RecordBatch.from_pylist([entry])

    ship_library(spark)
    _range_partition_by_id(documents).mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its zero-based index (``place``), sizes and global token offset (``start``)."""
    files = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn("files", lit(1))
    )
    return with_running_totals(files, [], ["shard"], ["files", "n_ids"]).selectExpr(
        "int(files_through - 1) AS place",
        "file",
        "n_documents",
        "n_ids",
        "n_bytes",
        "n_ids_through - n_ids AS start",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset) and ``token_ids`` for each stored document.

    Each file is read by one task, a few chunks at a time. A corrupt chunk fails the read.
    """
    shards_uri = (Location(spark, folder) / "shards").uri()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_arrow_path(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from PlaneReader(file).documents(entry["start"])

    ship_library(spark)
    manifest = read_manifest(spark, folder)
    partitioned = manifest.repartitionById(max(manifest.count(), 1), "place")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, token_ids binary"
    )


def _range_partition_by_id(documents: DataFrame) -> DataFrame:
    """Range-partition and sort rows. A text prefix in the key spreads skewed or null ids while preserving order."""
    partitioned = select_id_and_text(documents).repartitionByRange(
        "doc_id", left("text", lit(_RANGE_KEY_CHARACTERS))
    )
    return partitioned.sortWithinPartitions("doc_id", "text")


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for ``uri``, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
