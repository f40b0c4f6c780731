"""Streaming query management and exactly-once merging of micro-batches into stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retentia.operators.merging import KEEP_ALL, KEEP_LATEST, MergeRule
from retentia.operators.selection import rows_with_keys
from retentia.runtime import cached, create_local_dataframe
from retentia.sources.incremental_table import IncrementalTable
from retentia.sources.outputs import OutputStore

POLL_INTERVAL_SECONDS = 1

BatchTransform = Callable[[DataFrame], DataFrame]


class Streams:
    """Context manager that runs a job's streaming queries and awaits their termination on exit."""

    def __init__(self, outputs: OutputStore):
        self._outputs = outputs
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            # Poll every query on each iteration so that a failure in any of them is raised.
            while exc_type is None and False in [
                query.awaitTermination(POLL_INTERVAL_SECONDS) for query in self._queries
            ]:
                pass
        finally:
            for query in self._queries:
                query.stop()

    def append(
        self, name: str, stream_df: DataFrame, interval: str | None
    ) -> Callable[[], DataFrame]:
        """Append a stream to the Parquet table ``name`` and return a function that reads the table."""
        path = self._outputs.path(name)
        self._start(
            name, stream_df.writeStream.format("parquet").option("path", path), interval
        )
        return lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            path
        )

    def fold(
        self,
        name: str,
        stream_df: DataFrame,
        merge_rule: MergeRule,
        interval: str | None,
        *,
        step: BatchTransform | None = None,
        once_per: str | None = None,
        summary: BatchTransform | None = None,
        sorted_by: Sequence[str] = (),
        then: Callable[[IncrementalTable, DataFrame, int], None] | None = None,
    ) -> Callable[[], DataFrame]:
        """Merge each micro-batch into the table ``name`` and return a function that reads the result.

        The batch ID is used as the load number, so writes are idempotent when Spark replays a batch
        after a failure.

        ``step`` transforms each batch into table rows before the merge. ``once_per`` names a key column
        used to deduplicate across batches before ``step`` runs. If given, ``summary`` is applied to the
        table after every batch; its output is written as a new version of ``<name>/summary`` and becomes
        the result. ``then`` is called with the table, batch and batch ID after each merge, to keep
        downstream tables in sync.
        """
        spark = stream_df.sparkSession
        path = self._outputs.path(name)
        schema = (
            step(create_local_dataframe(spark, [], stream_df.schema)).schema
            if step
            else stream_df.schema
        )
        table = IncrementalTable(spark, path, schema, merge_rule, sorted_by)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with (
                _materialize_batch(batch) if step or then else nullcontext(batch)
            ) as incoming_df:
                if once_per:
                    incoming_df = _deduplicate_across_batches(
                        incoming_df, batch_id, once_per, f"{path}/seen"
                    )
                table.apply(step(incoming_df) if step else incoming_df, batch_id)
                if then:
                    then(table, incoming_df, batch_id)
            if summary:
                summary_df = summary(table.read(before_load=batch_id + 1))
                IncrementalTable(
                    spark, f"{path}/summary", summary_df.schema, KEEP_LATEST
                ).apply(summary_df, batch_id)

        self._start(
            name,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            interval,
        )
        return lambda: summary(table.read()) if summary else table.read()

    def _start(self, name: str, writer: DataStreamWriter, interval: str | None) -> None:
        query_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        self._queries.append(
            query_writer.option(
                "checkpointLocation", self._outputs.path(f"checkpoints/{name}")
            ).start()
        )


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and evaluate a batch so it can be reused and its state is committed even if the write is skipped."""
    with cached(batch):
        batch.count()
        yield batch


def _deduplicate_across_batches(
    batch: DataFrame, batch_id: int, key_col: str, path: str
) -> DataFrame:
    """Return the distinct rows of ``batch`` whose ``key_col`` value did not appear in any earlier batch.

    Seen keys never expire and are stored sorted on disk rather than in memory. Only the key ranges
    around the batch's keys are read, and only the matching keys are shuffled.
    """
    keys_df = batch.select(key_col).distinct()
    seen_table = IncrementalTable(
        batch.sparkSession, path, keys_df.schema, KEEP_ALL, sorted_by=[key_col]
    )
    seen_keys_df = seen_table.read(
        before_load=batch_id,
        narrowed=lambda df: rows_with_keys(df, keys_df, col(key_col)),
    )
    seen_table.apply(keys_df, batch_id)
    return batch.distinct().join(seen_keys_df, key_col, "left_anti")
