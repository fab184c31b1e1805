"""Helpers for running a streaming job and maintaining its output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txscore.files import join_path
from txscore.runtime import cached, create_local_df, scratch_scope, materialize_summary
from txscore.sources.stored_table import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads its current ``result``.

    A job checkpoints its offsets and state in its own folder, next to its output. When recreated
    with the same folder, it resumes from the checkpoint without losing or duplicating rows.
    """

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with ``every`` as its processing-time trigger interval."""
        return self._started(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._started(availableNow=True).awaitTermination()
        return self.result()

    def _started(self, **trigger) -> StreamingQuery:
        writer = self.writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        return writer.trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` on each batch, then deletes that call's scratch tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )


def publish_summary(
    summary_df: DataFrame,
    folder: str,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Overwrite a table with a small streaming aggregate after every micro-batch.

    Args:
        postprocess: transforms the aggregate into the published table. It may use operations that
            streaming DataFrames do not support.
    """
    spark = summary_df.sparkSession
    initial_df = postprocess(create_local_df(spark, [], summary_df.schema))
    table = VersionedTable(spark, join_path(folder, "table"), initial_df.schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(postprocess(evaluated(batch_df)), batch_id)

    def read_result() -> DataFrame:
        return initial_df if table.last_step() is None else table.read()

    return StreamJob(
        for_each_batch(summary_df, publish_batch, "complete"), folder, read_result
    )


def evaluated(aggregate_batch: DataFrame) -> DataFrame:
    """Fully materialize a stateful micro-batch and return its rows.

    Spark commits a batch's state as a side effect of computing it, so this is required even when
    the batch is replayed after a restart and its output is already written.

    Even a small state is spread over all shuffle partitions, and each task returns more metadata
    than data. Coalescing to one task per core reduces that overhead.
    """
    n_cores = aggregate_batch.sparkSession.sparkContext.defaultParallelism
    with cached(aggregate_batch.coalesce(n_cores)) as cached_df:
        # Compute all partitions at once; `materialize_summary` would run only a few tasks at a time.
        cached_df.count()
        return materialize_summary(cached_df)
