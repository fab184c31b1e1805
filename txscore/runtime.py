"""Spark session utilities: scratch storage, caching, local DataFrames and concurrent actions."""

from __future__ import annotations

import contextvars
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txscore.errors import InputError
from txscore.files import ManagedFolder, file_size, join_path
from txscore.settings import Setting

# A summary table of at most this many rows is held in memory and may be broadcast.
SMALL_TABLE_ROWS = 50_000

# Each file size lookup costs a request on remote storage, so sample at most this many files.
_SIZE_SAMPLE_FILES = 128

# Arrow batches can reach 64 MiB by default, and a Python worker holds several at a time.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 * 2**20

# Per session: the reference count for `small_arrow_batches` and the original config value.
_small_batch_users: dict[SparkSession, tuple[int, str | None]] = {}
_small_batch_lock = threading.Lock()

_scope: contextvars.ContextVar[list[ManagedFolder] | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on one machine falls back to a temporary folder. A cluster has to name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txscore-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Allocate a folder on shared storage, cleaned up by the enclosing `scratch_scope`, if any."""
    folder = ManagedFolder(
        spark, join_path(get_shared_folder(spark), "txscore"), purpose
    )
    scratch_folders = _scope.get()
    if scratch_folders is not None:
        scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    DataFrames that read them must not be used afterwards.
    """
    scratch_folders: list[ManagedFolder] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared storage, where they survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_folder(spark, purpose).path
    rows.write.options(**options or {}).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size for sending large rows, such as packed blocks, to Python.

    The setting is session-wide, so its original value is restored only when the last concurrent
    caller exits.
    """
    with _small_batch_lock:
        ref_count, original = _small_batch_users.get(
            spark, (0, spark.conf.get(_ARROW_BATCH_SETTING, None))
        )
        spark.conf.set(_ARROW_BATCH_SETTING, _SMALL_BATCH_BYTES)
        _small_batch_users[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _small_batch_lock:
            ref_count, original = _small_batch_users.pop(spark)
            if ref_count > 1:
                _small_batch_users[spark] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(_ARROW_BATCH_SETTING)
            else:
                spark.conf.set(_ARROW_BATCH_SETTING, original)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small in-memory DataFrame via Arrow, so later scans need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(
    rows: DataFrame, limit_setting: Setting[int], description: str
) -> list[Row]:
    """Collect ``rows`` to the driver; raise `InputError` if the count exceeds ``limit_setting``."""
    limit = limit_setting.of(rows.sparkSession)
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise InputError(
            f"too many {description}: raise {limit_setting.name} to allow more than {limit}"
        )
    return collected


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Compute a summary once, so the optimizer knows whether it is small enough to broadcast.

    Up to `SMALL_TABLE_ROWS` rows become an in-memory DataFrame; a larger summary is checkpointed.
    """
    spark = summary_df.sparkSession
    collected = summary_df.limit(SMALL_TABLE_ROWS + 1).collect()
    if len(collected) <= SMALL_TABLE_ROWS:
        return create_local_df(spark, collected, summary_df.schema)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return summary_df.checkpoint()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for file-backed tables."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input file size of ``rows`` from a sample. Joins do not inflate it."""
    files = sorted(rows.inputFiles())
    sample = files[:: len(files) // _SIZE_SAMPLE_FILES + 1]
    return (
        sum(file_size(rows.sparkSession, uri) for uri in sample)
        * len(files)
        // max(len(sample), 1)
    )


def partition_count_args(rows: DataFrame, min_partitions: int) -> list[int]:
    """Return the leading count argument for a repartition; empty if the default is enough."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [min_partitions] if min_partitions > shuffle_partitions else []


def is_in_memory(rows: DataFrame) -> bool:
    """Return whether ``rows`` comes from `create_local_df` with at most filters and projections."""
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def coalesce_if_local(rows: DataFrame) -> DataFrame:
    """Coalesce an in-memory DataFrame to one partition to avoid writing a file per core."""
    return rows.coalesce(1) if is_in_memory(rows) else rows


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
