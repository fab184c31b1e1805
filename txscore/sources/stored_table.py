"""Parquet tables updated in numbered steps with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txscore.files import Folder, ManagedFolder, escape_glob, join_path
from txscore.runtime import coalesce_if_local, create_local_df
from txscore.sources.journal import Journal

# An upsert compacts the table only once it has this many parts.
MAX_PARTS = 16


class AppendOnlyTable:
    """An append-only table partitioned by ``step``. A replayed step overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, step int"

    def add(self, df: DataFrame, step: int) -> None:
        coalesce_if_local(df).write.mode("overwrite").parquet(
            self._folder.child(f"step={step}")
        )

    def read(self) -> DataFrame:
        """Return all rows, each with the ``step`` that added it."""
        if not self._folder.exists():
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            escape_glob(self._folder.path)
        )


class VersionedTable:
    """A table of Parquet parts, with a journal that lists the active parts after each step.

    A step writes its new part before its journal entry, so commits are atomic for readers.
    A committed step that is replayed after a restart is skipped.

    Args:
        merge: reduces the rows of each key to one row, for `upsert`. It must be commutative and
            associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._journal = Journal(spark, join_path(path, "journal"))
        self._written: list[ManagedFolder] = []

    def last_step(self) -> int | None:
        return self._journal.last_step()

    def read(self) -> DataFrame:
        """Return the table as of the last committed step; empty before the first commit."""
        parts = self._parts(self.last_step())
        df = self._scan(parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def replace(self, df: DataFrame, step: int) -> None:
        """Overwrite the table with ``df``."""
        if (parts := self._parts_before(step)) is not None:
            self._commit(step, df, kept=[], previous=parts)

    def upsert(self, df: DataFrame, step: int) -> None:
        """Upsert ``df``, which must have one row per key.

        Usually only ``df`` is written and merging is deferred to `read` (merge-on-read), so the
        cost of a step scales with the size of the update rather than the table.
        """
        if (parts := self._parts_before(step)) is None:
            return
        if len(parts) < MAX_PARTS:
            self._commit(step, df, kept=parts, previous=parts)
        else:
            compacted_df = self._merge(self._scan(parts).unionByName(df))
            self._commit(step, compacted_df, kept=[], previous=parts)

    def _parts_before(self, step: int) -> list[str] | None:
        """Return the table's current parts, or None if ``step`` is already committed."""
        last_step = self.last_step()
        return (
            None
            if last_step is not None and step <= last_step
            else self._parts(last_step)
        )

    def _parts(self, step: int | None) -> list[str]:
        return [] if step is None else self._journal.read(step)["parts"]

    def _scan(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        paths = (escape_glob(join_path(self._path, part)) for part in parts)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self, step: int, df: DataFrame, kept: list[str], previous: list[str]
    ) -> None:
        new_part = ManagedFolder(self._spark, self._path, f"step{step}")
        coalesce_if_local(df).write.parquet(new_part.path)
        self._journal.write(step, {"parts": [*kept, new_part.name]})

        # Parts written by this run are deleted one step after they are superseded, which
        # gives readers of the previous version time to finish.
        for superseded in [part for part in self._written if part.name not in previous]:
            superseded.remove()
            self._written.remove(superseded)
        self._written.append(new_part)
