"""A commit log of numbered JSON records, used to resume a job after a restart."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txscore.files import Folder, escape_glob

_ENTRY_PATTERN = re.compile(r"(\d{12})\.json")


class Journal:
    """A log of small, immutable records keyed by ascending step number. Writes are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._last_seen: int | None = None

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return [
            int(match[1])
            for match in map(_ENTRY_PATTERN.fullmatch, self._folder.names())
            if match
        ]

    def last_step(self) -> int | None:
        """Return the last committed step, probing from a cached one to avoid relisting the folder."""
        if self._last_seen is None:
            self._last_seen = max(self.steps(), default=None)
        while self._last_seen is not None and self.has(self._last_seen + 1):
            self._last_seen += 1
        return self._last_seen

    def has(self, step: int) -> bool:
        return self._folder.has(_entry_name(step))

    def read(self, step: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_entry_name(step)))

    def table(self, schema: str) -> DataFrame:
        """Read all records on the executors, returning ``step`` and the fields of ``schema``."""
        reader = self._spark.read.schema(schema).option("pathGlobFilter", "*.json")
        return reader.json(escape_glob(self._folder.path)).selectExpr(
            "int(substring_index(_metadata.file_name, '.', 1)) AS step", "*"
        )

    def write(self, step: int, record: dict[str, Any]) -> None:
        """Commit a step. Committing the same step twice raises an error."""
        self._folder.create_text(_entry_name(step), json.dumps(record))
        self._last_seen = step


def _entry_name(step: int) -> str:
    return f"{step:012d}.json"
