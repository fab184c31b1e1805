"""Session settings, given like any other: ``--conf spark.txscore.maxCategories=100000``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting[T: (int, bool)]:
    """A Spark config key and its default value."""

    name: str
    default: T

    def of(self, spark: SparkSession) -> T:
        raw_value = spark.conf.get(self.name, str(self.default))
        return (
            raw_value.lower() == "true"
            if isinstance(self.default, bool)
            else int(raw_value)
        )


# Models and schemas are serialized with every task. These limits prevent accidentally loading a
# large one, such as the vocabulary of an id column. Raising them does not affect results.
MAX_CATEGORIES = Setting("spark.txscore.maxCategories", 100_000)
MAX_WEIGHTS = Setting("spark.txscore.maxWeights", 200_000)
MAX_TREE_NODES = Setting("spark.txscore.maxTreeNodes", 8_191)
MAX_CSV_COLUMNS = Setting("spark.txscore.maxCsvColumns", 10_000)

# Whether to quarantine a CSV table's malformed records. Otherwise the job fails on the first one.
QUARANTINE_BAD_RECORDS = Setting("spark.txscore.quarantineBadRecords", False)
