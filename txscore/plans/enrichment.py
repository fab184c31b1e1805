"""Jobs that join transactions to the master tables, or audit those joins.

Join keys are compared as exact strings with null-safe equality. Duplicate master keys fan out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators.columns import non_finite_to_null
from txscore.operators.enrich import lookup_join
from txscore.operators.join_audit import join_coverage, find_duplicate_keys
from txscore.schema import JOIN_KEYS, MASTER_KEYS, TEST, TRAIN
from txscore.sources.data_folder import DataFolder


def left_lookup_join(
    spark: SparkSession, data_dir: str, *, master_list: str = "terminals"
) -> DataFrame:
    """Left join the training transactions to one master table and flag the matched rows."""
    data = DataFolder(spark, data_dir)
    join_key = MASTER_KEYS[master_list]
    master_df = non_finite_to_null(data.table(master_list))
    joined_df = lookup_join(
        data.train("row_no", join_key), master_df, join_key, matched="matched"
    )
    return joined_df.select(
        "row_no", join_key, "matched", *master_df.drop(join_key).columns
    )


def star_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide training table, with customer, merchant and terminal attributes."""
    return DataFolder(spark, data_dir).enriched(TRAIN)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions with no match or multiple matches in each master table."""
    data = DataFolder(spark, data_dir)
    data.open(TRAIN, TEST, *MASTER_KEYS)
    splits = {"train": data.train(*JOIN_KEYS), "test": data.test(*JOIN_KEYS)}
    return join_coverage(splits, data.masters(attributes=()))


def repeated_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate master keys and the number of extra training rows they produce in a join."""
    data = DataFolder(spark, data_dir)
    data.open(TRAIN, *MASTER_KEYS)
    return find_duplicate_keys(data.train(*JOIN_KEYS), data.masters())
