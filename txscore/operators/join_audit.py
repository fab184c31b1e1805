"""Audit joins to the master tables using key counts, without executing the joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, expr, lit

from txscore.functions.literals import lookup_by_index, quoted
from txscore.operators.columns import non_finite_to_null
from txscore.operators.enrich import MasterList
from txscore.runtime import create_local_df

_MASTER_SIDE = -1


def join_coverage(
    sides: Mapping[str, DataFrame], masters: Sequence[MasterList]
) -> DataFrame:
    """Count unmatched rows, join fan-out and unused keys per transaction table and master table.

    Keys from all tables are counted in a single shuffle with partial aggregation, so a hot key
    contributes only one row per task.
    """
    spark = masters[0].rows.sparkSession
    # Add one uncounted placeholder row per master table so that empty tables are still reported.
    key_dfs = [
        create_local_df(
            spark,
            [(master_index, None, None) for master_index in range(len(masters))],
            "list_no int, key_value string, side_no int",
        )
    ]
    for side_no, transactions_df in enumerate(sides.values()):
        key_dfs.append(
            _explode_join_keys(transactions_df, masters).withColumn(
                "side_no", lit(side_no)
            )
        )
    for master_index, master in enumerate(masters):
        key_sql = f"string({quoted(master.key)})"
        key_dfs.append(
            master.rows.selectExpr(str(master_index), key_sql, str(_MASTER_SIDE))
        )

    side_no = col("side_no")
    key_counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("list_no", "key_value")
        .agg(
            count_if(side_no == _MASTER_SIDE).alias("copies"),
            array(*(count_if(side_no == i) for i in range(len(sides)))).alias(
                "per_side"
            ),
        )
        .selectExpr(
            "list_no", "key_value", "copies", "posexplode(per_side) AS (side_no, uses)"
        )
    )
    return key_counts_df.groupBy(
        lookup_by_index(sides, "string", "side_no").alias("side"),
        _master_name_column(masters),
    ).agg(
        expr("sum(uses) AS n_rows"),
        expr("sum(IF(key_value IS NULL, uses, 0)) AS n_null_key"),
        expr("sum(IF(copies = 0, uses, 0)) AS n_unmatched"),
        expr("sum(IF(copies > 1, uses, 0)) AS n_multiplied"),
        expr("sum(uses * greatest(copies, 1)) AS n_joined_rows"),
        expr("count_if(copies > 0 AND uses = 0) AS n_unused_keys"),
    )


def find_duplicate_keys(
    transactions_df: DataFrame, masters: Sequence[MasterList]
) -> DataFrame:
    """Return each duplicate master table key with the number of extra rows it adds to a join."""
    duplicates_df = reduce(
        DataFrame.union,
        (_find_duplicate_master_keys(master, i) for i, master in enumerate(masters)),
    )
    key_counts_df = (
        _explode_join_keys(transactions_df, masters)
        .groupBy("list_no", "key_value")
        .count()
    )
    n_transactions = coalesce("count", lit(0))
    join_condition = expr("r.list_no = u.list_no AND r.key_value <=> u.key_value")
    return (
        duplicates_df.alias("r")
        .join(key_counts_df.alias("u"), join_condition, "left")
        .select("r.*", "count")
        .select(
            _master_name_column(masters),
            "key_value",
            "n_copies",
            "n_variants",
            n_transactions.alias("n_transactions"),
            (n_transactions * (col("n_copies") - 1)).alias("n_extra_rows"),
        )
    )


def _find_duplicate_master_keys(master: MasterList, master_index: int) -> DataFrame:
    variants_df = (
        non_finite_to_null(master.rows)
        .groupBy(*map(quoted, master.rows.columns))
        .count()
    )
    return (
        variants_df.groupBy(col(master.key).cast("string").alias("key_value"))
        .agg(F.sum("count").alias("n_copies"), count("*").alias("n_variants"))
        .filter("n_copies > 1")
        .withColumn("list_no", lit(master_index))
    )


def _explode_join_keys(
    transactions_df: DataFrame, masters: Sequence[MasterList]
) -> DataFrame:
    keys_sql = ", ".join(f"string({quoted(master.key)})" for master in masters)
    return transactions_df.selectExpr(
        f"posexplode(array({keys_sql})) AS (list_no, key_value)"
    )


def _master_name_column(masters: Sequence[MasterList]) -> Column:
    return lookup_by_index(
        (master.name for master in masters), "string", "list_no"
    ).alias("master_list")
