"""Assign cross-validation folds in a ``fold`` column and build train/validation splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from txscore.errors import InputError
from txscore.operators.columns import require_columns
from txscore.operators.ranking import (
    SortedPartitions,
    range_partition_and_sort,
    with_position,
)
from txscore.schema import LABEL


def assign_random_folds(
    df: DataFrame, key: str, folds: int = 2, seed: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """Add a seeded random ``fold`` column and a ``group_size`` column.

    In a group of n rows, each fold gets ``n // folds`` rows and the last also gets the remainder.
    Groups with fewer rows than folds get a null fold. Rows are ordered by a seeded hash of ``key``,
    so the result is independent of physical layout and of other groups. Rows with the same key
    are treated as duplicates.
    """
    _check_fold_count(folds)
    require_columns(df, [key, *within])
    ranked_df = with_position(df, [xxhash64(lit(seed), key), key], within)
    fold_sql = (
        f"int(least(position DIV nullif(group_size DIV {folds}, 0), {folds - 1}))"
    )
    return ranked_df.withColumn(
        "fold", expr(f"IF(group_size < {folds}, NULL, {fold_sql})")
    ).drop("position")


def find_undersized_groups(
    df: DataFrame, group_col: str, folds: int, expected: DataFrame | None = None
) -> DataFrame:
    """Return groups with ``n_rows`` below ``folds``, including those found only in ``expected``."""
    counts_df = df.select(group_col, lit(1).alias("n_rows"))
    if expected is not None:
        counts_df = counts_df.union(expected.select(group_col, lit(0)))
    group_sizes_df = counts_df.groupBy(group_col).agg(F.sum("n_rows").alias("n_rows"))
    return group_sizes_df.filter(col("n_rows") < folds)


def assign_stratified_folds(
    df: DataFrame,
    key: str,
    folds: int = 5,
    *,
    label: str = LABEL,
    ties: Sequence[str] = (),
    within: Sequence[str] = (),
    copy_no: str | None = None,
) -> DataFrame:
    """Add a non-randomized ``fold`` column that preserves each group's class proportions.

    Fold sizes match a round-robin assignment of the rows, one class at a time in order of first
    appearance. Each class is then split across the folds in contiguous blocks ordered by ``key``.

    Args:
        ties: tie-breaker columns for rows with the same key, sorted ascending with nulls last.
        copy_no: name of an optional output column that numbers those duplicates from 1.
    """
    _check_fold_count(folds)
    require_columns(df, [key, label, *ties, *within])
    output_cols = [*df.columns, *([copy_no] if copy_no else [])]
    class_cols = [*within, label]
    tie_order = [asc_nulls_last(name) for name in ties]
    sorted_df = range_partition_and_sort(
        df, [*class_cols, key], tie_order, joined=not copy_no
    )
    if copy_no:
        key_window = Window.partitionBy(*class_cols, key).orderBy(*tie_order or [key])
        sorted_df = sorted_df.withColumn(copy_no, row_number().over(key_window))

    partitions = SortedPartitions(sorted_df, class_cols)
    cumulative_window = Window.partitionBy(*within).orderBy("_first_key", label)
    spans_df = (
        partitions.spans(F.min(key).alias("_first_key"))
        .withColumn(
            "_first_key", F.min("_first_key").over(Window.partitionBy(*class_cols))
        )
        .withColumn(
            "_dealt", F.sum("span_size").over(cumulative_window) - col("group_size")
        )
    )
    fold_sizes = [
        f"group_size DIV {folds} + int(pmod({fold} - _dealt, {folds}) < group_size % {folds})"
        for fold in range(folds)
    ]
    fold_starts = {
        f"_start{fold}": expr(" + ".join(fold_sizes[:fold])) for fold in range(1, folds)
    }
    fold_sql = " + ".join(f"int(position >= {start})" for start in fold_starts)
    return partitions.rows_with(
        spans_df.withColumns(fold_starts).drop("_first_key", "_dealt")
    ).select(*output_cols, expr(fold_sql).alias("fold"))


def exclude_fold(folds_df: DataFrame, fold: int) -> DataFrame:
    """Return the training rows for one split: all folds except ``fold``."""
    return folds_df.filter(col("fold") != fold)


def mask_label(df: DataFrame, condition: Column, label: str = LABEL) -> DataFrame:
    """Set the label to null in rows that match ``condition``."""
    return df.withColumn(label, when(~condition, col(label)))


def holdout_splits(folds_df: DataFrame, folds: int, label: str = LABEL) -> DataFrame:
    """Build all splits by repeating each row per ``held_out_fold``, with ``side`` train or valid.

    Labels of validation rows are set to null.
    """
    is_held_out = col("fold") == col("held_out_fold")
    exploded_df = folds_df.filter("fold IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) AS held_out_fold"
    )
    splits_df = exploded_df.withColumn(
        "side", when(is_held_out, "valid").otherwise("train")
    )
    return mask_label(splits_df, is_held_out, label)


def training_splits(folds_df: DataFrame, folds: int, label: str = LABEL) -> DataFrame:
    """Return only the training rows from `holdout_splits`."""
    return holdout_splits(folds_df, folds, label).filter("side = 'train'").drop("side")


def _check_fold_count(folds: int) -> None:
    if folds < 2:
        raise InputError(f"cross-validation needs at least 2 folds, not {folds}")
