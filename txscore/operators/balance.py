"""Class counts and balanced class weights for binary labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from txscore.functions.literals import quoted
from txscore.operators.columns import filter_labelled
from txscore.operators.enrich import lookup_join
from txscore.runtime import materialize_summary
from txscore.schema import LABEL


def count_classes(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count the rows per label as ``n_rows``, excluding null labels."""
    return df.filter(isnotnull(label)).groupBy(label).agg(count("*").alias("n_rows"))


def compute_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return ``n_rows`` and ``weight`` for each class (0 or 1) present in ``df``.

    The weight is ``n / (k * n_rows)`` for n labelled rows in k classes. This uses a single
    aggregation, so ``df`` may be a streaming DataFrame.
    """
    label_sql = quoted(label)
    return (
        df.selectExpr(
            f"count_if({label_sql} = 0) AS n0", f"count_if({label_sql} = 1) AS n1"
        )
        .selectExpr("n0", "n1", f"posexplode(array(n0, n1)) AS ({label_sql}, n_rows)")
        .filter("n_rows > 0")
        .selectExpr(
            label_sql,
            "n_rows",
            "(n0 + n1) / ((int(n0 > 0) + int(n1 > 0)) * n_rows) AS weight",
        )
    )


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Filter to labelled rows and add each row's class ``weight``."""
    df = filter_labelled(df, label)
    return lookup_join(
        df, materialize_summary(compute_class_weights(df, label).drop("n_rows")), label
    )


def class_balance_by_group(
    df: DataFrame, group_col: str, folds: int, label: str = LABEL
) -> DataFrame:
    """Return each group's size, fraud rate and a ``verdict`` on cross-validation eligibility."""
    counts_df = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        count_if(col(label) == 0).alias("n0"),
        count_if(col(label) == 1).alias("n1"),
    )
    return counts_df.selectExpr(
        "*",
        "n_rows - n0 - n1 AS n_unlabelled",
        "try_divide(n1, n0 + n1) AS fraud_rate",
        f"""CASE WHEN n0 + n1 < {folds} THEN 'too_small'
                 WHEN n0 = 0 OR n1 = 0 THEN 'one_class'
                 ELSE 'ok' END AS verdict""",
    )
