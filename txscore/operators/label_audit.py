"""Audit duplicate transactions for label conflicts and cross-validation leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by

from txscore.operators.columns import filter_labelled
from txscore.schema import LABEL


def find_label_conflicts(df: DataFrame) -> DataFrame:
    """Return each ``tx_id`` with conflicting labels, its class counts and last loaded label."""
    return (
        filter_labelled(df.filter("tx_id IS NOT NULL"))
        .groupBy("tx_id")
        .agg(
            count_if(col(LABEL) == 0).alias("n0"),
            count_if(col(LABEL) == 1).alias("n1"),
            max_by(LABEL, "row_no").alias("last_label"),
        )
        .filter("n0 > 0 AND n1 > 0")
    )


def fold_leakage(folds_df: DataFrame) -> DataFrame:
    """Count each fold's rows, plus the rows and fraud rows that share an ID with another fold.

    These transactions also appear in the training data, so they inflate validation scores.
    """
    id_counts_df = folds_df.groupBy("tx_id", "fold").agg(
        count("*").alias("n_rows"), F.sum(LABEL).alias("n_fraud")
    )
    leak_flag_sql = (
        "tx_id IS NOT NULL AND count(*) OVER (PARTITION BY tx_id) > 1 AS leaks"
    )
    return (
        id_counts_df.selectExpr("*", leak_flag_sql)
        .groupBy("fold")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(IF(leaks, n_rows, 0)) AS n_leaked"),
            expr("sum(IF(leaks, n_fraud, 0)) AS n_leaked_fraud"),
        )
    )
