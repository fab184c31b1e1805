"""Ranking metrics for raw fraud scores: exact ROC AUC and threshold curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    when,
)

from txscore.functions.literals import lookup_by_index
from txscore.operators.columns import filter_labelled
from txscore.operators.ranking import with_running_totals
from txscore.runtime import create_local_df
from txscore.schema import LABEL

# Round to this many decimals so that scores differing only by floating-point noise count as ties.
SCORE_DECIMALS = 6


def compute_threshold_curves(
    df: DataFrame,
    score_cols: Mapping[str, str],
    rounded: Sequence[str] = (),
    label: str = LABEL,
) -> DataFrame:
    """Compute TPR, FPR and precision per model, using each distinct score as an inclusive cutoff.

    Args:
        score_cols: mapping from model name to score column.
        rounded: the models whose scores are rounded to `SCORE_DECIMALS` first.
    """
    return _cumulative_class_counts(df, score_cols, rounded, label).selectExpr(
        "model",
        "point_no",
        "score AS cutoff",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS hit_rate",
    )


def compute_roc_auc(
    df: DataFrame,
    score_cols: Mapping[str, str],
    rounded: Sequence[str] = (),
    label: str = LABEL,
) -> DataFrame:
    """Compute ROC AUC per model: the probability that a fraud row scores above a genuine row.

    Ties count as half. Concordant pairs are counted from running totals, avoiding a cross join.
    """
    pair_counts_df = _cumulative_class_counts(
        df, score_cols, rounded, label
    ).selectExpr("model", "n0", "n1", "n0 * (tp - n1 / 2) AS lost")
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(model, 0, 0, 0.0) for model in score_cols],
        pair_counts_df.schema,
    )
    return (
        pair_counts_df.union(zero_counts_df)
        .groupBy("model")
        .agg(
            F.sum("n0").alias("n0"),
            F.sum("n1").alias("n1"),
            expr("try_divide(sum(lost), double(sum(n0)) * sum(n1)) AS auc"),
        )
    )


def _cumulative_class_counts(
    df: DataFrame, score_cols: Mapping[str, str], rounded: Sequence[str], label: str
) -> DataFrame:
    """Return class counts per model and score, with running totals in descending score order."""
    unpivoted_df = filter_labelled(df, label).select(
        label, posexplode(array(*score_cols.values())).alias("model_no", "score")
    )
    # Rounding is slow, so aggregate first and round only the distinct scores.
    raw_counts_df = unpivoted_df.groupBy("model_no", "score").agg(
        count_if(col(label) == 0).alias("n0"), count_if(col(label) == 1).alias("n1")
    )
    model = lookup_by_index(score_cols, "string", "model_no")
    score = col("score")
    score = when(model.isin(*rounded), F.round(score, SCORE_DECIMALS)).otherwise(score)
    counts_df = raw_counts_df.groupBy(model.alias("model"), score.alias("score")).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    totals = {"point_no": lit(1), "tp": col("n1"), "fp": col("n0")}
    return with_running_totals(counts_df, totals, [desc("score")], within=["model"])
