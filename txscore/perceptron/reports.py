"""Reports that explain a perceptron's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from txscore.functions.literals import lookup_by_index
from txscore.perceptron.model import Perceptron


def compute_contributions(
    model: Perceptron, df: DataFrame, key: str = "tx_id"
) -> DataFrame:
    """Return the non-zero feature contributions to the activation of each row the model flags."""
    layout = model.layout
    weight = lookup_by_index(model.floats, "double", "slot")
    return (
        model.with_activation(layout.encode(df))
        .filter("activation >= 0")
        .select(key, "activation", inline(expr(layout.entries_sql)))
        .select(
            key,
            "activation",
            lookup_by_index(layout.names, "string", "slot").alias("feature"),
            "input",
            weight.alias("weight"),
            (weight * col("input")).alias("contribution"),
        )
        .filter("contribution != 0")
    )
