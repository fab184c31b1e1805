"""Review queue and merchant risk reports built from scored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, desc_nulls_last, expr, row_number

from txscore.functions.numeric import finite_or_null
from txscore.schema import LABEL


def build_review_queue(scored_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` transaction IDs by ``p1``, breaking ties by descending amount."""
    per_tx_df = (
        scored_df.filter("tx_id IS NOT NULL")
        .groupBy("tx_id")
        .agg(
            F.max("p1").alias("score"),
            F.max(finite_or_null("tx_amount")).alias("tx_amount"),
        )
    )
    sort_order = [desc("score"), desc_nulls_last("tx_amount"), asc("tx_id")]
    queue_no = row_number().over(Window.orderBy(*sort_order))
    return (
        per_tx_df.orderBy(*sort_order)
        .limit(limit)
        .select(queue_no.alias("queue_no"), "*")
    )


def aggregate_merchant_risk(scored_df: DataFrame) -> DataFrame:
    """Compute row and customer counts, mean score and fraud detection counts per merchant.

    Pre-aggregates by merchant and customer to spread large merchants across tasks and avoid skew.
    """
    is_flagged = "predicted = 1"
    is_fraud = f"{LABEL} = 1"
    is_genuine = f"{LABEL} = 0"
    count_conditions = {
        "n_flagged": is_flagged,
        "n_fraud": is_fraud,
        "n_caught": f"{is_flagged} AND {is_fraud}",
        "n_false_alarms": f"{is_flagged} AND {is_genuine}",
    }
    per_customer_df = scored_df.groupBy("merchant_id", "customer_id").agg(
        count("*").alias("n_rows"),
        F.sum("p1").alias("score"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
    )
    return per_customer_df.groupBy("merchant_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("customer_id").alias("n_customers"),
        (F.sum("score") / F.sum("n_rows")).alias("mean_score"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
