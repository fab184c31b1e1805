"""DuckDB SQL equivalents of the `txscore.plans.scoring` jobs, run against the input tables."""

from txscore.plans.shared_sql import (
    ENRICHED_TEST,
    ENRICHED_TRAIN,
    ACTIVE_INDICATORS,
    with_activation,
    with_tree_scores,
    feature_value_expr,
    whole,
)
from txscore.schema import AMOUNTS, TEST

_SCORED_TEST = with_tree_scores(ENRICHED_TEST)

TREE_PREDICTIONS = f"SELECT tx_id, node_path, p0, p1, predicted FROM {_SCORED_TEST}"

SCORE_FILE = f"SELECT nullif(tx_id, '') AS tx_id, p1 AS tx_fraud FROM {_SCORED_TEST}"

DECISION_PATHS = f"""
    SELECT tx_id, p1 AS score, length(n.node_path)::INT AS step_no, feature, threshold,
           {feature_value_expr("feature")} AS feature_value,
           starts_with(x.node_path, n.node_path || 'L') AS went_left
    FROM {_SCORED_TEST} x JOIN saved_tree n ON starts_with(x.node_path, n.node_path)
    WHERE p1 > 0.5 AND NOT is_leaf
"""

REVIEW_QUEUE = f"""
    SELECT row_number() OVER (ORDER BY score DESC, tx_amount DESC NULLS LAST, tx_id)::INT
               AS queue_no, *
    FROM (
        SELECT tx_id, max(p1) AS score, max(tx_amount) AS tx_amount
        FROM {_SCORED_TEST} WHERE tx_id IS NOT NULL GROUP BY tx_id)
    QUALIFY queue_no <= 100
"""

MERCHANT_RISK = f"""
    SELECT merchant_id, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
           avg(p1) AS mean_score,
           count(*) FILTER (p1 > 0.5) AS n_flagged,
           count(*) FILTER (tx_fraud = 1) AS n_fraud,
           count(*) FILTER (p1 > 0.5 AND tx_fraud = 1) AS n_caught,
           count(*) FILTER (p1 > 0.5 AND tx_fraud = 0) AS n_false_alarms
    FROM {with_tree_scores(ENRICHED_TRAIN)} GROUP BY merchant_id
"""

PERCEPTRON_PREDICTIONS = f"""
    SELECT tx_id, activation, (activation >= 0)::INT::DOUBLE AS predicted FROM {with_activation(TEST)}
"""

PERCEPTRON_TERMS = f"""
    SELECT tx_id, activation, feature,
           CASE feature {" ".join(f"WHEN '{name}' THEN {whole(name)}" for name in AMOUNTS)}
                WHEN 'is_recurring_transaction' THEN coalesce(is_recurring_transaction::INT, 0)
                ELSE 1 END AS input,
           weight, weight * input AS contribution
    FROM {with_activation(TEST)}
    JOIN saved_weights
        ON feature IN ('bias', 'is_recurring_transaction', {ACTIVE_INDICATORS}) OR feature IN {AMOUNTS}
    WHERE activation >= 0 AND isfinite(weight) AND contribution != 0
"""

MODEL_DISAGREEMENTS = f"""
    SELECT tx_id, p1, activation, if(p1 > 0.5, 'tree', 'perceptron') AS flagged_by
    FROM {with_activation(_SCORED_TEST)} WHERE (p1 > 0.5) != (activation >= 0)
"""
