"""DuckDB reference queries over the input tables for the jobs in `txscore.plans.evaluation`."""

from txscore.plans.shared_sql import (
    CONFUSION,
    ENRICHED_LABELLED,
    LABEL_AUC,
    LABELLED,
    with_activation,
    with_tree_scores,
)

_SCORED = with_tree_scores(ENRICHED_LABELLED)
_RAW_SCORES = f"""(
    SELECT tx_fraud, unnest(['tree', 'perceptron']) AS model,
           unnest([p1, round(activation, 6)]) AS score
    FROM {with_activation(_SCORED)}
)"""

PERCEPTRON_ACCURACY = f"""
    SELECT source_file, count(*) AS n_rows,
           count(*) FILTER ((activation >= 0) = (tx_fraud = 1)) AS n_correct,
           100 * n_correct / nullif(n_rows, 0) AS accuracy_pct
    FROM {with_activation(LABELLED)} GROUP BY ROLLUP (source_file)
"""

TREE_LABEL_AUC = f"""
    SELECT source_file, {CONFUSION}, {LABEL_AUC} AS auc FROM {_SCORED} GROUP BY ROLLUP (source_file)
"""

RANKING_AUC = f"""
    SELECT model, count(*) FILTER (tx_fraud = 0) AS n0, count(*) FILTER (tx_fraud = 1) AS n1,
           (sum(middle_rank) FILTER (tx_fraud = 1) - n1 * (n1 + 1) / 2) / nullif(n0 * n1, 0) AS auc
    FROM (SELECT unnest(['tree', 'perceptron']) AS model)
    LEFT JOIN (
        SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
                  + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS middle_rank
        FROM {_RAW_SCORES}) USING (model)
    GROUP BY model
"""

THRESHOLD_CURVES = f"""
    SELECT model, row_number() OVER downward AS point_no, cutoff,
           (sum(n1) OVER downward)::BIGINT AS tp,
           (sum(n0) OVER downward)::BIGINT AS fp,
           tp / nullif(sum(n1) OVER (PARTITION BY model), 0) AS tpr,
           fp / nullif(sum(n0) OVER (PARTITION BY model), 0) AS fpr,
           tp / (tp + fp) AS hit_rate
    FROM (
        SELECT model, round(score, 6) AS cutoff, sum(1 - tx_fraud) AS n0, sum(tx_fraud) AS n1
        FROM {_RAW_SCORES} GROUP BY model, cutoff)
    WINDOW downward AS (PARTITION BY model ORDER BY cutoff DESC)
"""

TREE_NODE_REPORT = f"""
    WITH passing AS (
        SELECT n.node_path, is_leaf, feature, threshold,
               count(*) FILTER (tx_fraud = 0) AS rows0, count(*) FILTER (tx_fraud = 1) AS rows1
        FROM saved_tree n LEFT JOIN {_SCORED} x ON starts_with(x.node_path, n.node_path)
        GROUP BY ALL
    ), weighted AS (
        SELECT *, max(rows0) OVER () AS all0, max(rows1) OVER () AS all1,
               (all0 + all1) / greatest(sign(all0) + sign(all1), 1) AS class_mass,
               rows0 / greatest(all0, 1) AS a, rows1 / greatest(all1, 1) AS b
        FROM passing
    )
    SELECT node_path,
           if(is_leaf, NULL, feature) AS feature, if(is_leaf, NULL, threshold) AS threshold,
           rows0, rows1, a * class_mass AS mass0, b * class_mass AS mass1,
           2 * a * b / nullif(pow(a + b, 2), 0) AS gini,
           CASE WHEN a + b > 0 THEN (b > a)::INT END AS predicted
    FROM weighted
"""
