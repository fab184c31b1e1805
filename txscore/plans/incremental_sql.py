"""DuckDB reference queries for the `txscore.plans.incremental` jobs once all input is processed."""

from txscore.plans.ingest_sql import ACCEPTED_RECORDS
from txscore.plans.shared_sql import (
    CONFUSION,
    ENRICHED_LABELLED,
    ENRICHED_TEST,
    ENRICHED_TRAIN,
    FEATURE_NAMES,
    LABEL_AUC,
    LABELLED,
    SAVED_LEAVES,
    with_activation,
    unpivot_features,
    with_tx_time,
    with_tree_scores,
)
from txscore.schema import TEST

CURRENT_SCORES = f"""
    SELECT tx_id, row_no, source_file, tx_fraud, max(p1) AS score,
           count(*) OVER (PARTITION BY tx_id) AS n_versions
    FROM {with_tree_scores(ENRICHED_TRAIN)} WHERE tx_id IS NOT NULL
    GROUP BY tx_id, row_no, source_file, tx_fraud
    QUALIFY row_no = max(row_no) OVER (PARTITION BY tx_id)
"""

TREE_SCORES = (
    f"SELECT tx_id, p1 AS tx_fraud, predicted FROM {with_tree_scores(ENRICHED_TEST)}"
)

PERCEPTRON_ALERTS = f"""
    SELECT tx_id, max(activation) AS activation, count(*) AS n_flagged
    FROM {with_activation(TEST)} WHERE tx_id IS NOT NULL AND activation >= 0 GROUP BY tx_id
"""

INGESTED_RECORDS = f"""
    SELECT * FROM ({ACCEPTED_RECORDS}) WHERE starts_with(file_name, 'transactions_train')
"""

CLASS_WEIGHTS = f"""
    SELECT tx_fraud, count(*) AS n_rows,
           sum(count(*)) OVER () / (count(*) OVER () * n_rows) AS weight
    FROM {LABELLED} GROUP BY tx_fraud
"""

TEST_FEATURE_PROFILE = f"""
    SELECT feature, count(value) AS n_values, count(seen) - count(value) AS n_missing,
           avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value, max(value) AS max_value
    FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features(ENRICHED_TEST, "true AS seen")} USING (feature)
    GROUP BY feature
"""

DAILY_METRICS = f"""
    SELECT tx_time::DATE AS tx_day, {CONFUSION},
           100 * (tp + tn) / count(*) AS accuracy_pct, {LABEL_AUC} AS auc
    FROM {with_tx_time(with_tree_scores(ENRICHED_LABELLED))} GROUP BY tx_day
"""

REFRESHED_LEAVES = f"""
    SELECT node_path, rows0, rows1, new_b / nullif(new_a + new_b, 0) AS p1, b / (a + b) AS saved_p1
    FROM (
        SELECT node_path, a, b,
               count(*) FILTER (tx_fraud = 0) AS rows0, count(*) FILTER (tx_fraud = 1) AS rows1,
               rows0 / greatest(sum(rows0) OVER (), 1) AS new_a,
               rows1 / greatest(sum(rows1) OVER (), 1) AS new_b
        FROM {SAVED_LEAVES} LEFT JOIN {with_tree_scores(ENRICHED_LABELLED)} USING (node_path)
        GROUP BY node_path, a, b)
"""
