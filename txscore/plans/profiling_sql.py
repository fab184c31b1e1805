"""DuckDB SQL equivalents of the `txscore.plans.profiling` jobs, run against the input tables."""

from txscore.plans.shared_sql import (
    ENRICHED_LABELLED,
    ENRICHED_TEST,
    ENRICHED_TRAIN,
    FEATURE_NAMES,
    LABELLED,
    categories,
    unpivot_features,
    finite,
    with_tx_time,
)
from txscore.schema import AMOUNTS, LABELLED_PAYMENT_SCHEMA, TRAIN

CLASS_COUNTS = f"""
    SELECT tx_fraud, count(*) AS n_rows FROM {ENRICHED_TRAIN}
    WHERE tx_fraud IS NOT NULL GROUP BY tx_fraud
"""

FILE_CLASS_BALANCE = """
    SELECT source_file, count(*) AS n_rows,
           count(*) FILTER (tx_fraud = 0) AS n0,
           count(*) FILTER (tx_fraud = 1) AS n1,
           n_rows - n0 - n1 AS n_unlabelled,
           n1 / nullif(n0 + n1, 0) AS fraud_rate,
           CASE WHEN n0 + n1 < 2 THEN 'too_small' WHEN n0 * n1 = 0 THEN 'one_class' ELSE 'ok' END
               AS verdict
    FROM transactions_train GROUP BY source_file
"""

BALANCED_ROW_WEIGHTS = f"""
    SELECT row_no, tx_fraud,
           count(*) OVER ()
               / (count(DISTINCT tx_fraud) OVER () * count(*) OVER (PARTITION BY tx_fraud))
               AS weight
    FROM {ENRICHED_LABELLED}
"""

TEST_FEATURE_SUMMARY = f"""
    SELECT feature, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value,
           quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75,
           max(value) AS max_value
    FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features(ENRICHED_TEST)} USING (feature)
    GROUP BY feature
"""

FEATURE_PROFILE_BY_CLASS = f"""
    SELECT feature, tx_fraud, count(value) AS n_values, count(*) - count(value) AS n_missing,
           avg(value) AS mean, stddev_samp(value) AS std, quantile_cont(value, 0.5) AS q50
    FROM {unpivot_features(ENRICHED_LABELLED, "tx_fraud")} GROUP BY feature, tx_fraud
"""

TRAIN_TEST_SHIFT = f"""
    WITH trained AS (
        SELECT feature, avg((value IS NULL)::INT) AS train_missing, avg(value) AS train_mean,
               stddev_samp(value) AS spread, min(value) AS low, max(value) AS high
        FROM {unpivot_features(ENRICHED_TRAIN)} GROUP BY feature
    ), tested AS (
        SELECT feature, avg((value IS NULL)::INT) AS test_missing, avg(value) AS test_mean,
               count(*) FILTER (value < low OR value > high) AS n_outside
        FROM {unpivot_features(ENRICHED_TEST)} LEFT JOIN trained USING (feature) GROUP BY feature
    )
    SELECT feature, train_missing, test_missing, train_mean, test_mean,
           (test_mean - train_mean) / nullif(spread, 0) AS shift,
           coalesce(n_outside, 0) AS n_outside
    FROM {FEATURE_NAMES} LEFT JOIN trained USING (feature) LEFT JOIN tested USING (feature)
"""

MISSING_VALUES_PER_FILE = " UNION ALL ".join(f"""
    SELECT source_file, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({finite(name) if name in AMOUNTS else name}) AS n_missing,
           n_missing / n_rows AS missing_share
    FROM transactions_train GROUP BY source_file
    """ for name in LABELLED_PAYMENT_SCHEMA)

FRAUD_RATE_BY_CATEGORY = f"""
    SELECT column_name, category,
           count(*) FILTER (tx_fraud = 0) AS n0,
           count(*) FILTER (tx_fraud = 1) AS n1,
           avg(tx_fraud) AS fraud_rate,
           avg(tx_fraud) / (SELECT nullif(avg(tx_fraud), 0) FROM {LABELLED}) AS lift
    FROM {categories(LABELLED, "tx_fraud")} GROUP BY column_name, category
"""

TIMESTAMP_QUALITY = f"""
    SELECT source_file, count(tx_time) AS n_ok,
           count(*) FILTER (coalesce(trim(tx_ts, ' '), '') = '') AS n_missing,
           count(*) - n_ok - n_missing AS n_unreadable,
           min(tx_time) AS first_time, max(tx_time) AS last_time
    FROM {with_tx_time(TRAIN)} GROUP BY source_file
"""

CONFLICTING_LABELS = f"""
    SELECT tx_id, count(*) FILTER (tx_fraud = 0) AS n0, count(*) FILTER (tx_fraud = 1) AS n1,
           last(tx_fraud ORDER BY row_no) AS last_label
    FROM {LABELLED} WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(DISTINCT tx_fraud) = 2
"""
