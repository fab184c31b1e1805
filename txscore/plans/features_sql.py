"""DuckDB reference queries over the input tables for the jobs in `txscore.plans.features`."""

from txscore.plans.shared_sql import (
    ENRICHED_LABELLED,
    ENRICHED_TEST,
    FEATURES,
    INDICATOR_NAMES,
    ACTIVE_INDICATORS,
    VOCABULARY,
    categories,
    with_tx_time,
    whole,
)
from txscore.schema import AMOUNTS, TEST, TRAIN

_INDICATORS = f"[(name IN ({ACTIVE_INDICATORS}))::INT::DOUBLE FOR name IN names]"

FEATURES_AND_LABEL = f"""
    SELECT row_no, [{FEATURES}]::DOUBLE[] AS features, tx_fraud AS label FROM {ENRICHED_LABELLED}
"""

PARSED_TIMES = f"""
    SELECT row_no, tx_time,
           CASE WHEN coalesce(trim(tx_ts, ' '), '') = '' THEN 'missing'
                WHEN tx_time IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome
    FROM {with_tx_time(TRAIN)}
"""

NUMERIC_CASTS = f"""
    SELECT tx_id, [{FEATURES}]::DOUBLE[] AS as_double,
           [try_cast(trunc(value) AS BIGINT) FOR value IN as_double] AS as_long
    FROM {ENRICHED_TEST}
"""

CATEGORY_VOCABULARY = f"SELECT * FROM {VOCABULARY}"

VOCABULARY_GAPS = f"""
    SELECT source_file, column_name, count(found)::INT AS n_categories,
           arg_min(category, ordinal) FILTER (found) AS first_category,
           min(ordinal) FILTER (found) = 0 AS same_first,
           coalesce(list(category ORDER BY ordinal) FILTER (found IS NULL), []) AS absent
    FROM (SELECT DISTINCT source_file, column_name FROM {categories(TRAIN, "source_file")})
    JOIN {VOCABULARY} USING (column_name)
    LEFT JOIN (SELECT DISTINCT *, true AS found FROM {categories(TRAIN, "source_file")})
        USING (source_file, column_name, category)
    GROUP BY source_file, column_name
"""

UNSEEN_CATEGORIES = f"""
    SELECT column_name, category, count(*) AS n_rows,
           count(*) / (SELECT count(*) FROM transactions_test) AS share
    FROM {categories(TEST)} ANTI JOIN {categories(TRAIN)} USING (column_name, category)
    GROUP BY column_name, category
"""

ONE_HOT_TEST_ROWS = f"""
    SELECT tx_id, {_INDICATORS} AS indicators
    FROM (SELECT *, {INDICATOR_NAMES} AS names FROM transactions_test)
"""

PERCEPTRON_INPUTS = f"""
    SELECT source_file, row_no, tx_time,
           [1, {", ".join(map(whole, AMOUNTS))}, coalesce(is_recurring_transaction::INT, 0)]
               || {_INDICATORS} AS inputs,
           tx_fraud AS label
    FROM (SELECT *, {INDICATOR_NAMES} AS names FROM {with_tx_time(ENRICHED_LABELLED)})
"""

STRATIFIED_FOLDS = f"""
    WITH copies AS (
        SELECT row_no, tx_fraud,
               row_number() OVER (PARTITION BY row_no ORDER BY {FEATURES})::INT AS copy_no,
               min(row_no) OVER (PARTITION BY tx_fraud) AS first_of_class
        FROM {ENRICHED_LABELLED}
    ), dealt AS (
        SELECT *,
               row_number() OVER (PARTITION BY tx_fraud ORDER BY row_no, copy_no) AS place,
               (row_number() OVER (ORDER BY first_of_class, row_no, copy_no) - 1) % 5 AS hand
        FROM copies
    ), blocks AS (
        SELECT tx_fraud, hand::INT AS fold,
               row_number() OVER (PARTITION BY tx_fraud ORDER BY hand) AS place
        FROM dealt
    )
    SELECT row_no, copy_no, tx_fraud, fold FROM dealt JOIN blocks USING (tx_fraud, place)
"""

HOLDOUT_SPLITS = f"""
    SELECT held_out_fold, row_no, copy_no,
           if(fold = held_out_fold, 'valid', 'train') AS side,
           CASE WHEN fold != held_out_fold THEN tx_fraud END AS label
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out_fold FROM ({STRATIFIED_FOLDS}))
"""

FOLD_LEAKAGE = f"""
    WITH folded AS (
        SELECT f.*, tx_id FROM ({STRATIFIED_FOLDS}) f JOIN transactions_train USING (row_no)
    )
    SELECT fold, count(*) AS n_rows, count(*) FILTER (leaks) AS n_leaked,
           count(*) FILTER (leaks AND tx_fraud = 1) AS n_leaked_fraud
    FROM (
        SELECT *, EXISTS (FROM folded o WHERE o.tx_id = f.tx_id AND o.fold != f.fold) AS leaks
        FROM folded f)
    GROUP BY fold
"""
