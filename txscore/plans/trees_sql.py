"""DuckDB SQL equivalents of the single-split `txscore.plans.trees` jobs, over the input tables."""

from txscore.plans.shared_sql import (
    ENRICHED_LABELLED,
    ENRICHED_TEST,
    FEATURE_NAMES,
    unpivot_features,
    feature_value_expr,
)
from txscore.schema import TREE_FEATURES


def _impurity(n0: str, n1: str) -> str:
    return f"coalesce({n0} * {n1} / nullif({n0} * all1 + {n1} * all0, 0), 0)"


BEST_SPLIT_PER_FEATURE = f"""
    WITH counts AS (
        SELECT feature, value, sum(1 - tx_fraud) AS n0, sum(tx_fraud) AS n1
        FROM {unpivot_features(ENRICHED_LABELLED, "tx_fraud")} GROUP BY feature, value
    ), cuts AS (
        SELECT feature, (value + lead(value) OVER upward) / 2 AS threshold,
               sum(n0) OVER upward AS below0, sum(n1) OVER upward AS below1,
               sum(n0) OVER whole AS all0, sum(n1) OVER whole AS all1,
               sum(if(value IS NULL, n0, 0)) OVER whole AS missing0,
               sum(if(value IS NULL, n1, 0)) OVER whole AS missing1
        FROM counts
        WINDOW whole AS (PARTITION BY feature),
               upward AS (PARTITION BY feature ORDER BY value NULLS LAST)
    ), rated AS (
        SELECT feature, threshold,
               (below0 + side * missing0)::BIGINT AS left_n0,
               (below1 + side * missing1)::BIGINT AS left_n1,
               (all0 - left_n0)::BIGINT AS right_n0,
               (all1 - left_n1)::BIGINT AS right_n1,
               if(missing0 + missing1 > 0, side = 1, left_n0 + left_n1 > right_n0 + right_n1)
                   AS missing_left,
               {_impurity("all0", "all1")} - {_impurity("left_n0", "left_n1")}
                   - {_impurity("right_n0", "right_n1")} AS gain
        FROM (SELECT *, unnest([0, 1]) AS side FROM cuts WHERE threshold IS NOT NULL)
        QUALIFY row_number() OVER (
            PARTITION BY feature ORDER BY round(gain, 14) DESC, threshold, side) = 1
    )
    SELECT feature, threshold, missing_left, gain, left_n0, left_n1, right_n0, right_n1
    FROM {FEATURE_NAMES} LEFT JOIN rated USING (feature)
"""

SINGLE_RULE_SCORES = f"""
    WITH rule AS (
        SELECT * FROM ({BEST_SPLIT_PER_FEATURE})
        WHERE left_n0 + right_n0 > 0 AND left_n1 + right_n1 > 0
        ORDER BY round(gain, 14) DESC, list_position({list(TREE_FEATURES)}, feature) LIMIT 1
    )
    SELECT tx_id, feature, threshold,
           coalesce(b / (a + b), (SELECT avg(DISTINCT tx_fraud) FROM {ENRICHED_LABELLED}))
               AS tx_fraud
    FROM (
        SELECT *, coalesce({feature_value_expr("feature")} <= threshold, missing_left) AS goes_left,
               if(goes_left, left_n0, right_n0) / (left_n0 + right_n0) AS a,
               if(goes_left, left_n1, right_n1) / (left_n1 + right_n1) AS b
        FROM {ENRICHED_TEST} LEFT JOIN rule ON true)
"""
