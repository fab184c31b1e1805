"""DuckDB reference queries over the input tables for the jobs in `txscore.plans.enrichment`."""

from txscore.plans.shared_sql import ENRICHED_TRAIN, finite
from txscore.schema import MASTER_KEYS, TABLE_SCHEMAS

TERMINAL_LOOKUP = f"""
    SELECT row_no, x.terminal_id, coalesce(found, false) AS matched,
           {finite("x_terminal_id")} AS x_terminal_id,
           {finite("y_terminal__id")} AS y_terminal__id
    FROM transactions_train x
    LEFT JOIN (SELECT *, true AS found FROM terminals) t
        ON x.terminal_id IS NOT DISTINCT FROM t.terminal_id
"""

WIDE_TRAINING_TABLE = f"SELECT * FROM {ENRICHED_TRAIN}"

JOIN_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, '{master}' AS master_list,
           count(*) AS n_rows,
           count(*) FILTER (x.{key} IS NULL) AS n_null_key,
           count(*) FILTER (copies IS NULL) AS n_unmatched,
           count(*) FILTER (copies > 1) AS n_multiplied,
           coalesce(sum(coalesce(copies, 1)), 0)::BIGINT AS n_joined_rows,
           (SELECT count(*)
            FROM (SELECT {key} FROM {master} EXCEPT SELECT {key} FROM transactions_{side}))
               AS n_unused_keys
    FROM transactions_{side} x
    LEFT JOIN (SELECT {key}, count(*) AS copies FROM {master} GROUP BY {key}) m
        ON x.{key} IS NOT DISTINCT FROM m.{key}
    """ for side in ("train", "test") for master, key in MASTER_KEYS.items())

REPEATED_KEYS = " UNION ALL ".join(f"""
    SELECT '{master}' AS master_list, key_value, n_copies, n_variants,
           coalesce(uses, 0) AS n_transactions,
           n_transactions * (n_copies - 1) AS n_extra_rows
    FROM (
        SELECT {key} AS key_value, count(*) AS n_copies,
               count(DISTINCT [{", ".join(map(finite, list(TABLE_SCHEMAS[master])[1:]))}]) AS n_variants
        FROM {master} GROUP BY {key} HAVING count(*) > 1)
    LEFT JOIN (SELECT {key}, count(*) AS uses FROM transactions_train GROUP BY {key})
        ON key_value IS NOT DISTINCT FROM {key}
    """ for master, key in MASTER_KEYS.items())
