"""DuckDB SQL fragments shared by several jobs."""

from __future__ import annotations

from txscore.schema import (
    AMOUNTS,
    CATEGORICALS,
    TABLE_SCHEMAS,
    TEST,
    TRAIN,
    TREE_FEATURES,
)

FEATURES = ", ".join(TREE_FEATURES)
FEATURE_NAMES = f"(SELECT unnest({list(TREE_FEATURES)}) AS feature)"


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def whole(column: str) -> str:
    return f"coalesce(trunc({finite(column)}), 0)"


def enriched(relation: str) -> str:
    """Left-join ``relation`` to the three master tables, replacing non-finite numbers with null."""
    amounts = ", ".join(f"{finite(name)} AS {name}" for name in AMOUNTS)
    attributes = ", ".join(
        f"{finite(name)} AS {name}"
        for master_table in ("customers", "merchants", "terminals")
        for name in list(TABLE_SCHEMAS[master_table])[1:]
    )
    return f"""(
        SELECT x.* REPLACE ({amounts}), {attributes}
        FROM {relation} x
        LEFT JOIN customers c ON x.customer_id IS NOT DISTINCT FROM c.customer_id
        LEFT JOIN merchants m ON x.merchant_id IS NOT DISTINCT FROM m.merchant_id
        LEFT JOIN terminals t ON x.terminal_id IS NOT DISTINCT FROM t.terminal_id
    )"""


def unpivot_features(relation: str, id_columns: str = "") -> str:
    """Unpivot the tree features into ``feature`` and ``value`` columns."""
    values = ", ".join(f"{name}::DOUBLE" for name in TREE_FEATURES)
    return f"""(
        SELECT unnest({list(TREE_FEATURES)}) AS feature, unnest([{values}]) AS value, {id_columns}
        FROM {relation}
    )"""


def categories(relation: str, id_columns: str = "") -> str:
    """Unpivot the categorical columns into ``column_name`` and ``category`` columns."""
    values = ", ".join(f"coalesce({name}, 'nan')" for name in CATEGORICALS)
    return f"""(
        SELECT unnest({list(CATEGORICALS)}) AS column_name, unnest([{values}]) AS category, {id_columns}
        FROM {relation}
    )"""


def feature_value_expr(name_expr: str) -> str:
    """Build a CASE that selects the tree feature named by the SQL expression ``name_expr``."""
    cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in TREE_FEATURES)
    return f"CASE {name_expr} {cases} END"


def with_tree_scores(relation: str) -> str:
    """Add the saved tree's ``node_path``, ``p0``, ``p1`` and ``predicted`` to enriched rows."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT *, 'T' AS node_path FROM {relation}
            UNION ALL
            SELECT walk.* REPLACE (
                walk.node_path
                || if(coalesce({feature_value_expr("n.feature")} <= n.threshold, n.missing_left), 'L', 'R')
                AS node_path)
            FROM walk JOIN saved_tree n ON n.node_path = walk.node_path AND NOT n.is_leaf
        )
        SELECT walk.*, a / (a + b) AS p0, b / (a + b) AS p1, (b > a)::INT AS predicted
        FROM walk JOIN {SAVED_LEAVES} leaf USING (node_path)
    )"""


def with_activation(relation: str) -> str:
    """Add the saved perceptron's ``activation`` to ``relation``."""

    def weight_expr(name_expr: str) -> str:
        return f"coalesce((SELECT {finite('weight')} FROM saved_weights WHERE feature = {name_expr}), 0)"

    terms = [f"{weight_expr(repr(name))} * {whole(name)}" for name in AMOUNTS]
    terms.append(
        f"{weight_expr(repr('is_recurring_transaction'))} * coalesce(is_recurring_transaction::INT, 0)"
    )
    terms += [
        weight_expr(f"'{name}_' || coalesce({name}, 'nan')") for name in CATEGORICALS
    ]
    return f"(SELECT *, {' + '.join(terms)} + {weight_expr(repr('bias'))} AS activation FROM {relation})"


def with_tx_time(relation: str) -> str:
    """Add ``tx_time`` to ``relation`` by parsing ``tx_ts`` into a timezone-naive UTC timestamp."""
    pattern = (
        r"^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
        r"(?:Z|([+-])(\d\d):([0-5]\d))?)?$"
    )
    groups = ["day", "clock", "sign", "hours", "minutes"]
    utc_offset_minutes = """coalesce(try_cast(read.hours AS INT) * 60 + try_cast(read.minutes AS INT), 0)
              * if(read.sign = '-', -1, 1)"""
    return f"""(
        SELECT * EXCLUDE (read),
               CASE WHEN read.day >= '0001' AND abs({utc_offset_minutes}) <= 18 * 60
                    THEN try_cast(trim(read.day || ' ' || read.clock) AS TIMESTAMP)
                         - to_minutes({utc_offset_minutes}) END AS tx_time
        FROM (SELECT *, regexp_extract(trim(tx_ts, ' '), '{pattern}', {groups}) AS read FROM {relation})
    )"""


SAVED_LEAVES = """(
    SELECT node_path,
           n0 / (SELECT n0 FROM saved_tree WHERE node_path = 'T') AS a,
           n1 / (SELECT n1 FROM saved_tree WHERE node_path = 'T') AS b
    FROM saved_tree WHERE is_leaf
)"""

CONFUSION = """
    count(*) FILTER (tx_fraud = 1 AND predicted = 1) AS tp,
    count(*) FILTER (tx_fraud = 0 AND predicted = 1) AS fp,
    count(*) FILTER (tx_fraud = 0 AND predicted = 0) AS tn,
    count(*) FILTER (tx_fraud = 1 AND predicted = 0) AS fn
"""
LABEL_AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2"

LABELLED = f"(SELECT * FROM {TRAIN} WHERE tx_fraud IN (0, 1))"
ENRICHED_TRAIN = enriched(TRAIN)
ENRICHED_LABELLED = enriched(LABELLED)
ENRICHED_TEST = enriched(TEST)

VOCABULARY = f"""(
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY category = 'nan', category)::INT
               - 1 AS ordinal,
           count(*) AS n_rows,
           CASE WHEN ordinal > 0 THEN column_name || '_' || category END AS feature
    FROM {categories(TRAIN)} GROUP BY column_name, category
)"""

ACTIVE_INDICATORS = ", ".join(
    f"'{name}_' || coalesce({name}, 'nan')" for name in CATEGORICALS
)

INDICATOR_NAMES = f"""(
    SELECT coalesce(
        list(feature ORDER BY list_position({list(CATEGORICALS)}, column_name), ordinal), [])
    FROM {VOCABULARY} WHERE ordinal > 0
)"""
