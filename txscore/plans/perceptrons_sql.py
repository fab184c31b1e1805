"""DuckDB SQL equivalent of the `model_table_refresh` job, run against the input tables."""

from txscore.plans.shared_sql import INDICATOR_NAMES, finite
from txscore.schema import AMOUNTS, RECURRING

REFRESHED_MODEL_TABLE = f"""
    SELECT inputs.slot, feature, coalesce({finite("weight")}, 0) AS weight,
           saved_weights.slot IS NOT NULL AS was_saved
    FROM (
        SELECT unnest(names) AS feature, (generate_subscripts(names, 1) - 1)::INT AS slot
        FROM (SELECT {["bias", *AMOUNTS, RECURRING]} || {INDICATOR_NAMES} AS names)) inputs
    LEFT JOIN saved_weights USING (feature)
"""
