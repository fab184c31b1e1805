"""SQL for approximate aggregates based on mergeable, fixed-size sketches."""

from __future__ import annotations

from collections.abc import Iterable

# At this size a KLL sketch has a rank error below 0.0002 with 99% confidence, and is exact
# for fewer values than its size.
QUANTILE_SKETCH_SIZE = 16_384

# A distinct-count sketch of 2**14 entries has a standard error of 0.8%, and is exact below that.
_DISTINCT_SKETCH_BITS = 14


def quantiles_sql(
    expr: str, ranks: Iterable[float], size: int = QUANTILE_SKETCH_SIZE
) -> str:
    """Build SQL for the array of approximate quantiles at ``ranks`` (0 to 1); null if no values."""
    ranks_sql = f"from_json('{[float(rank) for rank in ranks]}', 'array<double>')"
    sketch = f"kll_sketch_agg_double({expr}, {size})"
    return f"IF(count({expr}) > 0, kll_sketch_get_quantile_double({sketch}, {ranks_sql}), NULL)"


def distinct_count_sql(expr: str) -> str:
    """Build a SQL aggregate for the approximate number of distinct non-null values.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect its
    estimate. Values are hashed first because the sketch would ignore empty strings.
    """
    hashed = f"IF({expr} IS NULL, NULL, xxhash64({expr}))"
    return f"theta_sketch_estimate(theta_sketch_agg({hashed}, {_DISTINCT_SKETCH_BITS}))"
