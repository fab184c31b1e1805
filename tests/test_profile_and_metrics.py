"""Tests for summary statistics, approximate quantiles and approximate distinct counts."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.support.compare import run_sql, collect_tuples
from txscore.plans import profiling
from txscore.plans.shared_sql import ENRICHED_TRAIN
from txscore.schema import TREE_FEATURES


def test_approx_quartiles_are_within_rank_error_tolerance(spark, medium_dir):
    table = run_sql(medium_dir, f"SELECT * FROM {ENRICHED_TRAIN}")
    summary = profiling.describe_numeric_approx(spark, medium_dir).collect()
    assert [row.feature for row in summary] == list(TREE_FEATURES)
    for row in summary:
        values = sorted(table[row.feature].drop_null().to_pylist())
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert (row.mean, row.std) == pytest.approx(
            (np.mean(values), np.std(values, ddof=1))
        )
        for quantile, estimate in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1
            )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = run_sql(data_dir, "SELECT * FROM transactions_train")
    estimates = profiling.distinct_counts_approx(spark, data_dir).collect()
    assert len(estimates) == 13
    for row in estimates:
        values = table[row.column_name].drop_null()
        assert (row.n_values, row.has_null) == (len(values), len(values) < len(table))
        assert row.n_distinct == pytest.approx(len(values.unique()), rel=0.05)
