"""Test that a two-pass aggregation reads its upstream lookup tables only once."""

import pytest
from txscore.operators.enrich import lookup_join
from txscore.schema import LABEL
from txscore.tree.binning import quantile_bins


@pytest.fixture
def counted_lookup(spark):
    """Return a join helper for a four-row lookup table and an accumulator of lookup rows read."""
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    lookup_df = spark.range(4).selectExpr("id", "double(id) AS x")
    lookup_df = lookup_df.mapInArrow(count_rows, lookup_df.schema)

    def make_joined_df(n_rows):
        return lookup_join(
            spark.range(n_rows).selectExpr("id", f"id % 2 AS {LABEL}"), lookup_df, "id"
        )

    return make_joined_df, n_rows_read


def test_bin_edges_and_counts_reuse_broadcast(counted_lookup):
    make_joined_df, n_rows_read = counted_lookup
    (bins,) = quantile_bins(make_joined_df(5), ["x"]).collect()
    assert (bins.n_missing, bins.lows, bins.counts1) == (1, [0, 1, 2, 3], [0, 1, 0, 1])
    assert n_rows_read.value == 4
