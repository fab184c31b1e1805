"""Test that Arrow batches sent to Python stay bounded, however many cached blocks a task reads."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from txscore.perceptron.shards import Shards
from txscore.tree.search import SplitSearch, split_search

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 2**20


def make_random_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "0 AS part", "int(id % 2) AS label", "rand(0) AS x"
    )


def measure_max_batch_bytes(blocks_df):
    """Return the largest Arrow batch size in bytes when a single task reads all of ``blocks_df``."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return max(
        size
        for (size,) in blocks_df.coalesce(1)
        .mapInArrow(get_batch_sizes, "size long")
        .collect()
    )


def test_split_search_limits_arrow_batch_size(spark):
    with split_search(
        make_random_df(spark, 600_000), ["x"], "label", 1, True
    ) as search:
        assert search.by_part.sum() == 600_000
        assert measure_max_batch_bytes(search._blocks) < MAX_BATCH_BYTES
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_block_cache_is_materialized_before_counting_bins(spark, monkeypatch):
    cache_states = []
    original_count_bins = SplitSearch.count_bins

    def count_bins_spy(search, regions):
        cache = (
            search._blocks._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        )
        cache_states.append(cache.cacheBuilder().isCachedColumnBuffersLoaded())
        return original_count_bins(search, regions)

    monkeypatch.setattr(SplitSearch, "count_bins", count_bins_spy)
    with split_search(make_random_df(spark, 100), ["x"], "label", 1, False):
        assert cache_states == [True]


def test_large_shard_is_read_in_bounded_batches(spark):
    with Shards(make_random_df(spark, 1_000_000), None, ()).kept_for(
        1
    ) as cached_shards:
        assert measure_max_batch_bytes(cached_shards.blocks) < MAX_BATCH_BYTES


def test_batch_size_config_is_restored_only_after_last_fold_exits(
    spark, session_setting
):
    session_setting(ARROW_BATCH_BYTES_KEY, "32m")
    small_shards, large_shards = (
        Shards(make_random_df(spark, n_rows), None, ()) for n_rows in (10, 1_000_000)
    )
    with pytest.raises(InterruptedError), ExitStack() as first_fold:
        first_fold.enter_context(small_shards.kept_for(1))
        with large_shards.kept_for(1) as cached_shards:
            first_fold.close()
            assert measure_max_batch_bytes(cached_shards.blocks) < MAX_BATCH_BYTES
            raise InterruptedError
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
