"""Test that single-epoch rounds read compressed blocks, so rows are serialized to Python once."""

from functools import partial

import pytest

from txscore.perceptron.shards import Shards
from txscore.plans import perceptrons

JOBS = {
    "comparison": partial(perceptrons.model_comparison, max_leaves=2, epochs=2),
    "warm start": partial(perceptrons.perceptron_warm_start, epochs=2),
    "random folds": perceptrons.kfold_evaluate,
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_every_round_reads_cached_blocks(spark, odd_dir, monkeypatch, job):
    scanned_sources, original_train = [], Shards.train

    def spy_train(shards, *args):
        deltas_df = original_train(shards, *args)
        source = deltas_df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        scanned_sources.append((source.nodeName(), source.schema().simpleString()))
        return deltas_df

    monkeypatch.setattr(Shards, "train", spy_train)
    assert job(spark, odd_dir).collect()
    assert set(scanned_sources) == {("InMemoryRelation", "struct<block:binary>")}
