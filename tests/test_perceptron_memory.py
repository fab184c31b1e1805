"""Tests for per-task memory usage when training a perceptron on large files."""

import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from txscore.perceptron.kernel import ShardTrainer

WIDTH, BATCH_ROWS = 26, 2000


def measure_peak_bytes(trainer, n_batches, n_files=1):
    """Return peak bytes allocated to train one model per file, with `n_batches` batches each."""
    ids = np.arange(BATCH_ROWS)
    columns = {"x": ids % 90.0, "slot": 2 + ids % 24, "_label": np.int32(ids % 25 == 0)}
    batches = (
        pa.record_batch(
            {**columns, **dict.fromkeys(["model", "_shard"], np.full(BATCH_ROWS, n))}
        )
        for n in range(n_files)
        for _ in range(n_batches)
    )
    tracemalloc.start()
    try:
        assert sum(map(len, trainer(batches))) == n_files * WIDTH
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "weight, n_files",
    [(0, 1), (-405, 1), (0, 2)],
    ids=["from zeros", "warm start", "two folds"],
)
def test_single_epoch_peak_memory_does_not_grow_with_file_size(weight, n_files):
    trainer = ShardTrainer(["model"], ["x"], ["slot"], 1, [Fraction(weight)] * WIDTH)
    _warm_up, small_peak, large_peak = (
        measure_peak_bytes(trainer, n, n_files) for n in (1, 3, 30)
    )
    assert large_peak < 1.5 * small_peak


def test_large_file_is_densified_once_across_epochs(monkeypatch):
    block_sizes, original = [], np.put_along_axis

    def spy_put_along_axis(dense, *args, **kwargs):
        block_sizes.append((len(dense), dense.itemsize))
        original(dense, *args, **kwargs)

    monkeypatch.setattr(np, "put_along_axis", spy_put_along_axis)
    ids = np.arange(400_000)
    columns = {"x": ids % 90.0, "_label": np.int32(ids % 2500 == 0), "_shard": 0 * ids}
    trainer = ShardTrainer([], ["x"], [], 3, [Fraction(0)] * WIDTH)
    assert list(trainer(iter([pa.record_batch(columns)])))
    assert sum(n_rows for n_rows, _ in block_sizes) == len(ids)
    assert {itemsize for _, itemsize in block_sizes} == {2}
