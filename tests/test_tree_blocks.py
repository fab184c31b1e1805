"""Block aggregation uses bounded memory regardless of how many blocks a task processes."""

import gc
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from txscore.tree import blocks
from txscore.tree.blocks import Region

LEFT_CONDITIONS = ((0, 0.5, True, True),)
SHAPE = (2, 1, 3)

AGGREGATORS = {
    "folds and refit": partial(
        blocks.tally_bins,
        regions=[Region((0, 2), LEFT_CONDITIONS), Region((0, 1, 2), LEFT_CONDITIONS)],
        n_cells=6,
    ),
    "root": partial(blocks.tally_bins, regions=[Region((0,))], n_cells=6),
    "exact thresholds": partial(
        blocks.tally_values,
        regions=[Region((0,), LEFT_CONDITIONS)],
        open_bins=[{0: {0: 0}}],
        shape=SHAPE,
    ),
    "earlier periods": partial(
        blocks.tally_bins,
        regions=[Region((2,), LEFT_CONDITIONS), Region((0, 2), LEFT_CONDITIONS)],
        n_cells=6,
    ),
    "held-out rows": partial(
        blocks.tally_classes, regions=[Region((1,), LEFT_CONDITIONS)]
    ),
}


@pytest.fixture
def no_garbage_collection():
    gc.collect()
    gc.disable()
    yield
    gc.enable()


@pytest.mark.usefixtures("no_garbage_collection")
@pytest.mark.parametrize("tally", AGGREGATORS.values(), ids=AGGREGATORS)
def test_blocks_are_released_after_aggregation(tally):
    row_ids = np.arange(5000)
    batch = pa.record_batch(
        {"part": row_ids % 3, "label": row_ids % 2, "x": row_ids / 5000}
    )
    allocated_bytes = []

    def generate_blocks():
        for _ in range(30):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield from blocks.pack(iter([batch]), np.array([[0.5, np.inf]]))

    assert sum(map(len, tally(generate_blocks())))
    assert allocated_bytes[-1] <= allocated_bytes[3]


def test_counts_compress_losslessly_to_under_two_bytes_per_cell():
    counts = np.random.default_rng(0).poisson(3, 20_000)
    counts[7] = 2**40
    index = np.flatnonzero(counts)[::-1]
    (compressed,) = blocks.deflate(
        iter([pa.record_batch({"index": index, "count": counts[index]})])
    )
    decompressed = np.zeros_like(counts)
    np.add.at(decompressed, *blocks.inflate(compressed["deflated"][0].as_py()))
    assert np.array_equal(decompressed, counts)
    assert compressed.nbytes < 2 * len(index)


def measure_search_peak_bytes(training_parts):
    """Return the peak bytes allocated to count one block's values, with one tree per entry."""
    row_ids = np.arange(48_000)
    input_batch = pa.record_batch(
        {"part": row_ids % 12, "label": row_ids % 2, "x": row_ids / 96_000}
    )
    (block,) = blocks.pack(iter([input_batch]), np.array([[0.5, np.inf]]))
    regions = [Region(tuple(parts)) for parts in training_parts]
    count_batches = blocks.tally_values(
        iter([block]), regions, [{0: {0: 0}}] * len(regions), SHAPE
    )
    tracemalloc.start()
    try:
        total = sum(
            batch[name].to_numpy().sum()
            for batch in count_batches
            for name in ("n0", "n1")
        )
        assert total == 4000 * sum(map(len, training_parts))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_split_search_memory_does_not_grow_with_period_count():
    prior_periods = [range(test_period) for test_period in range(1, 12)]
    assert measure_search_peak_bytes(
        prior_periods * 4
    ) < 1.5 * measure_search_peak_bytes(prior_periods)


def test_split_search_memory_does_not_grow_with_fold_count():
    train_folds = [[part for part in range(12) if part != fold] for fold in range(12)]
    assert measure_search_peak_bytes(train_folds) < 1.5 * measure_search_peak_bytes(
        train_folds[:6]
    )
