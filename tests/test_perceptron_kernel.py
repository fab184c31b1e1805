"""Test that the perceptron kernel exactly matches a naive implementation using Python integers."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.naive_perceptron import train_examples
from txscore.perceptron import kernel
from txscore.perceptron.kernel import ShardTrainer, pieces

N_WEIGHTS = 6


def run_trainer(shards, weights, epochs, run_rows=None):
    """Train one model per shard of (a, b, slot, label) rows and return the weight deltas."""
    names = ["model", "_shard", "a", "b", "slot", "_label"]
    rows = [
        dict(zip(names, (n, n, *row)))
        for n, shard in enumerate(shards)
        for row in shard
    ]
    trainer = ShardTrainer(
        ["model"], ["a", "b"], ["slot"], epochs, weights, run_rows=run_rows
    )
    deltas = Counter()
    for batch in trainer(iter(pa.Table.from_pylist(rows).to_batches(max_chunksize=37))):
        for row in batch.to_pylist():
            deltas[row["model"], row["slot"]] += row["piece"] << row["shift"]
    return [
        [deltas[n, slot] for slot in range(len(weights))] for n in range(len(shards))
    ]


def naive_weight_delta(rows, weights, epochs):
    examples = [
        ([1, int(a), int(b), *(int(slot == n) for n in range(3, N_WEIGHTS))], label)
        for a, b, slot, label in rows
    ]
    return [
        new - old
        for new, old in zip(train_examples(examples, weights, epochs), weights)
    ]


def random_shard(rng, size, scale):
    def draw_value():
        return float(rng.randint(-5, 5) * rng.choice([1, scale]))

    return [
        (draw_value(), draw_value(), rng.randint(3, N_WEIGHTS), rng.randint(0, 1))
        for _ in range(size)
    ]


def test_learns_logical_and_with_expected_weights_per_epoch():
    rows = [(0.0, 0.0, 3, 0), (0.0, 1.0, 3, 0), (1.0, 0.0, 3, 0), (1.0, 1.0, 3, 1)]
    history = [
        run_trainer([rows], [0, 0, 0], epochs)[0] for epochs in (1, 2, 3, 4, 5, 500)
    ]
    assert history == [
        [0, 1, 1],
        [-1, 2, 1],
        [-2, 2, 1],
        [-2, 2, 2],
        [-3, 2, 1],
        [-3, 2, 1],
    ]


@pytest.mark.parametrize(
    "scale", [1, 3_000_001, 10**10 + 1, 2**50, 2**70, 2**1000], ids="{:.0e}".format
)
@pytest.mark.parametrize(
    "n_shards, longest", [(3, 150), (150, 6)], ids=["alone", "in lockstep"]
)
@pytest.mark.parametrize("first_bias", [0, Fraction(-7, 4)])
def test_matches_naive_perceptron_at_any_scale(scale, n_shards, longest, first_bias):
    rng = random.Random(scale)
    shards = [
        random_shard(rng, rng.randint(1, longest), scale) for _ in range(n_shards)
    ]
    weights = [first_bias, 1, -1, 0, 2, 0]
    assert run_trainer(shards, weights, 4) == [
        naive_weight_delta(rows, weights, 4) for rows in shards
    ]


@pytest.mark.parametrize("run_rows", [None, 10], ids=["alone", "in lockstep"])
def test_only_outlier_row_falls_back_to_exact_arithmetic(monkeypatch, run_rows):
    rows = random_shard(random.Random(3), 600, 1)
    fallbacks = []
    original = kernel._Weights.visit_exactly
    rows[300] = (1e10, 1.0, 3, 1)

    def spy_visit_exactly(weights, cells, values):
        fallbacks.append(values[1])
        original(weights, cells, values)

    monkeypatch.setattr(kernel._Weights, "visit_exactly", spy_visit_exactly)
    run_trainer([rows], [0] * N_WEIGHTS, 20, run_rows)
    assert set(fallbacks) == {1e10}


def test_result_is_independent_of_bundle_and_dense_block_sizes(monkeypatch):
    monkeypatch.setattr(kernel, "_BUNDLE_ROWS", 50)
    monkeypatch.setattr(kernel, "_DENSE_CELLS", 100)
    rng, weights = random.Random(1), [0] * N_WEIGHTS
    shards = [random_shard(rng, size, 1) for size in (37, 37, 200, 1, 74, 90)]
    assert run_trainer(shards, weights, 3) == [
        naive_weight_delta(rows, weights, 3) for rows in shards
    ]


def test_shard_split_into_runs_sums_their_weight_deltas():
    rows = random_shard(random.Random(2), 600, 1)
    weights = [0] * N_WEIGHTS
    run_deltas = [
        naive_weight_delta(rows[i : i + 10], weights, 3) for i in range(0, 600, 10)
    ]
    assert run_trainer([rows], weights, 3, run_rows=10) == [
        list(map(sum, zip(*run_deltas)))
    ]


@pytest.mark.parametrize("first_bias", [0, Fraction(-7, 4)])
def test_only_short_runs_bypass_lockstep_training(monkeypatch, first_bias):
    lockstep_run_lengths = []
    original = kernel._train_in_lockstep

    def spy_train_in_lockstep(rows, runs, *args):
        lockstep_run_lengths.extend(run.stop - run.start for run in runs)
        original(rows, runs, *args)

    monkeypatch.setattr(kernel, "_train_in_lockstep", spy_train_in_lockstep)
    rng = random.Random(4)
    weights = [first_bias, 1, -1, 0, 2, 0]
    shards = [random_shard(rng, size, 100) for size in [*range(1, 33)] * 3 + [33] * 50]
    assert run_trainer(shards, weights, 25) == [
        naive_weight_delta(rows, weights, 25) for rows in shards
    ]
    assert lockstep_run_lengths == [33] * 50


@given(st.integers(-(2**300), 2**300))
def test_pieces_fit_int64_and_reconstruct_value(value):
    assert sum(piece << shift for shift, piece in pieces(value)) == value
    assert all(abs(piece) < 2**63 for _, piece in pieces(value))
