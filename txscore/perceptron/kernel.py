"""Executor-side kernel for the sequential perceptron update rule.

Each update depends on the previous one, so training cannot be written as a Spark expression. Spark
encodes, shards and sorts the rows and aggregates the results; this module only trains the shards
of one partition.

Weights are stored in units of the learning rate, so a misclassification adds or subtracts the row's
integer inputs. Sums are computed in doubles, and any row whose sign could be affected by rounding
is recomputed in exact arithmetic, so results are exact for amounts of any magnitude. The module
imports nothing from the package because it is serialized to the executors by value.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import lru_cache
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Arbitrary-precision integers are serialized as 64-bit pieces: the sum of ``piece * 2**shift``.
PIECE_BITS = 62
CHANGE_COLUMNS = "slot int, shift int, piece bigint, n_runs bigint"

BLOCK_COLUMNS = "block binary"

# Integer addition and multiplication in doubles are exact below this limit.
EXACT_DOUBLE_LIMIT = 2.0**52
LARGEST_DOUBLE = sys.float_info.max

# Small shards are buffered until there are this many rows to train together.
_BUNDLE_ROWS = 262_144
# With at least this many runs, vectorizing across runs is faster than training them sequentially.
_MIN_VECTORIZED_RUNS = 40
# Runs that fit a one-word bitmask (one bit per row) can skip to their next mistakes in a batch.
_SHORT_RUN_ROWS = 32
_MIN_SHORT_RUNS, _SHORT_RUNS_AT_ONCE = 16, 1024
# Number of rows scanned at a time for the next mistake, and number of inputs per dense block.
_LOOKAHEAD_ROWS = 40
_DENSE_CELLS = 2**16
# Maximum number of a run's dense inputs cached across epochs, in the narrowest lossless dtype.
_MAX_CACHED_CELLS = 2**26


@dataclass(frozen=True)
class ShardTrainer:
    """A ``mapInArrow`` function that trains complete shards, each sorted in training order.

    It yields the summed weight change and the number of runs in that sum, per model and slot.

    Attributes:
        start: the initial weights of each run, unless ``own_starts`` overrides them for its model.
        run_rows: if set, shards are split into independently trained runs of at most this many rows.
        streamed: the shards too large for memory, mapped to their weight changes from earlier
            epochs. They are trained for one more epoch, batch by batch.
        reported_by: the key columns of the output; defaults to the model columns.
    """

    model_columns: Sequence[str]
    number_columns: Sequence[str]
    slot_columns: Sequence[str]
    epochs: int
    start: Sequence[Fraction]
    own_starts: Mapping[tuple, Sequence[Fraction]] = field(default_factory=dict)
    run_rows: int | None = None
    streamed: Mapping[int, Sequence[int]] = field(default_factory=dict)
    reported_by: Sequence[str] = ()

    @property
    def keys(self) -> Sequence[str]:
        """The key columns that precede `CHANGE_COLUMNS` in the output."""
        return self.reported_by or self.model_columns

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streamed_results: dict[int, tuple[pa.Table, list[int]]] = {}
        for table in _rebatch_by_shard(self._train_streamed(batches, streamed_results)):
            bounds = _shard_bounds(table)
            models = table.take(bounds[:-1])
            shard_runs = [
                _split_into_runs(first, end, self.run_rows)
                for first, end in pairwise(bounds)
            ]
            changes = _train_shards(
                *self._signed_inputs(table),
                shard_runs,
                self._starts(models),
                self.epochs,
            )
            yield from self._as_batches(
                models, changes, [len(runs) for runs in shard_runs]
            )
        for model, change in streamed_results.values():
            yield from self._as_batches(model, [change], [1])

    def _train_streamed(
        self,
        batches: Iterator[pa.RecordBatch],
        results: dict[int, tuple[pa.Table, list[int]]],
    ) -> Iterator[pa.RecordBatch]:
        """Record each streamed shard's model and weight change in ``results``; yield the other rows.

        A single epoch reads each row only once, so in that case any shard that may span batches is
        streamed too.
        """
        open_shards = []
        zero_change = [0] * len(self.start)
        for batch in filter(len, batches):
            shard_ids = batch["_shard"].to_numpy()
            streamed_ids = [*self.streamed, *open_shards]
            if self.epochs == 1 and not self.run_rows:
                open_shards = [shard_ids[-1]]
            is_streamed = np.isin(
                shard_ids, np.array(streamed_ids + open_shards, np.int64)
            )
            for shard_id in np.unique(shard_ids[is_streamed]).tolist():
                rows = pa.Table.from_batches([batch.filter(shard_ids == shard_id)])
                prior_change = self.streamed.get(shard_id, zero_change)
                model, total_change = results.get(shard_id) or (
                    rows.take([0]),
                    prior_change,
                )
                initial_weights = [
                    weight + delta
                    for weight, delta in zip(*self._starts(model), total_change)
                ]
                (change,) = _train_shards(
                    *self._signed_inputs(rows),
                    [[slice(0, len(rows))]],
                    [initial_weights],
                    1,
                )
                results[shard_id] = model, [
                    total + delta for total, delta in zip(total_change, change)
                ]
            yield batch.filter(~is_streamed)

    def _starts(self, models: pa.Table) -> list[Sequence[Fraction]]:
        return [
            self.own_starts.get(
                tuple(row[name] for name in self.model_columns), self.start
            )
            for row in models.to_pylist()
        ]

    def _signed_inputs(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's slots and input values, with the values negated for genuine rows."""
        n_fixed = 1 + len(self.number_columns)
        positions = np.arange(n_fixed + len(self.slot_columns), dtype=np.int32)
        slots = np.tile(positions, (rows.num_rows, 1))
        values = np.ones(slots.shape)
        for position, name in enumerate(self.number_columns, start=1):
            values[:, position] = rows[name].to_numpy()
        for position, name in enumerate(self.slot_columns, start=n_fixed):
            slots[:, position] = rows[name].to_numpy()
        values[slots == len(self.start)] = 0
        values *= (2 * rows["_label"].to_numpy() - 1)[:, None]
        return slots, values

    def _as_batches(
        self, models: pa.Table, changes: list[list[int]], n_runs: list[int]
    ):
        records = [
            (shard, slot, shift, piece, 0 if shift else n_runs[shard])
            for shard, shard_changes in enumerate(changes)
            for slot, change in enumerate(shard_changes)
            for shift, piece in pieces(change)
        ]
        shard, slot, shift, piece, run_counts = np.array(records, dtype=np.int64).T
        columns = {name: models[name].take(shard) for name in self.keys}
        columns.update(slot=slot.astype(np.int32), shift=shift.astype(np.int32))
        return pa.table({**columns, "piece": piece, "n_runs": run_counts}).to_batches()


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each non-empty batch into one compressed ``block``."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in filter(len, batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def unpack(
    blocks: Iterator[pa.RecordBatch], then: Callable = iter
) -> Iterator[pa.RecordBatch]:
    """Lazily deserialize the blocks written by `pack` and apply ``then`` to the batch iterator."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return then(
        pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()
        for batch in blocks
        for block in batch["block"]
    )


def nearest_double(number: Fraction | int) -> float:
    """Return the finite double closest to a number of any magnitude."""
    return float(max(-LARGEST_DOUBLE, min(number, LARGEST_DOUBLE)))


def pieces(value: int) -> list[tuple[int, int]]:
    """Split an integer into (shift, piece) pairs, starting with shift 0."""
    sign = -1 if value < 0 else 1
    magnitude = abs(value)
    shifts = range(0, max(magnitude.bit_length(), 1), PIECE_BITS)
    return [
        (shift, sign * (magnitude >> shift & (1 << PIECE_BITS) - 1)) for shift in shifts
    ]


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that end on shard boundaries."""
    buffered, n_buffered, last_shard_id = [], 0, None
    for batch in batches:
        shard_ids = batch["_shard"].to_numpy()
        if (
            n_buffered >= _BUNDLE_ROWS
            and (new_shard_rows := np.flatnonzero(shard_ids != last_shard_id)).size
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, new_shard_rows[0])])
            buffered = []
            n_buffered = 0
            batch = batch.slice(new_shard_rows[0])
        if batch.num_rows:
            buffered.append(batch)
            n_buffered = n_buffered + batch.num_rows
            last_shard_id = shard_ids[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _shard_bounds(rows: pa.Table) -> list[int]:
    shard_ids = rows["_shard"].to_numpy()
    return [
        0,
        *(np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1).tolist(),
        len(shard_ids),
    ]


def _split_into_runs(first: int, end: int, max_rows: int | None) -> list[slice]:
    """Split the row range ``[first, end)`` into nearly equal runs of at most ``max_rows`` rows."""
    n_runs = math.ceil((end - first) / max_rows) if max_rows else 1
    boundaries = (first + (end - first) * n // n_runs for n in range(n_runs + 1))
    return [slice(*bounds) for bounds in pairwise(boundaries)]


class _TrainingRows(NamedTuple):
    """Signed inputs and the indices (cells) of their run's weights in the flat weight array.

    Attributes:
        limits: per-row thresholds; a floating-point sum at or above its threshold guarantees that
            the row is classified correctly.
        may_round: whether a row below its threshold could still be correct, due to rounding error.
    """

    cells: np.ndarray
    values: np.ndarray
    limits: np.ndarray
    may_round: np.ndarray


class _Weights:
    """The weights of all runs as one flat array of doubles, with per-cell rounding residuals."""

    def __init__(self, initial_weights: list[Sequence[Fraction]], n_runs: list[int]):
        self._starts = [[*weights, 0] for weights in initial_weights]
        self._n_runs = n_runs
        rounded = np.array(
            [list(map(nearest_double, weights)) for weights in self._starts]
        )
        self._before = rounded.repeat(n_runs, axis=0)
        self._shard_of = np.arange(len(initial_weights)).repeat(n_runs)
        self.width = self._before.shape[1]
        self.doubles = self._before.flatten()
        large_cells = np.flatnonzero(
            np.abs(self.doubles) >= EXACT_DOUBLE_LIMIT
        ).tolist()
        self._rests = {
            cell: self._start_of(cell) - int(self.doubles[cell]) for cell in large_cells
        }

    def visit_exactly(self, cells: np.ndarray, values: np.ndarray) -> None:
        """Apply the perceptron update rule to one row using exact arithmetic."""
        terms = [
            (cell, self._exact(cell), int(x))
            for cell, x in zip(cells.tolist(), values)
            if x
        ]
        total = sum(weight * value for _, weight, value in terms)
        if total < 0 or (total == 0 and values[0] < 0):
            for cell, weight, value in terms:
                self.doubles[cell] = rounded = nearest_double(weight + value)
                if abs(rounded) >= EXACT_DOUBLE_LIMIT or cell in self._rests:
                    self._rests[cell] = weight + value - _to_exact(rounded)

    def state(self, cells: slice) -> tuple:
        """Return a snapshot that equals a later one only if these weights are unchanged."""
        return self.doubles[cells].tobytes(), dict(self._rests)

    def changes(self) -> list[list[int]]:
        """Return the change from the initial weights per shard and slot, summed over runs."""
        deltas = np.rint(self.doubles - self._before.ravel())
        deltas[list(self._rests)] = 0
        deltas = deltas.astype(np.int64).astype(object)
        for cell in self._rests:
            deltas[cell] = round(self._exact(cell) - self._start_of(cell))
        shard_offsets = np.cumsum([0, *self._n_runs])[:-1]
        return np.add.reduceat(
            deltas.reshape(-1, self.width)[:, :-1], shard_offsets
        ).tolist()

    def _exact(self, cell: int) -> Fraction | int:
        return _to_exact(self.doubles.item(cell)) + self._rests.get(cell, 0)

    def _start_of(self, cell: int) -> Fraction:
        run, slot = divmod(cell, self.width)
        return self._starts[self._shard_of[run]][slot]


def _to_exact(double: float) -> Fraction | int:
    return int(double) if double.is_integer() else Fraction(double)


def _train_shards(
    slots: np.ndarray,
    values: np.ndarray,
    shard_runs: list[list[slice]],
    initial_weights: list[Sequence[Fraction]],
    epochs: int,
) -> list[list[int]]:
    """Train each shard and return its weight changes, summed over its runs."""
    runs = [run for shard in shard_runs for run in shard]
    weights = _Weights(initial_weights, [len(shard) for shard in shard_runs])
    with np.errstate(over="ignore", invalid="ignore"):
        rows = _prepare_training_rows(slots, values, runs, weights, epochs)
        short_runs, other_runs = (
            _separate_short_runs(rows, runs) if epochs > 1 else ([], runs)
        )
        for run_batch in batched(short_runs, _SHORT_RUNS_AT_ONCE):
            _train_short_runs(rows, run_batch, weights, epochs)
        run_sizes = [run.stop - run.start for run in other_runs]
        if sum(run_sizes) >= _MIN_VECTORIZED_RUNS * max(run_sizes, default=1):
            _train_in_lockstep(rows, other_runs, weights, epochs)
        else:
            for run in other_runs:
                _train_single_run(
                    _TrainingRows(*(array[run] for array in rows)), weights, epochs
                )
        return weights.changes()


def _separate_short_runs(
    rows: _TrainingRows, runs: list[slice]
) -> tuple[list[slice], list[slice]]:
    """Separate the short runs with exact sums from the rest, if there are enough to batch."""
    short_runs = []
    other_runs = []
    may_round = rows.may_round.tobytes()
    for run in runs:
        is_eligible = (
            run.stop - run.start <= _SHORT_RUN_ROWS and 1 not in may_round[run]
        )
        (short_runs if is_eligible else other_runs).append(run)
    return (
        (short_runs, other_runs) if len(short_runs) >= _MIN_SHORT_RUNS else ([], runs)
    )


def _prepare_training_rows(
    slots: np.ndarray,
    values: np.ndarray,
    runs: list[slice],
    weights: _Weights,
    epochs: int,
) -> _TrainingRows:
    """Compute each row's weight indices and its threshold for a correct classification.

    A fraud row is correct if its signed sum is at least 0, and a genuine row if it is positive.
    Where the sum could be too large to be exact, the threshold is the maximum rounding error
    instead. An update increases the squared norm of the weights by at most the row's squared norm,
    which bounds the weights of each run and therefore each row's sum.
    """
    run_ids = np.arange(len(runs)).repeat([run.stop - run.start for run in runs])
    sq_norms = np.einsum("ij,ij->i", values, values)
    initial_sq_norms = np.square(weights.doubles).reshape(len(runs), -1).sum(axis=1)
    sum_bound = np.sqrt(
        (initial_sq_norms + max(epochs, 1) * np.bincount(run_ids, sq_norms))[run_ids]
        * sq_norms
    )
    may_round = sum_bound >= EXACT_DOUBLE_LIMIT
    error_bound = sum_bound * (values.shape[1] + 2) * np.finfo(float).eps
    # ``sum >= NaN`` is always false, so a row whose sum could overflow is always recomputed exactly.
    error_bound[np.isinf(error_bound)] = np.nan
    limits = np.where(
        may_round, error_bound, np.where(values[:, 0] > 0, 0.0, np.finfo(float).tiny)
    )
    return _TrainingRows(
        slots + run_ids[:, None] * weights.width, values, limits, may_round
    )


def _train_single_run(rows: _TrainingRows, weights: _Weights, epochs: int) -> None:
    """Train one run, skipping from mistake to mistake and stopping early if an epoch has no effect."""
    cells = slice(rows.cells[0, 0], rows.cells[0, 0] + weights.width)
    run_weights = weights.doubles[cells]
    block_rows = max(_DENSE_CELLS // weights.width, 1)

    @lru_cache(
        maxsize=_MAX_CACHED_CELLS // (block_rows * weights.width) if epochs > 1 else 0
    )
    def build_dense_block(first: int) -> tuple[np.ndarray, _TrainingRows]:
        block = _TrainingRows(*(array[first : first + block_rows] for array in rows))
        dense = np.zeros(
            (len(block.values), weights.width), _narrowest_type(block.values)
        )
        np.put_along_axis(dense, block.cells - cells.start, block.values, axis=1)
        return dense, block

    for _ in range(epochs):
        previous_state = weights.state(cells)
        for downcast, block in map(
            build_dense_block, range(0, len(rows.values), block_rows)
        ):
            dense = downcast.astype(float)
            pos = 0
            end = len(dense)
            limits = block.limits
            may_round = block.may_round.tobytes()
            while pos < end:
                window_end = pos + _LOOKAHEAD_ROWS
                offset = (
                    (dense[pos:window_end].dot(run_weights) >= limits[pos:window_end])
                    .tobytes()
                    .find(0)
                )
                if offset < 0:
                    pos = window_end
                    continue
                pos += offset
                if may_round[pos]:
                    weights.visit_exactly(block.cells[pos], block.values[pos])
                else:
                    run_weights += dense[pos]
                pos += 1
        if weights.state(cells) == previous_state:
            return


def _narrowest_type(values: np.ndarray) -> type:
    """Return the smallest of int16, float32 and float64 that represents all ``values`` exactly."""
    lossless_dtypes = (
        dtype
        for dtype in (np.int16, np.float32)
        if (values.astype(dtype) == values).all()
    )
    return next(lossless_dtypes, np.float64)


def _train_in_lockstep(
    rows: _TrainingRows, runs: list[slice], weights: _Weights, epochs: int
) -> None:
    """Train many runs at once, processing the n-th row of every run in one vectorized step."""
    run_starts, run_ends = np.array([(run.start, run.stop) for run in runs]).T
    steps = []
    for offset in range((run_ends - run_starts).max()):
        indices = run_starts[run_starts + offset < run_ends] + offset
        safe_rows = indices[~rows.may_round[indices]]
        fallback_rows = indices[rows.may_round[indices]].tolist()
        steps.append(
            (
                rows.cells[safe_rows],
                rows.values[safe_rows],
                rows.limits[safe_rows],
                fallback_rows,
            )
        )

    flat_weights = weights.doubles
    ones = np.ones(rows.cells.shape[1])
    for _ in range(epochs):
        for cells, inputs, limits, fallback_rows in steps:
            (misclassified,) = (
                (flat_weights[cells] * inputs).dot(ones) < limits
            ).nonzero()
            flat_weights[cells.take(misclassified, axis=0)] += inputs.take(
                misclassified, axis=0
            )
            for row in fallback_rows:
                weights.visit_exactly(rows.cells[row], rows.values[row])


def _train_short_runs(
    rows: _TrainingRows, runs: Sequence[slice], weights: _Weights, epochs: int
) -> None:
    """Train many short runs at once in dual form, tracking row margins instead of weights.

    A mistake changes the margin of every row in its run by the dot product of the two rows' inputs.
    """
    run_starts, run_ends = np.array([(run.start, run.stop) for run in runs]).T[
        :, :, None
    ]
    indices = run_starts + np.arange(_SHORT_RUN_ROWS)
    in_bounds = indices < run_ends
    indices = np.minimum(indices, run_ends - 1)
    cells = rows.cells[indices]
    values = rows.values[indices] * in_bounds[:, :, None]
    gram = np.zeros((*indices.shape, _SHORT_RUN_ROWS))
    for cell, value in zip(
        np.moveaxis(cells, 2, 0).copy(), np.moveaxis(values, 2, 0).copy()
    ):
        gram += (cell[:, :, None] == cell[:, None]) * value[:, :, None] * value[:, None]

    sums = (weights.doubles[cells] * values).sum(axis=2)
    margins = np.where(values[:, :, 0] < 0, np.ceil(sums) - 1, np.floor(sums))
    np.add.at(
        weights.doubles,
        cells,
        _count_mistakes(margins, gram, epochs)[:, :, None] * values,
    )


def _count_mistakes(margins: np.ndarray, gram: np.ndarray, epochs: int) -> np.ndarray:
    """Count how often each row of each run is misclassified (processed with a negative margin)."""
    counts = np.zeros(margins.size)
    gram = gram.reshape(-1, _SHORT_RUN_ROWS)
    run_starts = np.arange(0, margins.size, _SHORT_RUN_ROWS)
    n_processed = np.zeros_like(run_starts)
    while run_starts.size:
        mistake_mask = (
            np.packbits(margins < 0, bitorder="little").view("<u4").astype(np.int64)
        )
        # Covers the rest of this epoch and all of the next. The lowest set bit is the next mistake.
        lookahead_mask = (mistake_mask | mistake_mask << _SHORT_RUN_ROWS) >> (
            n_processed % _SHORT_RUN_ROWS
        )
        n_processed += np.bitwise_count(~lookahead_mask & (lookahead_mask - 1))
        is_active = (mistake_mask != 0) & (n_processed < epochs * _SHORT_RUN_ROWS)
        if not is_active.all():
            margins = margins[is_active]
            run_starts = run_starts[is_active]
            n_processed = n_processed[is_active]
        misclassified = run_starts + n_processed % _SHORT_RUN_ROWS
        margins += gram.take(misclassified, axis=0)
        counts[misclassified] += 1
        n_processed += 1
    return counts.reshape(-1, _SHORT_RUN_ROWS)
