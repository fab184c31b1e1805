"""Map-side aggregation for tree training: ``mapInArrow`` functions over blocks of training rows.

Each row contributes to a node of every tree and a bin of every feature. Counting exploded Spark
rows costs about ten times as much as counting on arrays, so rows are cached in blocks and
pre-aggregated here; Spark sums and sorts the partial counts. The module imports nothing from the
package because it is pickled by value for the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

BLOCK_COLUMNS = "parts binary, labels binary, values binary, cells binary"

_BLOCK_ROWS = 50_000

# A row's values are buffered once per tree, so sort and flush the buffer when it reaches this size.
_MAX_SORTED_VALUES = 100_000


class Region(NamedTuple):
    """A node's row filter: the ``parts`` of the data (such as folds) and a decision path, ``way``.

    Each step of ``way`` is (feature index, threshold, missing values go left, is left branch).
    """

    parts: tuple[int, ...]
    way: tuple[tuple[int, float, bool, bool], ...] = ()


class Block(NamedTuple):
    """A block of training rows stored as NumPy arrays.

    Attributes:
        values: feature values, indexed by feature and row; NaN if missing.
        cells: for each row and feature, the index into a flattened (class, feature, bin)
            histogram.
    """

    parts: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    cells: np.ndarray

    def rows_in(self, regions: Iterable[Region]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty region's index and row indices. Rows must be sorted by part."""
        cache: dict[Region, tuple[slice, np.ndarray]] = {}
        for region_no, region in enumerate(regions):
            if (
                min(region.parts) <= self.parts[-1]
                and max(region.parts) >= self.parts[0]
            ):
                row_slice, mask = self._members(region, cache)
                if (row_indices := np.flatnonzero(mask)).size:
                    yield region_no, row_indices + row_slice.start

    def _members(self, region: Region, cache: dict) -> tuple[slice, np.ndarray]:
        """Return the row slice and mask for ``region``, memoized in ``cache`` for its children.

        A recursive closure would create a reference cycle, keeping the block and its entire
        underlying batch in memory until the next garbage collection.
        """
        if region not in cache:
            parts, decision_path = region
            if decision_path:
                row_slice, mask = self._members(
                    Region(parts, decision_path[:-1]), cache
                )
                feature_no, threshold, missing_left, is_left = decision_path[-1]
                values = self.values[feature_no, row_slice]
                goes_left = (
                    ~(values > threshold) if missing_left else values <= threshold
                )
                cache[region] = row_slice, mask & (goes_left == is_left)
            else:
                row_slice = slice(
                    *np.searchsorted(self.parts, [min(parts), max(parts) + 1])
                )
                cache[region] = row_slice, np.isin(self.parts[row_slice], parts)
        return cache[region]


def pack(batches: Batches, edges: np.ndarray) -> Batches:
    """Pack rows of (part, label, features...) into blocks, each sorted by part.

    Missing values are assigned to an extra trailing bin.
    """
    n_features = len(edges)
    n_bins = edges.shape[1] + 1

    def pack_block(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        parts, labels, *values = (
            c.to_numpy() for c in pa.Table.from_batches(pending).columns
        )
        order = np.argsort(parts, kind="stable")
        labels, values = np.uint8(labels[order]), np.array(values).take(order, axis=1)
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(edges, values)
            ]
        )
        cell_offsets = np.arange(2 * n_features).reshape(2, n_features) * n_bins
        cells = (cell_offsets[labels] + bins).astype(
            np.min_scalar_type(2 * n_features * n_bins)
        )
        block = Block(np.int32(parts[order]), labels, values, cells)
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in block._asdict().items()}
        )

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= _BLOCK_ROWS:
            yield pack_block(pending)
            pending = []
    if pending:
        yield pack_block(pending)


def tally_bins(batches: Batches, regions: Sequence[Region], n_cells: int) -> Batches:
    """Count rows by region and histogram cell, as sparse (``index``, ``count``) pairs."""
    counts = np.zeros((len(regions), n_cells), np.int64)
    for block in _blocks(batches):
        for region_no, row_indices in block.rows_in(regions):
            counts[region_no] += np.bincount(
                block.cells.take(row_indices, 0).ravel(), minlength=n_cells
            )
    yield _to_sparse_batch(counts)


def tally_classes(batches: Batches, regions: Sequence[Region]) -> Batches:
    """Count rows by region and class, as sparse (``index``, ``count``) pairs."""
    counts = np.zeros((len(regions), 2), np.int64)
    for block in _blocks(batches):
        for region_no, row_indices in block.rows_in(regions):
            counts[region_no] += np.bincount(block.labels[row_indices], minlength=2)
    yield _to_sparse_batch(counts)


def tally_values(
    batches: Batches,
    regions: Sequence[Region],
    open_bins: Sequence[Mapping[int, Mapping[int, int]]],
    shape: tuple[int, int, int],
) -> Batches:
    """Yield partial class counts ``n0`` and ``n1`` per ``open_bin`` and ``value``.

    Args:
        open_bins: for each region, the ID of each candidate bin, keyed by feature and bin.
        shape: the histogram shape, as (classes, features, bins).
    """
    for block in _blocks(batches):
        buffer, n_buffered = [], 0
        for region_no, row_indices in block.rows_in(regions):
            for feature_no, candidate_bins in open_bins[region_no].items():
                bin_id_lookup = np.full(shape, -1, np.int32)
                bin_id_lookup[:, feature_no, list(candidate_bins)] = list(
                    candidate_bins.values()
                )
                bin_ids = bin_id_lookup.take(block.cells[:, feature_no][row_indices])
                matched = row_indices[bin_ids >= 0]
                buffer.append(
                    (
                        bin_ids[bin_ids >= 0],
                        block.values[feature_no, matched],
                        block.labels[matched],
                    )
                )
                if (n_buffered := n_buffered + len(matched)) >= _MAX_SORTED_VALUES:
                    yield _count_per_value(*map(np.concatenate, zip(*buffer)))
                    buffer, n_buffered = [], 0
        if buffer:
            yield _count_per_value(*map(np.concatenate, zip(*buffer)))


def deflate(batches: Batches, tally: Callable[[Batches], Batches] = iter) -> Batches:
    """Compress the (``index``, ``count``) pairs from ``tally`` for transfer to the driver."""
    for batch in filter(len, tally(batches)):
        index, count = (column.to_numpy() for column in batch.sort_by("index").columns)
        payload = np.concatenate([np.diff(index, prepend=0), count]).astype("<i8")
        # The values are small, so grouping their bytes by position gives mostly long runs of zeros.
        byte_planes = payload.view(np.uint8).reshape(-1, 8).T
        yield pa.record_batch(
            {"deflated": [zlib.compress(byte_planes.tobytes(), level=4)]}
        )


def inflate(deflated: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress one row of `deflate` output into indices and counts."""
    byte_planes = np.frombuffer(zlib.decompress(deflated), np.uint8).reshape(8, -1)
    index_deltas, counts = byte_planes.T.copy().view("<i8").reshape(2, -1)
    return index_deltas.cumsum(), counts


def _count_per_value(
    bin_ids: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((values, bin_ids))
    bin_ids, values = bin_ids[order], values[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (bin_ids[1:] != bin_ids[:-1]) | (values[1:] != values[:-1])
    cells = (np.cumsum(is_group_start) - 1) * 2 + labels[order]
    n0, n1 = np.bincount(cells, minlength=2 * is_group_start.sum()).reshape(-1, 2).T
    return pa.record_batch(
        {
            "open_bin": bin_ids[is_group_start],
            "value": values[is_group_start],
            "n0": n0,
            "n1": n1,
        }
    )


def _to_sparse_batch(counts: np.ndarray) -> pa.RecordBatch:
    index = np.flatnonzero(counts)
    return pa.record_batch({"index": index, "count": counts.ravel()[index]})


def _blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for parts, labels, values, cells in zip(*batch.select(Block._fields).columns):
            parts = np.frombuffer(parts.as_buffer(), np.int32)
            values = np.frombuffer(values.as_buffer(), np.float64).reshape(
                -1, len(parts)
            )
            cell_bytes = cells.as_buffer().size // values.size
            cells = np.frombuffer(cells.as_buffer(), f"u{cell_bytes}").reshape(
                len(parts), -1
            )
            yield Block(
                parts, np.frombuffer(labels.as_buffer(), np.uint8), values, cells
            )
