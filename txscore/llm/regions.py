"""Partition vector space into regions, used as shuffle keys, with a vantage-point tree's top levels.

Only the splits are derived from a sample. Every vector belongs to exactly one region regardless of
the sample, so a poor sample can cause skew but never a missed neighbour.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txscore.llm.vantage_tree import DISTANCE_TOLERANCE, euclidean_distances

# A region is split in two while its sample has at least twice this many rows.
SAMPLE_ROWS_PER_REGION = 32

# Region ids use binary heap numbering and must fit in a long.
_MAX_DEPTH = 62


class RegionSplit(NamedTuple):
    """A split that separates vectors within distance ``edge`` of ``vantage`` from the rest."""

    vantage: np.ndarray
    edge: float


@dataclass(frozen=True)
class Regions:
    """Tree splits keyed by vector ``width`` and node id. A width with no splits has one region."""

    cuts: Mapping[int, Mapping[int, RegionSplit]]

    @classmethod
    def fit(cls, sample: pa.Table) -> Regions:
        """Fit roughly balanced regions to the sample's ``embedding`` vectors for each ``width``."""
        return cls(
            {
                width: dict(_build_splits(to_embedding_matrix(rows)))
                for width, rows in _group_by_width(sample)
            }
        )

    def assign(self, df: DataFrame, radius_col: str | None = None) -> DataFrame:
        """Add each row's ``region``, replicating the row to other regions within ``radius_col``."""

        def assign_regions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for width, group in _group_by_width(batch):
                    radii = group[radius_col].to_numpy() if radius_col else None
                    for region, indices in _find_candidate_regions(
                        self.cuts.get(width, {}), to_embedding_matrix(group), radii
                    ):
                        yield group.take(indices).append_column(
                            "region", pa.repeat(region, len(indices))
                        )

        return df.mapInArrow(
            assign_regions, df.withColumn("region", lit(0).cast("long")).schema
        )


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix. All rows must have the same width."""
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _group_by_width[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[int, Rows]]:
    for width in pc.unique(rows["width"]):
        yield width.as_py(), rows.filter(pc.equal(rows["width"], width))


def _build_splits(sample: np.ndarray) -> Iterator[tuple[int, RegionSplit]]:
    stack = [(1, sample)]
    while stack:
        node_id, points = stack.pop()
        if (
            len(points) < 2 * SAMPLE_ROWS_PER_REGION
            or node_id.bit_length() > _MAX_DEPTH
        ):
            continue
        vantage = points[euclidean_distances(points, points[0]).argmax()].copy()
        distances = euclidean_distances(points, vantage)
        if (below_max := distances[distances < distances.max()]).size:
            threshold = min(np.median(distances), below_max.max())
            yield node_id, RegionSplit(vantage, threshold)
            stack += [
                (2 * node_id, points[distances <= threshold]),
                (2 * node_id + 1, points[distances > threshold]),
            ]


def _find_candidate_regions(
    splits: Mapping[int, RegionSplit], vectors: np.ndarray, radii: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region with the indices of its rows and any the triangle inequality cannot prune."""
    stack = [(1, np.arange(len(vectors)))]
    while stack:
        node_id, indices = stack.pop()
        if node_id not in splits:
            yield node_id, indices
            continue
        vantage, threshold = splits[node_id]
        with np.errstate(over="ignore", invalid="ignore"):
            distances = euclidean_distances(vectors[indices], vantage)
            boundary_distances = np.abs(distances - threshold) - DISTANCE_TOLERANCE * (
                distances + threshold
            )
        crosses_boundary = radii is not None and ~(boundary_distances > radii[indices])
        for side, in_child in enumerate(
            (distances <= threshold, distances > threshold)
        ):
            if (child_indices := indices[in_child | crosses_boundary]).size:
                stack.append((2 * node_id + side, child_indices))
