"""Split finding and upper bounds on gain from a node's per-bin class counts.

At the edge between two bins the gain is known exactly. Inside a bin, the left-child counts lie in a
rectangle: from none to all of the bin's genuine rows, and from none to all of its fraud rows. The
gain is convex in those two counts, so the rectangle's best corner bounds every threshold in the
bin. Only bins whose upper bound reaches the best edge's gain need a value-by-value search.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from txscore.tree.binning import BinGrid
from txscore.tree.gini import (
    STRENGTH_TOLERANCE,
    ClassCounts,
    exact_gain,
    split_strengths,
)
from txscore.tree.model import Rule

# Sentinel strength for positions with no valid split.
NO_SPLIT = -1.0


@dataclass(frozen=True)
class Split:
    """A split rule with its children's class counts and its exact gain."""

    rule: Rule
    left: ClassCounts
    right: ClassCounts
    gain: Fraction


@dataclass(frozen=True, eq=False)
class Histogram:
    """One node's row counts by class, feature and bin. The last bin holds the missing values.

    Attributes:
        totals: the class counts of the tree's full training set.
        only_feature: if set, the index of the only feature to split on.
    """

    cells: np.ndarray
    totals: ClassCounts
    grid: BinGrid
    only_feature: int | None = None

    @cached_property
    def counts(self) -> ClassCounts:
        return ClassCounts(*self.cells[:, 0].sum(axis=1).tolist())

    def missing(self, feature_no: int) -> ClassCounts:
        return ClassCounts(*self.cells[:, feature_no, -1].tolist())

    def before(self, feature_no: int, bin_no: int) -> ClassCounts:
        """Return the cumulative class counts of a feature's bins before ``bin_no``."""
        return ClassCounts(*self._running[:, feature_no, bin_no].tolist())

    @cached_property
    def ceilings(self) -> np.ndarray:
        """Upper bounds on split strength by feature and bin, including splits at the bin edges."""
        (genuine, fraud), edge_strengths = self._running, self._at_ends.max(axis=0)
        edge_bounds = np.maximum(edge_strengths[:, :-1], edge_strengths[:, 1:])
        corner_bounds = np.maximum(
            self._strengths(genuine[:, 1:], fraud[:, :-1]),
            self._strengths(genuine[:, :-1], fraud[:, 1:]),
        ).max(axis=0)
        upper_bounds = np.where(
            self.grid.single_valued, edge_bounds, np.maximum(edge_bounds, corner_bounds)
        )
        return np.where(
            self._searched(np.diff(genuine + fraud) > 0), upper_bounds, NO_SPLIT
        )

    def bins_reaching(self, min_strength: float) -> np.ndarray:
        """Return the (feature, bin) pairs that may contain a split of at least ``min_strength``."""
        return np.argwhere(
            self.ceilings >= max(min_strength - 2 * STRENGTH_TOLERANCE, 0)
        )

    def best_edge(
        self, feature_names: tuple[str, ...], allowed: np.ndarray
    ) -> Split | None:
        """Return the best split at an ``allowed`` edge with values on both sides, if any."""
        cum_counts = self._running.sum(axis=0)[:, 1:]
        valid_mask = self._searched(
            allowed & (cum_counts > 0) & (cum_counts < cum_counts[:, -1:])
        )
        if not valid_mask.any():
            return None
        strengths = np.where(valid_mask, self._at_ends[..., 1:], NO_SPLIT)
        missing_left, feature_no, bin_no = np.unravel_index(
            strengths.argmax(), strengths.shape
        )
        # Empty bins make edges equivalent; the middle one has the widest margin for unseen values.
        left_counts = cum_counts[feature_no]
        tied_edges = np.flatnonzero(
            valid_mask[feature_no] & (left_counts == left_counts[bin_no])
        )
        threshold = self.grid.edges[feature_no, tied_edges[len(tied_edges) // 2]].item()
        rule = Rule(feature_names[feature_no], threshold, bool(missing_left))
        return self.split(feature_no, rule, self.before(feature_no, bin_no + 1))

    def split(
        self, feature_no: int, rule: Rule, non_missing_left: ClassCounts
    ) -> Split:
        """Build the split for ``rule``.

        If the node has no missing values, the rule routes future ones to the larger child.
        """
        missing = self.missing(feature_no)
        left = non_missing_left
        if not any(missing):
            rule = Rule(rule.feature, rule.threshold, 2 * sum(left) > sum(self.counts))
        elif rule.missing_left:
            left = ClassCounts(left.n0 + missing.n0, left.n1 + missing.n1)
        right = self.counts.without(left)
        return Split(rule, left, right, exact_gain(left, self.counts, self.totals))

    @cached_property
    def _running(self) -> np.ndarray:
        """Exclusive cumulative counts over bins; the last entry covers all non-missing rows."""
        return self.cells.cumsum(axis=2) - self.cells

    @cached_property
    def _at_ends(self) -> np.ndarray:
        return self._strengths(*self._running)

    def _strengths(self, genuine: np.ndarray, fraud: np.ndarray) -> np.ndarray:
        """Compute strengths from non-missing left counts, with missing values right, then left."""
        missing_left = np.arange(2)[:, None, None]
        missing0, missing1 = self.cells[:, :, -1:]
        left = genuine + missing_left * missing0, fraud + missing_left * missing1
        return split_strengths(*left, self.counts, self.totals)

    def _searched(self, bin_mask: np.ndarray) -> np.ndarray:
        if self.only_feature is None:
            return bin_mask
        return bin_mask & (np.arange(len(bin_mask)) == self.only_feature)[:, None]
