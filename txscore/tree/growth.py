"""Best-first growth of class-balanced Gini trees, up to a maximum leaf count.

Best-first growth splits one leaf at a time, which would cost a scan per split. Instead, every leaf
that could still be among the remaining splits is evaluated in the same scan, for all trees at
once, and the best-first order is reconstructed from the gains. The number of scans scales with the
depth of the deepest tree. Only the smaller child of a split is counted; its sibling is derived by
histogram subtraction.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from txscore.errors import InputError
from txscore.operators.columns import filter_labelled, select_columns
from txscore.runtime import materialize, scratch_scope
from txscore.schema import LABEL, TREE_FEATURES
from txscore.tree.gini import ClassCounts
from txscore.tree.histogram import Histogram, Split
from txscore.tree.model import ROOT, DecisionTree, Node, Rule
from txscore.tree.search import SplitRequest, SplitSearch, split_search

# Tolerance for the approximate jobs. Gain never exceeds 0.5, so a split loses at most 0.005.
APPROX_TOLERANCE = 0.01


@dataclass(frozen=True)
class TreeSettings:
    """Tree training parameters.

    Attributes:
        features: the numeric columns to split on; ties in gain go to the earlier feature.
        tolerance: the fraction of a node's best possible gain that its split may lose by using a
            bin edge as its threshold. At 0, every midpoint between adjacent values is a candidate.
    """

    max_leaves: int = 15
    features: tuple[str, ...] = TREE_FEATURES
    label: str = LABEL
    tolerance: float = 0.0

    def __post_init__(self):
        if self.max_leaves < 2 or not self.features or not 0 <= self.tolerance < 1:
            raise InputError(
                f"a tree needs 2 leaves, a feature and a tolerance below 1: {self}"
            )


@dataclass(eq=False)
class _GrowingNode:
    """A tree node during training. Its histogram is released once it is no longer needed."""

    parts: tuple[int, ...]
    way: tuple[tuple[Rule, bool], ...]
    histogram: Histogram | None
    counts: ClassCounts
    split: Split | None = None
    children: tuple[_GrowingNode, ...] = ()

    @cached_property
    def path(self) -> str:
        return ROOT + "".join("L" if is_left else "R" for _, is_left in self.way)

    def way_to_child(self, is_left: bool) -> tuple[tuple[Rule, bool], ...]:
        return *self.way, (self.split.rule, is_left)


def prepare_training_data(
    materialized_df: DataFrame, settings: TreeSettings, part: Column, n_parts: int
) -> AbstractContextManager[SplitSearch]:
    """Prepare a materialized table's labelled rows for `grow_trees`, in parts numbered from 0."""
    with_part_df = materialized_df.withColumn("part", part)
    return split_search(
        with_part_df, settings.features, settings.label, n_parts, settings.tolerance > 0
    )


def fit_tree(rows: DataFrame, settings: TreeSettings = TreeSettings()) -> DecisionTree:
    """Fit a tree on all rows whose label is 0 or 1."""
    with _prepare_single_part(rows, settings) as search:
        return grow_trees(search, [(0,)], settings)[0]


def best_split_per_feature(
    rows: DataFrame, settings: TreeSettings = TreeSettings()
) -> dict[str, Split | None]:
    """Find each feature's best split over all labelled rows.

    Features with fewer than two distinct values map to None.
    """
    with _prepare_single_part(rows, settings) as search:
        root = _root((0,), search)
        nodes = [
            replace(root, histogram=replace(root.histogram, only_feature=feature_no))
            for feature_no in range(len(settings.features))
        ]
        for node in nodes:
            node.split = _best_histogram_split(node, search, settings)
        _refine_splits([(node, Fraction(0)) for node in nodes], search, settings)
    return {feature: node.split for feature, node in zip(settings.features, nodes)}


def grow_trees(
    search: SplitSearch, training_parts: Sequence[Sequence[int]], settings: TreeSettings
) -> list[DecisionTree]:
    """Train one tree per entry of ``training_parts``, using only the rows in those parts."""
    n_splits = settings.max_leaves - 1
    roots = [_root(parts, search) for parts in training_parts]
    frontier = [(root, root) for root in roots if root.counts.is_mixed]
    while frontier:
        for _, node in frontier:
            node.split = _best_histogram_split(node, search, settings)
        min_gains = {root: _min_required_gain(root, n_splits) for root in roots}
        _refine_splits(
            [(node, min_gains[root]) for root, node in frontier], search, settings
        )
        frontier = _expand_nodes(roots, n_splits, search)
    return [_finalize_tree(root, n_splits) for root in roots]


@contextmanager
def _prepare_single_part(
    rows: DataFrame, settings: TreeSettings
) -> Iterator[SplitSearch]:
    """Materialize ``rows`` for `prepare_training_data`, as they may be costly (e.g. a join)."""
    selected_df = select_columns(rows, [settings.label, *settings.features])
    with scratch_scope():
        materialized_df = materialize(
            filter_labelled(selected_df, settings.label), "features"
        )
        with prepare_training_data(materialized_df, settings, lit(0), 1) as search:
            yield search


def _root(parts: Sequence[int], search: SplitSearch) -> _GrowingNode:
    cells = search.by_part[list(parts)].sum(axis=0)
    totals = ClassCounts(*cells[:, 0].sum(axis=1).tolist())
    return _GrowingNode(tuple(parts), (), Histogram(cells, totals, search.grid), totals)


def _best_histogram_split(
    node: _GrowingNode, search: SplitSearch, settings: TreeSettings
) -> Split | None:
    """Find an initial split from the histogram.

    With a nonzero tolerance it may be final, so only edges from the tree's training parts are used.
    """
    parts = node.parts if settings.tolerance else search.grid.drawn_from
    return node.histogram.best_edge(search.features, search.grid.edges_of(parts))


def _refine_splits(
    candidates: Sequence[tuple[_GrowingNode, Fraction]],
    search: SplitSearch,
    settings: TreeSettings,
) -> None:
    """Replace each initial split with the exact best split, unless it is within the tolerance.

    Each candidate pairs a node with its minimum required gain. A node that cannot reach that gain
    may be left without a split.
    """
    requests = {}
    for node, min_gain in candidates:
        current_gain = node.split.gain if node.split else 0
        acceptable_gain = (1 - settings.tolerance) * node.histogram.ceilings.max() ** 2
        if not (settings.tolerance and node.split and current_gain >= acceptable_gain):
            region = search.region(node.parts, node.way)
            requests[node] = SplitRequest(
                region, node.histogram, math.sqrt(max(current_gain, min_gain))
            )
    for node, split in zip(requests, search.best_splits(list(requests.values()))):
        node.split = split
        if split is None:
            node.histogram = None


def _split_order(root: _GrowingNode, n_splits: int) -> list[_GrowingNode]:
    """Return up to ``n_splits`` nodes in best-first order, based on the splits found so far.

    The highest gain goes first; ties prefer the older leaf, then the left one.
    """
    order: list[_GrowingNode] = []
    heap = [(-root.split.gain, 0, root.path, root)] if root.split else []
    while heap and len(order) < n_splits:
        order.append(heapq.heappop(heap)[-1])
        for child in order[-1].children:
            if child.split:
                heapq.heappush(heap, (-child.split.gain, len(order), child.path, child))
    return order


def _min_required_gain(root: _GrowingNode, n_splits: int) -> Fraction:
    """Return the gain below which a split cannot be selected; 0 until ``n_splits`` are known."""
    order = _split_order(root, n_splits)
    return (
        min(node.split.gain for node in order)
        if len(order) == n_splits
        else Fraction(0)
    )


def _expand_nodes(
    roots: Sequence[_GrowingNode], n_splits: int, search: SplitSearch
) -> list[tuple[_GrowingNode, _GrowingNode]]:
    """Build histograms for children that may still be split, and return (root, child) pairs."""
    parents = [
        (root, node)
        for root in roots
        for node in _split_order(root, n_splits - 1)
        if not node.children and (node.split.left.is_mixed or node.split.right.is_mixed)
    ]
    if not parents:
        return []
    left_is_smaller = {
        node: sum(node.split.left) < sum(node.split.right) for _, node in parents
    }
    regions = [
        search.region(node.parts, node.way_to_child(is_left))
        for node, is_left in left_is_smaller.items()
    ]
    for (node, is_left), cells in zip(
        left_is_smaller.items(), search.count_bins(regions)
    ):
        node.children = _make_child(node, is_left, cells), _make_child(
            node, not is_left, node.histogram.cells - cells
        )
        node.histogram = None
    return [
        (root, child)
        for root, node in parents
        for child in node.children
        if child.counts.is_mixed
    ]


def _make_child(parent: _GrowingNode, is_left: bool, cells: np.ndarray) -> _GrowingNode:
    histogram = replace(parent.histogram, cells=cells)
    return _GrowingNode(
        parent.parts, parent.way_to_child(is_left), histogram, histogram.counts
    )


def _finalize_tree(root: _GrowingNode, n_splits: int) -> DecisionTree:
    nodes = {ROOT: Node(ROOT, root.counts)}
    for split_order, node in enumerate(_split_order(root, n_splits), start=1):
        nodes[node.path] = Node(node.path, node.counts, node.split.rule, split_order)
        nodes[node.path + "L"] = Node(node.path + "L", node.split.left)
        nodes[node.path + "R"] = Node(node.path + "R", node.split.right)
    return DecisionTree(nodes.values())
