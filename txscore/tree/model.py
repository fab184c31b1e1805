"""A fitted decision tree, and its translation into a column expression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from txscore.errors import InputError
from txscore.functions.literals import double_literal_sql, lookup_by_index, quoted
from txscore.operators.columns import require_columns, select_columns
from txscore.runtime import collect_bounded, create_local_df
from txscore.schema import TABLE_SCHEMAS, to_ddl
from txscore.settings import MAX_TREE_NODES
from txscore.tree.gini import ClassCounts, exact_gain, fraud_probability

# Nodes are identified by their path: this root prefix, then L or R for each branch taken.
ROOT = "T"


@dataclass(frozen=True)
class Rule:
    """A split rule.

    Values <= ``threshold`` go left. Null and non-finite values go left only if ``missing_left``.
    """

    feature: str
    threshold: float
    missing_left: bool

    def choose_sql(self, left: str, right: str) -> str:
        """Build a SQL expression that evaluates to ``left`` or ``right`` according to the rule."""
        value = quoted(self.feature)
        threshold = double_literal_sql(self.threshold)
        if self.missing_left:
            return f"IF({value} > {threshold} AND {value} < double('inf'), {right}, {left})"
        return (
            f"IF({value} <= {threshold} AND {value} > double('-inf'), {left}, {right})"
        )


@dataclass(frozen=True)
class Node:
    """A tree node and its training class counts. Leaves have no ``rule`` or ``split_order``."""

    path: str
    counts: ClassCounts
    rule: Rule | None = None
    split_order: int | None = None


class DecisionTree:
    """A binary tree whose leaves give class-balanced fraud probabilities."""

    def __init__(self, nodes: Iterable[Node]):
        nodes_by_path = {node.path: node for node in nodes}
        self.nodes = {node.path: node for node in _walk_preorder(nodes_by_path, ROOT)}
        self.leaves = [node for node in self.nodes.values() if node.rule is None]
        self.totals = self.nodes[ROOT].counts

    @classmethod
    def from_table(cls, df: DataFrame) -> DecisionTree:
        """Load a tree serialized by `to_table`."""
        nodes_df = select_columns(df, list(TABLE_SCHEMAS["saved_tree"]))
        return cls(
            Node(
                row.node_path,
                ClassCounts(row.n0, row.n1),
                (
                    None
                    if row.is_leaf
                    else Rule(row.feature, row.threshold, row.missing_left)
                ),
            )
            for row in collect_bounded(nodes_df, MAX_TREE_NODES, "tree nodes")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the tree to a DataFrame with the ``saved_tree`` schema."""

        def to_row(node: Node) -> tuple:
            rule = node.rule or Rule("", 0.0, False)
            is_leaf = node.rule is None
            return (
                node.path,
                is_leaf,
                rule.feature,
                rule.threshold,
                rule.missing_left,
                *node.counts,
            )

        return create_local_df(
            spark, map(to_row, self.nodes.values()), to_ddl(TABLE_SCHEMAS["saved_tree"])
        )

    @property
    def features(self) -> list[str]:
        """The feature columns used by the split rules."""
        return list(
            dict.fromkeys(
                node.rule.feature for node in self.nodes.values() if node.rule
            )
        )

    def p1(self, node: Node) -> Fraction | None:
        """Return the node's class-balanced fraud probability, not its observed fraud rate."""
        return fraud_probability(node.counts, self.totals)

    def predicted(self, node: Node) -> int:
        """Return the class with the larger balanced weight. Ties are classified as genuine."""
        genuine, fraud = node.counts.shares(self.totals)
        return int(fraud > genuine)

    def children(self, node: Node) -> tuple[Node, Node]:
        return self.nodes[node.path + "L"], self.nodes[node.path + "R"]

    def gain(self, node: Node) -> Fraction:
        """Return the gain of an internal node's split."""
        return exact_gain(self.children(node)[0].counts, node.counts, self.totals)

    def way_to(self, node: Node) -> list[tuple[Rule, bool]]:
        """Return the decision path from the root to ``node`` as (rule, is left branch) pairs."""
        prefix_lengths = range(len(ROOT), len(node.path))
        return [
            (self.nodes[node.path[:n]].rule, node.path[n] == "L")
            for n in prefix_lengths
        ]

    def pruned(self, max_leaves: int) -> DecisionTree:
        """Return a copy with the first ``max_leaves - 1`` splits, as if trained with that limit."""
        return DecisionTree(
            (
                node
                if node.rule and node.split_order < max_leaves
                else Node(node.path, node.counts)
            )
            for node in self.nodes.values()
        )

    def leaf_no(self) -> Column:
        """Build a column expression for the index in `leaves` of each row's leaf."""
        leaf_indices = {leaf.path: i for i, leaf in enumerate(self.leaves)}

        def to_sql(node: Node) -> str:
            if node.rule is None:
                return str(leaf_indices[node.path])
            return node.rule.choose_sql(*map(to_sql, self.children(node)))

        return expr(to_sql(self.nodes[ROOT]))

    def with_leaf_no(self, df: DataFrame) -> DataFrame:
        """Add a ``leaf_no`` column with each row's leaf index."""
        require_columns(df, self.features, "the table given to the tree")
        return df.withColumn("leaf_no", self.leaf_no())

    def outputs(self, leaf_no: Column) -> dict[str, Column]:
        """Build the ``node_path``, ``p0``, ``p1`` and ``predicted`` columns from a leaf index."""
        p1 = [self.p1(leaf) for leaf in self.leaves]
        return {
            "node_path": lookup_by_index(
                (leaf.path for leaf in self.leaves), "string", leaf_no
            ),
            "p0": lookup_by_index(
                (None if p is None else float(1 - p) for p in p1), "double", leaf_no
            ),
            "p1": lookup_by_index(map(as_float, p1), "double", leaf_no),
            "predicted": lookup_by_index(
                map(self.predicted, self.leaves), "int", leaf_no
            ),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns from `outputs` to a batch or streaming DataFrame."""
        return (
            self.with_leaf_no(df)
            .withColumns(self.outputs(col("leaf_no")))
            .drop("leaf_no")
        )


def as_float(value: Fraction | None) -> float | None:
    return None if value is None else float(value)


def _walk_preorder(nodes_by_path: dict[str, Node], path: str) -> Iterator[Node]:
    """Yield the nodes of the subtree at ``path`` in preorder: parent, left, then right."""
    if path not in nodes_by_path:
        raise InputError(f"the tree has no node {path}")
    yield nodes_by_path[path]
    if nodes_by_path[path].rule:
        yield from _walk_preorder(nodes_by_path, path + "L")
        yield from _walk_preorder(nodes_by_path, path + "R")
