"""Impurity and gain calculations for class-balanced Gini splits.

Balancing gives both classes the same total weight, so a node is described by a and b, its shares
of all genuine and of all fraud rows. Its impurity is ``a * b / (a + b)``, and the gain of a split
is the parent's impurity minus both children's. Only integer row counts are aggregated, so the
fitted tree does not depend on partitioning.

Candidates are screened by their *strength*, the square root of the gain in a form whose rounding
error stays far below `STRENGTH_TOLERANCE`. The few within that tolerance of the best are then
compared by their exact gain.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

STRENGTH_TOLERANCE = 1e-13

# `split_strengths` in SQL, over the doubles left0, left1, parent0, parent1, total0 and total1.
STRENGTH_SQL = """
    abs(left0 * (parent1 - left1) - left1 * (parent0 - left0)) / (total0 * total1) / sqrt(
        (left0 / total0 + left1 / total1)
        * ((parent0 - left0) / total0 + (parent1 - left1) / total1)
        * (parent0 / total0 + parent1 / total1))
"""


class ClassCounts(NamedTuple):
    """Counts of genuine (``n0``) and fraud (``n1``) rows."""

    n0: int
    n1: int

    @property
    def is_mixed(self) -> bool:
        return self.n0 > 0 and self.n1 > 0

    def without(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.n0 - other.n0, self.n1 - other.n1)

    def shares(self, totals: ClassCounts) -> tuple[Fraction, Fraction]:
        """Return a and b, each count as a fraction of its class total; 0 for an absent class."""
        return Fraction(self.n0, max(totals.n0, 1)), Fraction(
            self.n1, max(totals.n1, 1)
        )


def fraud_probability(counts: ClassCounts, totals: ClassCounts) -> Fraction | None:
    """Return the class-balanced fraud probability ``b / (a + b)``, or None for an empty node."""
    a, b = counts.shares(totals)
    return b / (a + b) if a + b else None


def exact_gain(left: ClassCounts, parent: ClassCounts, totals: ClassCounts) -> Fraction:
    """Compute the exact gain of splitting ``parent``, given the left child's class counts."""

    def impurity(counts: ClassCounts) -> Fraction:
        weight = counts.n0 * totals.n1 + counts.n1 * totals.n0
        return Fraction(counts.n0 * counts.n1, weight or 1)

    return impurity(parent) - impurity(left) - impurity(parent.without(left))


def split_strengths(
    left0: np.ndarray, left1: np.ndarray, parent: ClassCounts, totals: ClassCounts
) -> np.ndarray:
    """Compute the strengths of a node's candidate splits from their left-child class counts."""
    total0 = max(totals.n0, 1)
    total1 = max(totals.n1, 1)
    left_a = left0 / total0
    right_a = (parent.n0 - left0) / total0
    left_b = left1 / total1
    right_b = (parent.n1 - left1) / total1
    left_weight = left_a + left_b
    right_weight = right_a + right_b
    denominator = np.sqrt(left_weight * right_weight * (left_weight + right_weight))
    return np.abs(left_a * right_b - right_a * left_b) / np.where(
        denominator > 0, denominator, 1
    )
