"""Naive reference decision trees, cross-validation and metrics, using exact fractions."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

from tests.support.compare import run_sql
from txscore.plans.shared_sql import ENRICHED_LABELLED
from txscore.schema import LABEL, TREE_FEATURES


def training_rows(data_dir) -> list[dict]:
    return run_sql(data_dir, f"SELECT * FROM {ENRICHED_LABELLED}").to_pylist()


def counts(rows):
    n1 = sum(row[LABEL] for row in rows)
    return len(rows) - n1, n1


def shares(node_counts, totals):
    return [
        Fraction(n, total) if total else Fraction(0)
        for n, total in zip(node_counts, totals)
    ]


def gain(left, right, totals):
    def impurity(node_counts):
        a, b = shares(node_counts, totals)
        return a * b / (a + b)

    return (
        impurity((left[0] + right[0], left[1] + right[1]))
        - impurity(left)
        - impurity(right)
    )


def is_missing(value):
    return value is None or not math.isfinite(value)


def goes_left(row, split):
    value = row[split["feature"]]
    return split["missing_left"] if is_missing(value) else value <= split["threshold"]


def find_best_split(rows, feature, totals):
    """Return the highest-gain split, trying every threshold with missing values on either side."""
    missing_counts = counts([row for row in rows if is_missing(row[feature])])
    histogram = Counter(
        (row[feature], row[LABEL]) for row in rows if not is_missing(row[feature])
    )
    parent_counts = counts(rows)
    cumulative = (0, 0)
    best = None
    for low, high in pairwise(sorted({value for value, _ in histogram})):
        cumulative = (
            cumulative[0] + histogram[low, 0],
            cumulative[1] + histogram[low, 1],
        )
        for missing_left in (0, 1) if any(missing_counts) else (0,):
            left = (
                cumulative[0] + missing_left * missing_counts[0],
                cumulative[1] + missing_left * missing_counts[1],
            )
            right = parent_counts[0] - left[0], parent_counts[1] - left[1]
            if best is None or gain(left, right, totals) > best["gain"]:
                best = {
                    "feature": feature,
                    "threshold": (low + high) / 2,
                    "missing_left": (
                        bool(missing_left)
                        if any(missing_counts)
                        else sum(left) > sum(right)
                    ),
                    "gain": gain(left, right, totals),
                }
    return best


def fit(rows, max_leaves, features=TREE_FEATURES):
    """Grow a tree best-first, one leaf at a time, and return its nodes keyed by path."""
    totals, nodes, leaves = counts(rows), {}, []

    def add_node(path, node_rows):
        a, b = shares(counts(node_rows), totals)
        nodes[path] = {
            "counts": counts(node_rows),
            "p1": b / (a + b) if node_rows else None,
            "order": None,
        }
        splits = (
            [find_best_split(node_rows, feature, totals) for feature in features]
            if a and b
            else []
        )
        if splits := [split for split in splits if split]:
            leaves.append(
                (path, node_rows, max(splits, key=lambda split: split["gain"]))
            )

    add_node("T", rows)
    for order in range(1, max_leaves):
        if leaves:
            best_index = max(range(len(leaves)), key=lambda n: leaves[n][2]["gain"])
            path, node_rows, split = leaves.pop(best_index)
            nodes[path].update(split, order=order)
            add_node(path + "L", [row for row in node_rows if goes_left(row, split)])
            add_node(
                path + "R", [row for row in node_rows if not goes_left(row, split)]
            )
    return nodes


def to_node_rows(nodes):
    """Convert nodes to rows matching the library's node table schema."""

    def to_float(value):
        return None if value is None else float(value)

    return [
        (path, *node["counts"], to_float(node["p1"]), node["order"])
        + (node.get("feature"), node.get("threshold"), node.get("missing_left"))
        + (to_float(node.get("gain")),)
        for path, node in nodes.items()
    ]


def p1(nodes, row, max_leaves=math.inf):
    path = "T"
    while nodes[path]["order"] and nodes[path]["order"] < max_leaves:
        path += "L" if goes_left(row, nodes[path]) else "R"
    return nodes[path]["p1"]


def predict(nodes, rows, max_leaves=math.inf):
    return [int((p1(nodes, row, max_leaves) or 0) > 0.5) for row in rows]


def label_auc(rows, predictions):
    totals = counts(rows)
    correct_counts = counts(
        [row for row, prediction in zip(rows, predictions) if row[LABEL] == prediction]
    )
    return sum(shares(correct_counts, totals)) / 2 if all(totals) else None


def assign_folds(rows, folds=5):
    """Return copies of ``rows`` with ``copy_no`` and a stratified ``fold`` assignment."""

    def sort_key(row):
        return row["row_no"], [
            (row[name] is None, row[name] or 0) for name in TREE_FEATURES
        ]

    sorted_rows, copy_counts, n_assigned = (
        [dict(row) for row in sorted(rows, key=sort_key)],
        Counter(),
        0,
    )
    for row in sorted_rows:
        copy_counts[row["row_no"]] += 1
        row["copy_no"] = copy_counts[row["row_no"]]
    for label in dict.fromkeys(row[LABEL] for row in sorted_rows):
        class_rows = [row for row in sorted_rows if row[LABEL] == label]
        fold_ids = sorted(
            i % folds for i in range(n_assigned, n_assigned + len(class_rows))
        )
        for row, fold in zip(class_rows, fold_ids):
            row["fold"] = fold
        n_assigned += len(class_rows)
    return sorted_rows


def fit_folds(rows, max_leaves, folds=5):
    """Return the fitted tree and the training and validation rows for each fold."""
    assigned_rows = assign_folds(rows, folds)
    fold_results = []
    for fold in range(folds):
        train = [row for row in assigned_rows if row["fold"] != fold]
        valid = [row for row in assigned_rows if row["fold"] == fold]
        fold_results.append((fit(train, max_leaves), {"train": train, "valid": valid}))
    return fold_results


def mean_scores(fold_results, max_leaves):
    """Return the mean training score, the mean validation score, and their difference."""

    def mean_auc(subset):
        scores = [
            label_auc(data[subset], predict(tree, data[subset], max_leaves))
            for tree, data in fold_results
        ]
        return None if None in scores else sum(scores) / len(scores)

    train = mean_auc("train")
    valid = mean_auc("valid")
    return train, valid, None if None in (train, valid) else train - valid
