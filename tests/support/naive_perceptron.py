"""Naive reference perceptrons. Weights are fixed-point Python integers, scaled by 100."""

import math
from collections import defaultdict

from txscore.schema import AMOUNTS, CATEGORICALS, LABEL, RECURRING


def get_category(row, column):
    return "nan" if row[column] is None else row[column]


def get_feature_names(rows):
    feature_names = ["bias", *AMOUNTS, RECURRING]
    for column in CATEGORICALS:
        categories = {get_category(row, column) for row in rows}
        sorted_categories = sorted(categories - {"nan"}) + sorted(categories & {"nan"})
        feature_names += [f"{column}_{value}" for value in sorted_categories[1:]]
    return feature_names


def encode_features(row, feature_names):
    features = {"bias": 1, RECURRING: int(bool(row[RECURRING]))}
    for name in AMOUNTS:
        features[name] = (
            int(row[name]) if row[name] is not None and math.isfinite(row[name]) else 0
        )
    features |= {f"{column}_{get_category(row, column)}": 1 for column in CATEGORICALS}
    return [features.get(name, 0) for name in feature_names]


def filter_labelled(rows):
    return [row for row in rows if row[LABEL] in (0, 1)]


def group_by_file(rows):
    rows_by_file = defaultdict(list)
    for row in sorted(filter_labelled(rows), key=lambda row: row["row_no"]):
        rows_by_file[row["source_file"]].append(row)
    return rows_by_file


def activation(weights, features):
    return sum(weight * value for weight, value in zip(weights, features, strict=True))


def predict(weights, rows, feature_names):
    return [
        int(activation(weights, encode_features(row, feature_names)) >= 0)
        for row in rows
    ]


def count_correct(weights, rows, feature_names):
    return sum(
        row[LABEL] == prediction
        for row, prediction in zip(rows, predict(weights, rows, feature_names))
    )


def train_examples(examples, weights, epochs):
    for features, label in examples * epochs:
        if error := label - (activation(weights, features) >= 0):
            weights = [
                weight + error * value for weight, value in zip(weights, features)
            ]
    return weights


def train(rows, feature_names, weights, epochs):
    return train_examples(
        [(encode_features(row, feature_names), row[LABEL]) for row in rows],
        weights,
        epochs,
    )


def train_parameter_mixing(rows, feature_names, rounds=5, epochs=1, weights=None):
    weights, shards = weights or [0] * len(feature_names), group_by_file(rows).values()
    for _ in range(rounds if shards else 0):
        totals = map(
            sum,
            zip(*(train(shard, feature_names, weights, epochs) for shard in shards)),
        )
        n = len(shards)
        weights = [
            (2 * abs(total) + n) // (2 * n) * (1 if total > 0 else -1)
            for total in totals
        ]
    return weights


def train_batch(rows, feature_names, epochs):
    """Yield the updated weights and the pre-update misclassification count for each epoch."""
    rows, weights = filter_labelled(rows), [0] * len(feature_names)
    for _ in range(epochs):
        errors = [
            row[LABEL] - prediction
            for row, prediction in zip(rows, predict(weights, rows, feature_names))
        ]
        for row, error in zip(rows, errors):
            weights = [
                w + error * value
                for w, value in zip(weights, encode_features(row, feature_names))
            ]
        yield weights, sum(map(abs, errors))


def to_weight_rows(feature_names, weights):
    return [
        (slot, name, weight / 100)
        for slot, (name, weight) in enumerate(zip(feature_names, weights))
    ]
