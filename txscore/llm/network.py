"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam on L2-regularised log loss.

    The L2 ``penalty`` is divided by the row count, so regularisation is strongest on small datasets.
    """

    hidden: int = 32
    steps: int = 800
    batch: int = 128
    rate: float = 0.01
    penalty: float = 4.0
    folds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one ReLU layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    groups: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> Network:
    """Fit on all rows and calibrate the temperature on out-of-fold predictions.

    Rows with the same value in ``groups`` are held out together, so duplicates cannot leak across
    folds.
    """
    folds = groups % config.folds
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        oof_logits[held_out] = fit(
            features[~held_out], labels[~held_out], config
        ).logits(features[held_out])
    return replace(
        fit(features, labels, config), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing."""
    if len(np.unique(labels)) < 2:
        return 1.0
    margins = np.where(labels == 1, logits, -logits)
    losses = [
        np.logaddexp(0, -margins / temperature).mean() for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Fit an uncalibrated network. If either class is missing, it predicts the smoothed prior."""
    num_rows, num_features = features.shape
    rng = np.random.default_rng(config.seed)
    layers = (
        rng.normal(0, num_features**-0.5, (num_features, config.hidden)),
        np.zeros(config.hidden),
        np.zeros(config.hidden),
        np.log([(labels.sum() + 1) / (num_rows - labels.sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), layers)
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    standardised = (features - centre) / scale
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in layers]
    for step in range(1, config.steps + 1):
        batch_idx = rng.integers(num_rows, size=config.batch)
        grads = _gradients(
            layers,
            standardised[batch_idx],
            labels[batch_idx],
            config.penalty / num_rows,
        )
        learning_rate = config.rate * (1 - (step - 1) / config.steps)
        for param, grad, (m, v) in zip(layers, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return Network(centre, scale, layers)


def _forward(
    layers: tuple[np.ndarray, ...], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(
        np.einsum("ij,jk->ik", features, hidden_weights) + hidden_bias, 0
    )
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    layers: tuple[np.ndarray, ...],
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, features)
    logit_grad = (_sigmoid(logits) - labels) / len(labels)
    hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
    return (
        np.einsum("ij,ik->jk", features, hidden_grad) + l2_penalty * hidden_weights,
        hidden_grad.sum(axis=0),
        logit_grad @ hidden + l2_penalty * output_weights,
        logit_grad.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
