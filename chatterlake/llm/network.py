"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003
INPUT_NOISE = 0.5
"""Gaussian noise added during training, in feature standard deviations. Reduces overfitting on small training sets."""

CALIBRATION_STRIDE = 5
"""Every fifth example of each class is held out from training to fit the temperature."""

_TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train on 0/1 labels. If a class is missing, always predict the smoothed positive rate (0.5 with no labels)."""
        n_features = features.shape[1]
        n_positive = int(labels.sum())
        if n_positive in (0, len(labels)):
            log_odds = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), log_odds),
            )

        is_held_out = np.zeros(len(labels), bool)
        for label in (0, 1):
            is_held_out[
                np.flatnonzero(labels == label)[
                    CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
                ]
            ] = True
        mean = features.mean(axis=0, dtype=np.float64)
        scale = features.std(axis=0, dtype=np.float64) + 1e-3
        weights = _train(
            (features[~is_held_out] - mean) / scale,
            labels[~is_held_out],
            np.random.default_rng(seed),
        )
        network = cls(mean, scale, weights)
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[is_held_out]), labels[is_held_out]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return _forward((features - self.centre) / self.scale, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimizes log loss, or 1 if there are no examples.

    Targets are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
    n_features = inputs.shape[1]
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        noisy_inputs = inputs[batch_indices] + rng.normal(
            0, INPUT_NOISE, (BATCH_SIZE, n_features)
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            weights, _gradients(noisy_inputs, labels[batch_indices], weights), moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return weights


def _forward(
    inputs: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(np.einsum("ri,ih->rh", inputs, hidden_weights) + hidden_bias, 0)
    return hidden, np.einsum("rh,h->r", hidden, output_weights) + output_bias


def _gradients(
    inputs: np.ndarray, labels: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(inputs, weights)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
    return (
        np.einsum("ri,rh->ih", inputs, grad_hidden) + WEIGHT_DECAY * hidden_weights,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden + WEIGHT_DECAY * output_weights,
        grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
