"""A two-layer MLP for binary classification, calibrated with temperature scaling.

Temperature scaling is from Guo et al., "On calibration of modern neural networks" (ICML 2017).
"""

from dataclasses import dataclass, replace

import numpy as np

CALIBRATION_FRACTION = 0.2
TEMPERATURE_GRID = np.geomspace(0.05, 20, 241)
BATCH_SIZE = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-4
ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one ReLU layer and one logit. The last row of a layer's weights is its bias."""

    center: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = _with_bias((features - self.center) / self.spread)
        activations = _with_bias(np.maximum(inputs @ self.hidden, 0))
        return inputs, activations, activations @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[-1] / self.temperature)


def train_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    num_steps: int = 3000,
    seed: int = 0,
) -> MLPClassifier:
    """Fit the weights on a training split and the temperature on a holdout. With no examples, always predict 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features + 1, hidden_units))
    output_weights = np.zeros(hidden_units + 1)
    if not len(labels):
        return MLPClassifier(
            np.zeros(num_features),
            np.ones(num_features),
            hidden_weights,
            output_weights,
        )
    holdout_idx, train_idx = np.split(
        rng.permutation(len(labels)), [int(CALIBRATION_FRACTION * len(labels))]
    )
    model = MLPClassifier(
        features[train_idx].mean(axis=0),
        features[train_idx].std(axis=0) + 1e-3,
        hidden_weights,
        output_weights,
    )
    _optimize_with_adam(
        model, features, labels, rng.choice(train_idx, (num_steps, BATCH_SIZE))
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.layers(features[holdout_idx])[-1], labels[holdout_idx]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, returning 1 if there are no examples.

    Labels are Laplace-smoothed so that a small, perfectly classified sample does not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in TEMPERATURE_GRID
    ]
    return float(TEMPERATURE_GRID[np.argmin(losses)])


def _optimize_with_adam(
    model: MLPClassifier, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
) -> None:
    """Minimise log loss with Adam, updating the weights in place and decaying the learning rate linearly to zero."""
    weights = (model.hidden, model.output)
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in weights]
    for step, batch in enumerate(batches, 1):
        inputs, activations, logits = model.layers(features[batch])
        errors = (_sigmoid(logits) - labels[batch]) / len(batch)
        gradients = (
            inputs.T @ (np.outer(errors, model.output) * (activations > 0))[:, :-1],
            activations.T @ errors,
        )
        bias_correction = np.sqrt(1 - ADAM_BETAS[1] ** step) / (
            1 - ADAM_BETAS[0] ** step
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            gradient += WEIGHT_DECAY * layer
            first_moment += (1 - ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - ADAM_BETAS[1]) * (gradient**2 - second_moment)
            layer -= (
                LEARNING_RATE
                * (1 - step / len(batches))
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
