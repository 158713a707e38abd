"""The arithmetic of small dense networks, as tasks apply it to their batches.

A network is its layer ``sizes`` and one flat vector of weights, which makes the networks of
several workers easy to average. Hidden layers are rectified and the last one is linear.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

EPSILON = 1e-7
MOMENTUM = 0.9
ADAM_DECAYS = (0.9, 0.999)
ADADELTA_DECAY = 0.95


def init_weights(sizes: Sequence[int], output_bias: float, seed: int) -> np.ndarray:
    """Glorot-uniform weights. A single layer has no symmetry to break and starts from zero."""
    generator, parts = np.random.default_rng(seed), []
    for inputs, outputs in pairwise(sizes):
        reach = np.sqrt(6 / (inputs + outputs)) if len(sizes) > 2 else 0.0
        parts += [generator.uniform(-reach, reach, inputs * outputs), np.zeros(outputs)]
    parts[-1] += output_bias
    return np.concatenate(parts)


def get_layer_views(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Each layer's matrix as a view of the flat vector, with its biases as the last row."""
    layers, start = [], 0
    for inputs, outputs in pairwise(sizes):
        layers.append(
            weights[start : start + (inputs + 1) * outputs].reshape(-1, outputs)
        )
        start += layers[-1].size
    return layers


def outputs(layers: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """The last layer's values.

    BLAS rounds a row differently depending on its place in the batch, and ``einsum`` does not,
    so equal rows get equal answers.
    """
    for layer in layers[:-1]:
        features = np.maximum(
            np.einsum("ri,io->ro", features, layer[:-1]) + layer[-1], 0
        )
    return np.einsum("ri,io->ro", features, layers[-1][:-1]) + layers[-1][-1]


def log_softmax(values: np.ndarray) -> np.ndarray:
    """The logarithms of each row's class probabilities."""
    shifted = values - values.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def squared_error(values: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """The summed loss of a batch, and its slope with respect to the outputs."""
    errors = values - targets[:, np.newaxis]
    return (errors * errors).sum(), 2 * errors


def cross_entropy(values: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """The summed loss of a batch of class numbers, and its slope with respect to the outputs."""
    truth = np.arange(len(targets)), targets.astype(int)
    logarithms = log_softmax(values)
    slope = np.exp(logarithms)
    slope[truth] -= 1
    return -logarithms[truth].sum(), slope


def backpropagate(
    layers: Sequence[np.ndarray],
    features: np.ndarray,
    targets: np.ndarray,
    loss: Callable,
) -> tuple[float, np.ndarray]:
    """The mean loss of a batch and its gradient, flat like the weights."""
    inputs = [features]
    for layer in layers[:-1]:
        inputs.append(np.maximum(inputs[-1] @ layer[:-1] + layer[-1], 0))
    total, slope = loss(inputs[-1] @ layers[-1][:-1] + layers[-1][-1], targets)
    parts = []
    for layer, given in zip(reversed(layers), reversed(inputs)):
        parts += [slope.sum(axis=0), (given.T @ slope).ravel()]
        if given is not features:
            slope = (slope @ layer[:-1].T) * (given > 0)
    return total / len(targets), np.concatenate(parts[::-1]) / len(targets)


def _momentum(gradient: np.ndarray, memory: np.ndarray, step_no: int) -> np.ndarray:
    memory[0] = MOMENTUM * memory[0] + gradient
    return memory[0]


def _adam(gradient: np.ndarray, memory: np.ndarray, step_no: int) -> np.ndarray:
    first, second = ADAM_DECAYS
    memory[0] += (1 - first) * (gradient - memory[0])
    memory[1] += (1 - second) * (gradient * gradient - memory[1])
    correction = (1 - second**step_no) ** 0.5 / (1 - first**step_no)
    return correction * memory[0] / (np.sqrt(memory[1]) + EPSILON)


def _adadelta(gradient: np.ndarray, memory: np.ndarray, step_no: int) -> np.ndarray:
    memory[0] += (1 - ADADELTA_DECAY) * (gradient * gradient - memory[0])
    direction = gradient * np.sqrt((memory[1] + EPSILON) / (memory[0] + EPSILON))
    memory[1] += (1 - ADADELTA_DECAY) * (direction * direction - memory[1])
    return direction


# Each turns a gradient into the direction of a step, and updates its two vectors of memory.
OPTIMIZERS = {"Momentum": _momentum, "Adam": _adam, "Adadelta": _adadelta}
