"""A small byte-level convolutional network that classifies whole texts.

Each text is split into overlapping chunks. Every chunk goes through a convolution, max pooling
and a hidden layer. The hidden activations are then averaged over the text's chunks and mapped to
a probability.
"""

from collections.abc import Iterator

import numpy as np

from millrace.llm.batches import Lists, lengths_to_offsets, concat_ranges

CHUNK_BYTES, OVERLAP_BYTES = 256, 16
FILTERS, FILTER_WIDTH, HIDDEN_UNITS = 24, 4, 16
# Padding symbol for short texts, in addition to the 256 byte values.
PADDING = 256
# Sized so that a batch's activations fit in the CPU cache.
CHUNKS_PER_BATCH = 16

Weights = dict[str, np.ndarray]


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every initial prediction is 0.5."""
    weights = {
        "filters": rng.normal(0, 0.1, (FILTER_WIDTH, PADDING + 1, FILTERS)),
        "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _count_chunks(texts: Lists) -> np.ndarray:
    return np.maximum(
        1, -((OVERLAP_BYTES - texts.lengths) // (CHUNK_BYTES - OVERLAP_BYTES))
    )


def _iter_chunk_batches(texts: Lists) -> Iterator[np.ndarray]:
    """Yield batches of chunks as symbol arrays with one column per chunk.

    The last chunk is aligned to the end of its text, so only short texts are padded.
    """
    chunk_counts = _count_chunks(texts)
    chunk_offsets = concat_ranges(0, chunk_counts) * (CHUNK_BYTES - OVERLAP_BYTES)
    max_offsets = np.repeat(np.maximum(texts.lengths - CHUNK_BYTES, 0), chunk_counts)
    starts = np.repeat(texts.offsets[:-1], chunk_counts) + np.minimum(
        chunk_offsets, max_offsets
    )
    ends = np.repeat(texts.offsets[1:], chunk_counts)
    symbols = np.append(texts.values, np.uint16(PADDING))
    byte_offsets = np.arange(CHUNK_BYTES)[:, np.newaxis]
    for batch_start in range(0, len(starts), CHUNKS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + CHUNKS_PER_BATCH)
        positions = starts[batch_slice] + byte_offsets
        yield symbols[np.where(positions < ends[batch_slice], positions, -1)].astype(
            np.intp
        )


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return activations indexed by (position, chunk, filter).

    With one-hot inputs, convolution reduces to summing rows of the filters.
    """
    n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
    activations = filters[0].take(chunks[:n_positions], axis=0)
    for shift in range(1, FILTER_WIDTH):
        activations += filters[shift].take(chunks[shift : shift + n_positions], axis=0)
    return activations


def _forward_head(
    weights: Weights, pooled: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-chunk hidden activations, their per-text means and per-text probabilities."""
    hidden = np.tanh(pooled.astype(float) @ weights["hidden"] + weights["hidden_bias"])
    means = (
        np.add.reduceat(hidden, lengths_to_offsets(chunk_counts)[:-1])
        / chunk_counts[:, np.newaxis]
    )
    logits = means @ weights["output"] + weights["output_bias"]
    return hidden, means, (1 + np.tanh(logits / 2)) / 2


def probabilities(weights: Weights, texts: Lists) -> np.ndarray:
    """Predict the probability of label 1 from the bytes of each text."""
    pooled = [
        _convolve(weights["filters"], chunks).max(axis=0)
        for chunks in _iter_chunk_batches(texts)
    ]
    return _forward_head(weights, np.concatenate(pooled), _count_chunks(texts))[2]


def compute_gradients(weights: Weights, texts: Lists, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean log loss. Max pooling backpropagates only to the argmax."""
    pooled, argmax_symbols = [], []
    shifts = np.arange(FILTER_WIDTH).reshape(-1, 1, 1)
    for chunks in _iter_chunk_batches(texts):
        activations = _convolve(weights["filters"], chunks)
        positions = activations.argmax(axis=0, keepdims=True)
        pooled.append(np.take_along_axis(activations, positions, axis=0)[0])
        argmax_symbols.append(
            chunks[positions + shifts, np.arange(chunks.shape[1])[:, np.newaxis]]
        )
    pooled = np.concatenate(pooled)
    argmax_symbols = np.concatenate(argmax_symbols, axis=1)

    chunk_counts = _count_chunks(texts)
    hidden, means, probs = _forward_head(weights, pooled, chunk_counts)
    errors = (probs - labels) / len(labels)
    hidden_grad = np.outer(
        np.repeat(errors / chunk_counts, chunk_counts), weights["output"]
    ) * (1 - hidden**2)
    filter_grad = np.zeros(weights["filters"].shape)
    np.add.at(
        filter_grad,
        (shifts, argmax_symbols, np.arange(FILTERS)),
        hidden_grad @ weights["hidden"].T,
    )
    return {
        "filters": filter_grad,
        "hidden": pooled.T @ hidden_grad,
        "hidden_bias": hidden_grad.sum(axis=0),
        "output": errors @ means,
        "output_bias": errors.sum(keepdims=True),
    }


def train(
    texts: Lists,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 24,
    lr: float = 0.02,
) -> Weights:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moment, second_moment = (dict.fromkeys(weights, 0.0) for _ in range(2))
    for step in range(1, steps + 1 if len(labels) else 0):
        indices = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        step_size = (
            lr * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, texts.take(indices), labels[indices]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return weights
