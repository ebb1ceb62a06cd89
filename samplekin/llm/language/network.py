"""Forward and backward passes of a byte-level CNN: embedding, convolution, max pooling and softmax."""

from collections.abc import Mapping

import numpy as np

WINDOW_BYTES = 80
# This byte never occurs in valid UTF-8.
PAD = 0xFF
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 12

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Filters are padded to the maximum width so one matmul applies them all; the mask keeps unused taps at zero.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_DIM)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)
_WINDOWS_PER_CHUNK = 256

type Weights = Mapping[str, np.ndarray]


def init_weights(num_classes: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    num_filters = _FILTER_MASK.shape[1]
    return {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        "filters": rng.normal(size=_FILTER_MASK.shape)
        * _FILTER_MASK
        / np.sqrt(_FILTER_MASK.sum(0)),
        "filter_bias": np.zeros(num_filters),
        "output": rng.normal(0, 0.1, (num_filters, num_classes)),
        "output_bias": np.zeros(num_classes),
    }


def predict_proba(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return one row of class probabilities per byte window."""
    filters = weights["filters"]
    max_activations = np.full((len(windows), filters.shape[1]), -np.inf, filters.dtype)
    for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
        chunk_max = max_activations[start : start + _WINDOWS_PER_CHUNK]
        embedded = (
            weights["embedding"]
            .take(windows[start : start + len(chunk_max)], axis=0)
            .reshape(len(chunk_max), -1)
        )
        activations = np.empty_like(chunk_max)
        for offset in range(0, embedded.shape[1] - len(filters) + 1, EMBEDDING_DIM):
            np.matmul(
                embedded[:, offset : offset + len(filters)], filters, out=activations
            )
            np.maximum(chunk_max, activations, out=chunk_max)
    return _classify(weights, max_activations)[1]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss. They flow only through each filter's argmax."""
    ngrams = np.lib.stride_tricks.sliding_window_view(
        windows, _MAX_FILTER_WIDTH, axis=1
    )
    patches = weights["embedding"].take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
    activations = patches @ weights["filters"]
    rows = np.arange(len(windows))[:, None]
    max_positions = activations.argmax(axis=1)
    pooled, logit_grads = _classify(
        weights, np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
    )

    logit_grads[rows[:, 0], labels] -= 1
    logit_grads /= len(windows)
    activation_grads = logit_grads @ weights["output"].T * (pooled > 0)
    byte_grads = (activation_grads[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING_DIM
    )
    argmax_bytes = ngrams[rows, max_positions].ravel()
    return {
        "embedding": np.stack(
            [np.bincount(argmax_bytes, column, 256) for column in byte_grads.T], axis=1
        ),
        "filters": np.einsum(
            "bft,bf->tf", patches[rows, max_positions], activation_grads
        )
        * _FILTER_MASK,
        "filter_bias": activation_grads.sum(axis=0),
        "output": pooled.T @ logit_grads,
        "output_bias": logit_grads.sum(axis=0),
    }


def _classify(
    weights: Weights, max_activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(max_activations + weights["filter_bias"], 0)
    logits = pooled @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)
