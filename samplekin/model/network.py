"""Forward and backward passes of the two-branch network for one batch of rows.

Static features pass through two dense layers. The API call sequence is embedded and passes through
two convolutions, each followed by average pooling. A linear layer maps both to one logit per label.

Each branch returns its output and a function ``backward(gradient, gradients)``, which stores the
gradients of the branch's weights. All arithmetic is done in the precision of the weights.
"""

import math
from collections.abc import Callable, Mapping
from functools import cache

import numpy as np

from samplekin.model.parameters import TOKEN_WIDTH

Weights = Mapping[str, np.ndarray]
Layer = tuple[np.ndarray, Callable]

# Kernel gradients are accumulated over small tiles of the grid, which is padded to a whole number of tiles.
_POSITIONS_PER_TILE = 128
_TILES_PER_CHUNK = 16
_CACHE_LINE_BYTES = 64
# Matrix multiplication takes a slower path for the rows and columns beyond a multiple of this.
_VALUES_PER_VECTOR = 4
# 1 at [tap, input column, output column] where a kernel tap connects the two columns.
_SHIFT_MATRICES = np.stack(
    [
        np.eye(TOKEN_WIDTH, k=(TOKEN_WIDTH - 1) // 2 - tap, dtype=np.float32)
        for tap in range(TOKEN_WIDTH)
    ]
)


def encode_dense(weights: Weights, dense: np.ndarray) -> np.ndarray:
    """Return the dense branch's output for rows of scaled static features."""
    return _dense_branch(weights, dense)[0]


def encode_sequence(weights: Weights, calls: np.ndarray) -> np.ndarray:
    """Return the sequence branch's output for rows of call ids."""
    return _sequence_branch(weights, calls)[0]


def compute_logits(
    weights: Weights, calls: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Compute one logit per row and label, without dropout."""
    hidden = np.hstack([encode_dense(weights, dense), encode_sequence(weights, calls)])
    return hidden @ weights["out_w"] + weights["out_b"]


def loss_gradients(
    weights: Weights,
    calls: np.ndarray,
    dense: np.ndarray,
    target: np.ndarray,
    dropout_mask: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the gradients of the mean sigmoid cross-entropy, and the batch's logits without dropout.

    ``dropout_mask`` holds the multiplier for each input of the output layer.
    """
    dense_output, dense_backward = _dense_branch(weights, dense)
    sequence_output, sequence_backward = _sequence_branch(weights, calls)
    hidden = np.hstack([dense_output, sequence_output])
    masked_hidden = hidden * dropout_mask
    probability = 0.5 + 0.5 * np.tanh(
        0.5 * (masked_hidden @ weights["out_w"] + weights["out_b"])
    )
    logit_gradient = (probability - target) / target.size
    gradients = {
        "out_w": masked_hidden.T @ logit_gradient,
        "out_b": logit_gradient.sum(axis=0),
    }
    hidden_gradient = logit_gradient @ weights["out_w"].T * dropout_mask
    dense_backward(hidden_gradient[:, : dense_output.shape[1]], gradients)
    sequence_backward(hidden_gradient[:, dense_output.shape[1] :], gradients)
    return gradients, hidden @ weights["out_w"] + weights["out_b"]


def _dense_branch(weights: Weights, dense: np.ndarray) -> Layer:
    hidden1 = np.maximum(dense @ weights["dense1_w"] + weights["dense1_b"], 0)
    hidden2 = np.maximum(hidden1 @ weights["dense2_w"] + weights["dense2_b"], 0)

    def backward(gradient, gradients):
        gradient = gradient * (hidden2 > 0)
        gradients.update(dense2_w=hidden1.T @ gradient, dense2_b=gradient.sum(axis=0))
        gradient = gradient @ weights["dense2_w"].T * (hidden1 > 0)
        gradients.update(dense1_w=dense.T @ gradient, dense1_b=gradient.sum(axis=0))

    return hidden2, backward


def _sequence_branch(weights: Weights, calls: np.ndarray) -> Layer:
    """Run the sequence branch with all sequences packed into one grid of [column * channel, position].

    Position is the last axis, so every pass over the grid scans a few long contiguous blocks of memory.

    Outputs are constant deep inside a sequence's padding, so only the first few padding positions are kept.
    The third-last pooled pair then sees only padding, and is weighted to account for the skipped pairs.
    """
    embeddings = weights["token_emb"]
    positions = np.arange(calls.shape[1])
    max_pairs = len(positions) // 2
    pair_counts = np.minimum(
        ((calls != 0) * (positions + 1)).max(axis=1) // 2 + 5, max_pairs
    )
    skipped_pairs = (max_pairs - pair_counts).astype(embeddings.dtype)
    end_offsets = pair_counts.cumsum()
    tile_padding = -end_offsets[-1] % _POSITIONS_PER_TILE
    ids = np.append(
        calls[positions < 2 * pair_counts[:, None]], np.zeros(2 * tile_padding, np.intp)
    )

    # Both layers' outputs and gradients reuse one buffer, so it stays in the CPU cache.
    conv1 = _Convolution(weights, "conv1", 2 * end_offsets, len(ids))
    conv2 = _Convolution(weights, "conv2", end_offsets, len(ids) // 2, conv1.memory)
    even = conv1.output[:, 0::2]
    odd = conv1.output[:, 1::2]
    conv1.grid[:] = embeddings.take(ids, axis=0).T
    conv1.forward()
    np.add(even, odd, out=conv2.grid)
    conv2.grid *= 0.5
    conv2.forward()
    totals = np.add.reduceat(
        conv2.output[:, : end_offsets[-1]], end_offsets - pair_counts, axis=1
    )
    totals += skipped_pairs * conv2.output.take(end_offsets - 3, axis=1)

    def backward(gradient, gradients):
        sequence_gradients = np.vstack(
            [gradient / max_pairs, np.zeros_like(gradient[0])]
        ).T
        lengths = np.append(pair_counts, tile_padding)
        for rows, row_gradients in zip(
            _reshape_by_column(conv2.output), _reshape_by_column(sequence_gradients)
        ):
            rows[:] = row_gradients.repeat(lengths, axis=1)
        conv2.output[:, end_offsets - 3] = sequence_gradients[:, :-1] * (
            1 + skipped_pairs
        )
        conv2.back(gradients)
        conv2.grid *= 0.5
        even[:] = odd[:] = conv2.grid
        conv1.back(gradients)
        gradients["token_emb"] = np.stack(
            [np.bincount(ids, row, len(embeddings)) for row in conv1.grid], axis=1
        )

    return np.ascontiguousarray(totals.T) / max_pairs, backward


class _Convolution:
    """A zero-padded convolution with ReLU over packed sequences, delimited by exclusive ``end_offsets``.

    The convolution along the short column axis is unrolled into a banded matrix, so the layer is one
    matrix multiplication over all windows of three consecutive positions. It works in place: ``forward``
    computes ``output`` from ``grid``, and ``back`` propagates a gradient from ``output`` to ``grid``.
    """

    def __init__(
        self,
        weights: Weights,
        name: str,
        end_offsets: np.ndarray,
        length: int,
        buffer: np.ndarray | None = None,
    ) -> None:
        kernel = weights[f"{name}_w"]
        bias = weights[f"{name}_b"]
        width = TOKEN_WIDTH * kernel.shape[2]
        self._name = name
        self._shape = kernel.shape
        self._starts = np.append(0, end_offsets[end_offsets < length])
        flat_params = np.concatenate([[0], kernel.ravel(), bias], dtype=kernel.dtype)
        self._matrix = flat_params.take(_band_weight_indices(kernel.shape))
        input_dim, output_dim = self._matrix.shape
        self._windows = _empty_aligned(input_dim, length, kernel.dtype)
        self._windows[3 * width :] = 1
        self._taps = self._windows[: 3 * width]
        self.memory = (
            _empty_aligned(output_dim, length, kernel.dtype)
            if buffer is None
            else buffer
        )
        self._product = self.memory.reshape(-1, length)[:output_dim]
        self.grid, self.output = (
            self._taps[width:-width],
            self._product[: TOKEN_WIDTH * len(bias)],
        )
        self._active = np.empty(self.output.shape, bool)

    def forward(self) -> None:
        left, centre, right = self._taps.reshape(3, *self.grid.shape)
        left[:, 1:], right[:, :-1] = centre[:, :-1], centre[:, 1:]
        left[:, self._starts], right[:, self._starts - 1] = 0, 0
        np.matmul(
            self._matrix.T.copy(), _pieces(self._windows), out=_pieces(self._product)
        )
        # np.maximum is faster against a long row of zeros than against a scalar zero.
        columns = self.output.reshape(TOKEN_WIDTH, -1)
        np.maximum(columns, np.zeros_like(columns[0]), out=columns)
        np.greater(self.output, 0, out=self._active)

    def back(self, gradients: dict[str, np.ndarray]) -> None:
        self.output *= self._active
        matrix_gradient = _sum_of_products(
            _pieces(self._windows), _pieces(self._product).mT
        )
        channels = self._shape[-1]
        flat_gradient = np.zeros(
            1 + math.prod(self._shape) + channels, matrix_gradient.dtype
        )
        np.add.at(
            flat_gradient,
            _band_weight_indices(self._shape).ravel(),
            matrix_gradient.ravel(),
        )
        gradients[f"{self._name}_w"] = flat_gradient[1:-channels].reshape(self._shape)
        gradients[f"{self._name}_b"] = flat_gradient[-channels:]
        band = self._matrix[: len(self._taps), : len(self.output)]
        np.matmul(band, _pieces(self.output), out=_pieces(self._taps))
        left_gradient, input_gradient, right_gradient = self._taps.reshape(
            3, *self.grid.shape
        )
        left_gradient[:, self._starts], right_gradient[:, self._starts - 1] = 0, 0
        input_gradient.reshape(-1)[:-1] += left_gradient.reshape(-1)[1:]
        input_gradient.reshape(-1)[1:] += right_gradient.reshape(-1)[:-1]


@cache
def _band_weight_indices(shape: tuple[int, ...]) -> np.ndarray:
    """Map each entry of the banded matrix to a 1-based index into the flattened kernel followed by the biases.

    Entries without a weight are 0, including the rows and columns that pad the matrix to whole vectors.
    """
    size, channels = math.prod(shape), shape[-1]
    band = np.tensordot(
        np.arange(1, size + 1).reshape(shape), _SHIFT_MATRICES, (1, 0)
    ).transpose(0, 3, 1, 4, 2)
    bias_indices = np.tile(size + 1 + np.arange(channels), TOKEN_WIDTH)
    indices = np.vstack([band.reshape(-1, len(bias_indices)), bias_indices]).astype(
        np.intp
    )
    return np.pad(indices, [(0, -dim % _VALUES_PER_VECTOR) for dim in indices.shape])


def _pieces(grid: np.ndarray) -> np.ndarray:
    return grid.reshape(len(grid), -1, _POSITIONS_PER_TILE).swapaxes(0, 1)


def _reshape_by_column(grid: np.ndarray) -> np.ndarray:
    return grid.reshape(TOKEN_WIDTH, -1, grid.shape[1])


def _sum_of_products(left_tiles: np.ndarray, right_tiles: np.ndarray) -> np.ndarray:
    """Multiply two stacks of matrices, summing the products in order while they are still in the CPU cache."""
    total = 0
    for start in range(0, len(left_tiles), _TILES_PER_CHUNK):
        products = (
            left_tiles[start : start + _TILES_PER_CHUNK]
            @ right_tiles[start : start + _TILES_PER_CHUNK]
        )
        products[0] += total
        total = products.sum(axis=0)
    return total


def _empty_aligned(row_count: int, column_count: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned matrix, so that no SIMD vector spans two cache lines."""
    buffer = np.empty(
        row_count * column_count * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8
    )
    return np.ndarray(
        (row_count, column_count),
        dtype,
        buffer,
        -buffer.ctypes.data % _CACHE_LINE_BYTES,
    )
