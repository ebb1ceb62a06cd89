"""The Adam optimiser (Kingma and Ba, ICLR 2015), in single precision."""

import math
from collections.abc import Mapping

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8
# Keeps the moments of zero-gradient weights from decaying into denormal numbers, which are very slow.
_FLOOR = 1e-13


class Adam:
    """Adam with its step count, weights and both moments in one vector, so that shards can be averaged."""

    def __init__(
        self, shapes: Mapping[str, tuple[int, ...]], state: np.ndarray
    ) -> None:
        self._shapes = shapes
        self.state = state

    @classmethod
    def start(cls, weights: Mapping[str, np.ndarray]) -> "Adam":
        """Create an optimiser for ``weights`` with the step count and moments set to zero."""
        flat_weights = np.concatenate([tensor.ravel() for tensor in weights.values()])
        state = np.concatenate(
            [[0], flat_weights, np.zeros(2 * len(flat_weights))], dtype=np.float32
        )
        return cls({name: tensor.shape for name, tensor in weights.items()}, state)

    def with_state(self, state: np.ndarray) -> "Adam":
        """Return an optimiser with the same layer shapes and a copy of ``state``."""
        return Adam(self._shapes, state.copy())

    def extrapolated(self, previous: "Adam", factor: float) -> "Adam":
        """Return a copy with the weights extrapolated by ``factor`` times their change since ``previous``."""
        result = self.with_state(self.state)
        weight_slice = slice(1, 1 + len(self.state) // 3)
        result.state[weight_slice] += factor * (
            self.state[weight_slice] - previous.state[weight_slice]
        )
        return result

    @property
    def weights(self) -> dict[str, np.ndarray]:
        """Views of the current weights."""
        views, offset = {}, 1
        for name, shape in self._shapes.items():
            views[name] = self.state[offset : offset + math.prod(shape)].reshape(shape)
            offset += math.prod(shape)
        return views

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Update the weights in place."""
        gradient = np.concatenate(
            [gradients[name].ravel() for name in self._shapes], dtype=np.float32
        )
        gradient += _FLOOR
        weights, first_moment, second_moment = self.state[1:].reshape(3, -1)
        delta = gradient - first_moment
        first_moment += np.multiply(delta, 1 - MEAN_DECAY, out=delta)
        np.subtract(
            np.multiply(gradient, gradient, out=delta), second_moment, out=delta
        )
        second_moment += np.multiply(delta, 1 - SQUARE_DECAY, out=delta)
        self.state[0] += 1
        step_count = float(self.state[0])
        step_size = (
            learning_rate
            * math.sqrt(1 - SQUARE_DECAY**step_count)
            / (1 - MEAN_DECAY**step_count)
        )
        denominator = np.add(
            np.sqrt(second_moment, out=gradient), EPSILON, out=gradient
        )
        weights -= np.divide(
            np.multiply(first_moment, step_size, out=delta), denominator, out=delta
        )
