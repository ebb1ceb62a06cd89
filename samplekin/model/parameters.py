"""Model parameters. Their count is fixed by the layer shapes: about 90,000, under 1 MB."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from samplekin.schemas import DENSE_WIDTH, MAX_CALL_ID

TOKEN_WIDTH = 10


def layer_shapes(label_count: int) -> dict[str, tuple[int, ...]]:
    """Return tensor shapes. Dense weights are [input, output]; kernels are [row, column, channel in, channel out]."""
    return {
        "dense1_w": (DENSE_WIDTH, DENSE_WIDTH),
        "dense1_b": (DENSE_WIDTH,),
        "dense2_w": (DENSE_WIDTH, DENSE_WIDTH),
        "dense2_b": (DENSE_WIDTH,),
        "token_emb": (MAX_CALL_ID + 1, TOKEN_WIDTH),
        "conv1_w": (3, TOKEN_WIDTH, 1, 3),
        "conv1_b": (3,),
        "conv2_w": (3, TOKEN_WIDTH, 3, 6),
        "conv2_b": (6,),
        "out_w": (DENSE_WIDTH + 6 * TOKEN_WIDTH, label_count),
        "out_b": (label_count,),
    }


TENSOR_NAMES = ("scale_min", "scale_max", *layer_shapes(0))


@dataclass(frozen=True, eq=False)
class Scaler:
    """A min-max scaler holding the training minimum and maximum of each dense feature."""

    low: np.ndarray
    high: np.ndarray

    @property
    def span(self) -> np.ndarray:
        """The range of each feature, or 1 for a constant feature so that it is shifted but not scaled."""
        return np.where(self.high == self.low, 1.0, self.high - self.low)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return (values - self.low) / self.span

    @classmethod
    def from_ranges(cls, ranges: Iterable[Mapping]) -> "Scaler":
        """Build a scaler from ``pos, min_value, max_value`` rows. Positions without a row are not scaled."""
        min_values, max_values = np.zeros((2, DENSE_WIDTH))
        for row in ranges:
            min_values[row["pos"]], max_values[row["pos"]] = (
                row["min_value"],
                row["max_value"],
            )
        return cls(min_values, max_values)


class EpochMetrics(NamedTuple):
    """Metrics averaged over an epoch's batches, each measured without dropout just before its optimiser step."""

    epoch: int
    batches: int
    loss: float
    accuracy: float


@dataclass(frozen=True, eq=False)
class Model:
    """Network weights and the scaler applied to the network's inputs."""

    version: int
    weights: Mapping[str, np.ndarray]
    scaler: Scaler
    history: tuple[EpochMetrics, ...] = ()

    @classmethod
    def untrained(
        cls, version: int, scaler: Scaler, label_count: int, seed: int
    ) -> "Model":
        """Initialise with biases of 0.1, uniform embeddings, and normal weights (std 0.1) truncated at 2 std."""
        rng = np.random.default_rng(seed)
        weights = {}
        for name, shape in layer_shapes(label_count).items():
            if name == "token_emb":
                weights[name] = rng.uniform(-1.0, 1.0, shape)
            elif name.endswith("_b"):
                weights[name] = np.full(shape, 0.1)
            else:
                draws = rng.standard_normal(shape)
                while (out_of_range := np.abs(draws) > 2).any():
                    draws[out_of_range] = rng.standard_normal(out_of_range.sum())
                weights[name] = 0.1 * draws
        return cls(version, weights, scaler)

    @classmethod
    def from_tensors(
        cls,
        version: int,
        tensors: Iterable[Mapping],
        history: Iterable[EpochMetrics] = (),
    ) -> "Model":
        """Build a model from ``tensor, shape, weights`` rows, which must form one complete network."""
        arrays = {
            row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in tensors
        }
        weight_shapes = layer_shapes(len(arrays.get("out_b", ())))
        expected_shapes = weight_shapes | dict.fromkeys(
            ("scale_min", "scale_max"), (DENSE_WIDTH,)
        )
        invalid_names = [
            name
            for name, shape in expected_shapes.items()
            if np.shape(arrays.get(name)) != shape
        ]
        if invalid_names:
            raise ValueError(
                f"model {version} has missing or misshapen tensors: {invalid_names}"
            )
        scaler = Scaler(arrays["scale_min"], arrays["scale_max"])
        return cls(
            version,
            {name: arrays[name] for name in weight_shapes},
            scaler,
            tuple(history),
        )

    def to_tensors(self) -> list[dict]:
        """Serialise the scaler and weights to the rows that ``from_tensors`` accepts."""
        arrays = {
            "scale_min": self.scaler.low,
            "scale_max": self.scaler.high,
            **self.weights,
        }
        return [
            {"tensor": name, "shape": list(array.shape), "weights": array.ravel()}
            for name, array in arrays.items()
        ]
