"""The classifier: its parameters, and the arithmetic that tasks apply to a batch of rows."""

from samplekin.model.parameters import EpochMetrics, Model, Scaler

__all__ = ["EpochMetrics", "Model", "Scaler"]
