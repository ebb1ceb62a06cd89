"""Model inference on rows with ``seq`` and unscaled ``dense`` columns. No shuffle is required."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.functions.labels import decode_labels
from samplekin.functions.logits import predicted_codes
from samplekin.model import Model, network
from samplekin.operators.model_input import (
    assemble_features,
    drop_unknown_labels,
    parse_predict_requests,
    with_label_codes,
)
from samplekin.taxonomy import Taxonomy
from samplekin.vectors import from_matrix, enable_memory_reuse, to_matrix

# Small enough for the convolution's intermediate arrays to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 64


def logits(model: Model) -> Column:
    """Return the model's logits, one per label, or null for null inputs."""

    def forward(api_calls: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return network.compute_logits(
            model.weights, api_calls, model.scaler.apply(dense)
        )

    return _apply_arrow_udf(forward, "seq", "dense")


def dense_encoding(model: Model) -> Column:
    """Return the output of the static feature encoder."""
    return _apply_arrow_udf(
        lambda x: network.encode_dense(model.weights, model.scaler.apply(x)), "dense"
    )


def sequence_encoding(model: Model) -> Column:
    """Return the output of the API call sequence encoder."""
    return _apply_arrow_udf(lambda x: network.encode_sequence(model.weights, x), "seq")


def score(samples_df: DataFrame, model: Model) -> DataFrame:
    """Add ``logits`` to wide feature rows."""
    return (
        assemble_features(samples_df)
        .withColumn("logits", logits(model))
        .drop("seq", "dense")
    )


def with_predictions(
    scored_df: DataFrame, taxonomy: Taxonomy, logits_col: str = "logits"
) -> DataFrame:
    """Add ``predicted_codes`` and ``predicted_labels`` derived from ``logits_col``."""
    predicted_df = scored_df.withColumn("predicted_codes", predicted_codes(logits_col))
    return predicted_df.withColumn(
        "predicted_labels", decode_labels("predicted_codes", taxonomy)
    )


def predict_labels(
    samples_df: DataFrame, model: Model, taxonomy: Taxonomy
) -> DataFrame:
    """Add ``logits``, ``predicted_codes`` and ``predicted_labels`` to wide feature rows."""
    return with_predictions(score(samples_df, model), taxonomy)


def answer_predict_requests(
    requests_df: DataFrame, model: Model, taxonomy: Taxonomy
) -> DataFrame:
    """Return ``request_id, is_valid, predicted_labels`` for each request in a batch or streaming DataFrame."""
    scored_df = parse_predict_requests(requests_df).withColumn("logits", logits(model))
    return with_predictions(scored_df, taxonomy).select(
        "request_id", "is_valid", "predicted_labels"
    )


def build_index(samples_df: DataFrame, model: Model, taxonomy: Taxonomy) -> DataFrame:
    """Build index entries for samples without unknown labels, using their logits as embeddings."""
    known_df = with_label_codes(drop_unknown_labels(samples_df, taxonomy), taxonomy)
    return score(known_df, model).select(
        "sha256",
        F.expr("logits AS embedding"),
        "label_codes",
        predicted_codes("logits").alias("predicted_codes"),
        F.expr(f"{model.version:d}L AS model_version"),
    )


def _apply_arrow_udf(forward_fn: Callable[..., np.ndarray], *input_cols: str) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        enable_memory_reuse()
        valid_mask = arrays[0].is_valid().to_numpy(zero_copy_only=False)
        if not valid_mask.any():
            return pa.nulls(len(valid_mask), pa.list_(pa.float64()))
        inputs = [to_matrix(array.drop_null(), dtype=None) for array in arrays]
        outputs = [
            forward_fn(
                *(matrix[start : start + _INFERENCE_BATCH_SIZE] for matrix in inputs)
            )
            for start in range(0, len(inputs[0]), _INFERENCE_BATCH_SIZE)
        ]
        return from_matrix(np.vstack(outputs)).take(
            pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
        )

    # Mark the UDF nondeterministic so Spark does not inline it into filters and score each row twice.
    return F.arrow_udf(apply, "array<double>").asNondeterministic()(*input_cols)
