import tracemalloc

import numpy as np
import pytest

from samplekin.model import Model, Scaler, network
from samplekin.model.adam import Adam
from tests import plain

MODEL = Model.untrained(1, Scaler(np.zeros(197), np.ones(197)), 29, seed=1)


def _make_batch(lengths):
    rng = np.random.default_rng(2)
    calls = rng.integers(1, 322, (len(lengths), 150)) * (
        np.arange(150) < np.array(lengths)[:, None]
    )
    calls[:, 20:40] = 0
    return calls, rng.random((len(lengths), 197))


def test_weight_initialization():
    weights = MODEL.weights
    assert sum(tensor.size for tensor in weights.values()) == 89_353
    assert np.abs(weights["dense1_w"]).max() <= 0.2
    assert weights["dense1_w"].std() == pytest.approx(0.088, abs=0.002)
    assert (weights["conv2_b"] == 0.1).all() and 0.99 < np.abs(
        weights["token_emb"]
    ).max() <= 1


def test_logits_match_reference_for_all_padding_lengths():
    calls, dense = _make_batch(range(151))
    rows = zip(calls.tolist(), dense.tolist())
    expected = [
        plain.logits(MODEL, [ids, x[:100], x[100:117], x[117:]]) for ids, x in rows
    ]
    np.testing.assert_allclose(
        network.compute_logits(MODEL.weights, calls, dense), expected, atol=1e-12
    )


@pytest.mark.parametrize("name", MODEL.weights)
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(4)
    calls, dense = _make_batch([0, 1, 60, 141, 150])
    target = (rng.random((5, 29)) < 0.2).astype(float)
    dropout = (rng.random((5, 257)) < 0.9) / 0.9

    def compute_loss(perturbation):
        w = {**MODEL.weights, name: MODEL.weights[name] + perturbation}
        hidden = np.hstack(
            [network.encode_dense(w, dense), network.encode_sequence(w, calls)]
        )
        z = hidden * dropout @ w["out_w"] + w["out_b"]
        return (np.logaddexp(0, z) - z * target).mean()

    gradient = network.loss_gradients(MODEL.weights, calls, dense, target, dropout)[0][
        name
    ]
    for _ in range(3):
        step = 1e-8 * rng.normal(size=gradient.shape)
        assert (compute_loss(step) - compute_loss(-step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )


def test_adam_initially_steps_by_learning_rate_and_converges():
    adam = Adam.start({"x": np.array([3.0, -2.0])})
    adam.step({"x": 2 * adam.weights["x"]}, 0.1)
    assert adam.weights["x"] == pytest.approx([2.9, -1.9])
    for _ in range(300):
        adam.step({"x": 2 * adam.weights["x"]}, 0.1)
    assert adam.weights["x"] == pytest.approx([0, 0], abs=1e-3)


def test_adam_step_uses_at_most_two_scratch_vectors():
    gradient = np.ones(50_000, np.float32)
    adam = Adam.start({"x": gradient})
    tracemalloc.start()
    adam.step({"x": gradient}, 0.1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2.5 * gradient.nbytes


def test_backward_pass_reuses_window_buffers():
    calls, dense = _make_batch([150] * 100)
    target = np.zeros((100, 29), np.float32)
    dropout = np.ones((100, 257), np.float32)
    args = (
        Adam.start(MODEL.weights).weights,
        calls,
        dense.astype(np.float32),
        target,
        dropout,
    )
    tracemalloc.start()
    network.loss_gradients(*args)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 12 << 20


def test_convolutions_and_gradients_share_output_buffer():
    calls, dense = _make_batch([150] * 100)
    target = np.zeros((100, 29), np.float32)
    dropout = np.ones((100, 257), np.float32)
    args = (
        Adam.start(MODEL.weights).weights,
        calls,
        dense.astype(np.float32),
        target,
        dropout,
    )
    tracemalloc.start()
    network.loss_gradients(*args)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 9_500_000


def test_rejects_model_with_missing_tensor():
    with pytest.raises(ValueError, match="conv1_w"):
        Model.from_tensors(
            1, [row for row in MODEL.to_tensors() if row["tensor"] != "conv1_w"]
        )
