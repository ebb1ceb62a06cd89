import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from samplekin.llm import language, queries
from samplekin.llm.language import network
from samplekin.llm.tables import read_table
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

_TO_GREEK = str.maketrans("bcdfghklmnprstaeiou", "βψδφγηκλμνπρσταειου")


def generate_greek_text(seed, n_words):
    return generate_text(seed, n_words).translate(_TO_GREEK)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = (
        [generate_text(i, 40) for i in range(30)]
        + [generate_greek_text(i, 40) for i in range(10)]
        + [None, "123", "no label"]
    )
    return documents(
        spark, enumerate(texts), lang=["la"] * 30 + ["el"] * 10 + ["xx", "xx", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_languages(labelled, max_windows=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.init_weights(3, rng)
    windows = rng.integers(0, 20, (5, network.WINDOW_BYTES))
    classes = rng.integers(0, 3, 5)

    def compute_loss(name, delta):
        return -np.log(
            network.predict_proba(weights | {name: weights[name] + delta}, windows)[
                range(5), classes
            ]
        ).mean()

    for name, gradient in network.compute_gradients(weights, windows, classes).items():
        step = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (weights[name] != 0 if name == "filters" else 1)
        )
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_forward_pass_matches_reference_implementation():
    rng = np.random.default_rng(1)
    weights = network.init_weights(3, rng)
    window = rng.integers(0, 256, network.WINDOW_BYTES)
    weights["filter_bias"], pooled = rng.normal(size=len(weights["filter_bias"])), []
    for filter_index, width in enumerate(
        np.repeat(network.FILTER_WIDTHS, network.FILTERS_PER_WIDTH)
    ):
        kernel = weights["filters"][:, filter_index].reshape(-1, network.EMBEDDING_DIM)
        offsets = range(len(window) - max(network.FILTER_WIDTHS) + 1)
        max_activation = max(
            sum(weights["embedding"][window[i + k]] @ kernel[k] for k in range(width))
            for i in offsets
        )
        pooled.append(max(max_activation + weights["filter_bias"][filter_index], 0))
    exp_logits = np.exp(pooled @ weights["output"] + weights["output_bias"])
    assert network.predict_proba(weights, window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum()
    )


def test_training_samples_from_end_of_long_text(spark):
    docs = documents(
        spark, [(1, f"{generate_text(1, 3_000)} {'zzzz ' * 600}")], lang=["la"]
    )
    assert int.from_bytes(b"zzzz") in language.fit_languages(docs, max_windows=60).grams


def test_ties_break_alphabetically_and_unseen_script_has_low_familiarity(spark, model):
    zero_output_weights = model.weights | {
        name: 0 * model.weights[name] for name in ("output", "output_bias")
    }
    docs = documents(
        spark, [(1, generate_text(3, 40)), (2, "совсем другой алфавит " * 99)]
    )
    latin_row, cyrillic_row = sorted(
        language.identify_languages(
            docs, replace(model, weights=zero_output_weights)
        ).collect()
    )
    assert (
        (latin_row.lang_pred, latin_row.score) == ("el", 0.5)
        and latin_row.familiarity > 0.5
        and cyrillic_row.familiarity < 0.1
    )


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert 150 < len(held_out) < 250 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.97


def test_prediction_handles_edge_cases_and_uses_full_text(spark, model):
    expected = {
        None: "und",
        "": "und",
        "12 + 34 😀": "und",
        generate_text(77, 3): "la",
        f"{'0' * 9000} {generate_greek_text(78, 3)}": "el",
        f"{generate_text(79, 5_000)} {generate_greek_text(80, 30_000)}": "el",
    }
    docs = documents(spark, [(None, text) for text in [*expected, *expected]])
    predictions = language.identify_languages(
        add_conflicting_columns(docs, "score"), model
    ).collect()
    assert model.languages == ("el", "la")
    assert len(predictions) == 12 and conflicting_columns_preserved(predictions)
    assert all(
        row.lang_pred == expected[row.text]
        and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )


def test_model_is_independent_of_partitioning(labelled, model):
    repartitioned_model = language.fit_languages(
        labelled.repartition(5).orderBy(F.desc("doc_id")), max_windows=60
    )
    assert all(
        np.array_equal(repartitioned_model.weights[name], model.weights[name])
        for name in model.weights
    )


def test_empty_training_and_prediction_inputs(spark, labelled, model):
    untrained_model = language.fit_languages(labelled.limit(0))
    assert {
        row.lang_pred
        for row in language.identify_languages(labelled, untrained_model).collect()
    } == {"und"}
    assert language.identify_languages(labelled.limit(0), model).collect() == []
