"""Example-based tests for the column functions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from samplekin.functions import blocks, labels, logits, sql
from samplekin.model import Scaler
from samplekin.operators.graphs import DOCUMENT_FIELDS
from samplekin.taxonomy import STANDARD_TAXONOMY, Taxonomy
from tests import awkward
from tests.support import create_df

VOCABULARIES = {
    "api_calls": {"open": 1, "read": 2, "close": 3},
    "opcodes": {"mov": 0, "push": 1, "ret": 2},
}


@pytest.fixture
def apply(spark):
    def evaluate_column(column, data_type, *values):
        return [
            row[0]
            for row in create_df(spark, zip(values), f"x {data_type}")
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_quoted_literals_round_trip(apply):
    for text in awkward.API_CALLS:
        assert apply(F.expr(sql.quote(text)), "int", 0) == [text]
    assert apply(
        F.expr(sql.constant(awkward.API_CALLS, "array<string>")), "int", 0
    ) == [awkward.API_CALLS]


def test_pad_array_does_not_truncate(apply):
    assert apply(blocks.pad_array("x", 2), "array<int>", [1], [1, 2, 3], None) == [
        [1, 0],
        [1, 2, 3],
        None,
    ]


def test_constant_feature_scales_to_zero(apply):
    scaler = Scaler(np.array([1.0, 5.0]), np.array([3.0, 5.0]))
    scaled = apply(
        blocks.min_max_scale("x", scaler), "array<double>", [1, 5], [3, 5], [5, 7]
    )
    assert scaled == [[0, 0], [1, 0], [2, 2]]


@pytest.mark.parametrize(
    "names, codes, stratum",
    [
        (["nitol"], [15, 22], 1522),
        (["darkddoser"], [7], 729),
        (["CryptoRansom", "locker"], [0, 12], 12),
    ],
)
def test_label_encodings_round_trip(apply, names, codes, stratum):
    families = apply(
        labels.encode_families("x", STANDARD_TAXONOMY), "array<string>", names
    )
    assert apply(
        labels.decode_labels("x", STANDARD_TAXONOMY), "array<int>", *families
    ) == [names]
    assert apply(
        labels.append_category("x", STANDARD_TAXONOMY), "array<int>", *families
    ) == [codes]
    assert apply(labels.stratum_key("x", STANDARD_TAXONOMY), "array<int>", codes) == [
        stratum
    ]
    assert apply(labels.decode_stratum_key("x"), "int", stratum) == [[*codes, 29][:2]]
    multi_hot = apply(labels.encode_multi_hot("x", 29), "array<int>", codes)
    assert apply(labels.decode_multi_hot("x"), "array<int>", *multi_hot) == [codes]


def test_label_sets_ignore_order_and_duplicates(apply):
    pairs = [[[1, 2], [2, 1, 2]], [[1, 2], [1]], [[], []], [[], [0]], [[62], [30]]]
    actual = apply(labels.same_label_set("x[0]", "x[1]"), "array<array<int>>", *pairs)
    assert actual == [True, False, True, False, False]


def test_zero_logit_is_negative_prediction(apply):
    assert apply(logits.threshold_logits("x"), "array<double>", [-1, 0, 2]) == [
        [0, 0, 1]
    ]
    assert apply(logits.predicted_codes("x"), "array<double>", [-1, 0, 2]) == [[2]]


def test_loss_is_finite_for_any_logit(apply):
    losses = apply(
        logits.sample_loss("x", "array(0)"), "array<double>", [0, 0], [-5000, 5000]
    )
    assert losses == pytest.approx([math.log(2), 5000])


def test_euclidean_distance(apply):
    assert apply(
        logits.euclidean_distance("x", "array(1, 1)"), "array<float>", [4, 5]
    ) == [5]


def test_taxonomy_rejects_non_contiguous_codes(spark):
    with pytest.raises(ValueError, match="gaps"):
        Taxonomy.from_table(
            create_df(spark, [("a", 0, None), ("b", 2, None)], "label_taxonomy")
        )
