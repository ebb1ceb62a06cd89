"""Tests for reports and metrics on small tables with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pytest

from samplekin.model.parameters import layer_shapes
from samplekin.queries import features, reports, sampling
from tests import awkward
from tests.support import collect_sorted_rows, write_table


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_query(query, **tables):
        awkward.write_fixed_tables(tmp_path, tiny_dir)
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def sample(sha256, labels=("nitol",), cuckoo=None, objdump=None, peinfo=None):
    return sha256, cuckoo, objdump, peinfo, None, labels, 0


def make_prediction_row(sha256, predicted_codes, true_codes):
    return (
        sha256,
        [2.0 if code in predicted_codes else -2.0 for code in range(29)],
        true_codes,
    )


def make_collinear_row(sha256, coordinate, labels):
    return sha256, [coordinate] + [0.0] * 28, labels


def test_advance_checkpoint(run):
    arrivals = [
        (1, 0, 50),
        (1, 23, 70),
        (2, 0, 70),
        (2, 5, 60),
        (4, 9, 71),
        (4, 9, 71),
        (4, 10, 3),
    ]
    log = [
        ("s", "x", None, None, ts, datetime(2024, 1, day, hour, tzinfo=UTC))
        for day, hour, ts in arrivals
    ]
    assert run(features.advance_checkpoint, service_features=log) == [
        (date(2024, 1, 1), 0, 70, 2, 0),
        (date(2024, 1, 2), 70, 70, 0, 2),
        (date(2024, 1, 4), 70, 71, 2, 1),
    ]


def test_reconcile_sources(run):
    actual = run(
        reports.reconcile_sources,
        service_catalog=[
            ("peinfo", "a"),
            ("objdump", "a"),
            ("objdump", "a"),
            ("yara", "b"),
            ("peinfo", "b"),
        ],
        service_results=[
            ("a", "peinfo", None),
            ("a", "cuckoo", None),
            ("b", "yara", None),
            ("b", "peinfo", None),
        ],
        sample_objects=[("a", None, None, None, None)],
    )
    assert actual == [
        ("a", "cuckoo", 0, 1, True),
        ("a", "objdump", 2, 0, True),
        ("b", "peinfo", 1, 1, False),
    ]


def test_block_coverage(run):
    samples = [
        sample("a", cuckoo=[1] * 153, peinfo=[0] * 17),
        sample("b", cuckoo=[], peinfo=[0, 1]),
        sample("c", peinfo=[0] * 19),
    ]
    assert run(features.block_coverage, sample_features=samples) == [
        ("cuckoo", 2, 0, 0, 1, 0, 3),
        ("objdump", 3, 0, 0, 0, 0, 0),
        ("peinfo", 0, 1, 1, 1, 2, 2),
        ("richheader", 3, 0, 0, 0, 0, 0),
    ]


def test_scaler_drift(run):
    shapes = layer_shapes(29) | {"scale_min": (197,), "scale_max": (197,)}
    tensors = [
        (
            version,
            name,
            shape,
            [version * (2.0 if name == "scale_max" else 1.0)] * math.prod(shape),
        )
        for version in (2, 1)
        for name, shape in shapes.items()
    ]
    samples = [
        sample("a", objdump=[2, 4.5]),
        sample("b", None, objdump=[4, 1], peinfo=[9]),
    ]
    actual = run(features.scaler_drift, sample_features=samples, model_tensors=tensors)
    out_of_range_counts = {0: (0, 0), 1: (1, 1), 100: (1, 1)}
    assert actual == [
        (pos, 2, 4, *out_of_range_counts.get(pos, (2, 0))) for pos in range(197)
    ]


def test_fold_scalers(run):
    samples = [
        sample(name, objdump=[value]) for name, value in zip("abcd", [1, 5, 3, 9])
    ]
    actual = run(sampling.fold_scalers, sample_features=samples)
    assert [row for row in actual if row[1] == 0] == [
        (0, 0, 3, 9, 1),
        (1, 0, 1, 9, 0),
        (2, 0, 1, 5, 1),
    ]
    assert [row[2:] for row in actual if row[1] > 0] == [(0, 0, 0)] * 3 * 196


def test_unknown_labels(run):
    labels = [
        ["nitol", "Nitol", "Nitol"],
        ["Nitol", "Trojan"],
        [""],
        ["apt1"],
        [],
        None,
    ]
    samples = [
        sample(str(index), sample_labels) for index, sample_labels in enumerate(labels)
    ]
    assert run(features.unknown_labels, sample_features=samples) == [
        ("", 1, 1),
        ("Nitol", 2, 1),
        ("Trojan", 1, 0),
    ]


def test_parse_predict_requests(run):
    valid = (1, None, [" 7 ", "321"], ["-1.5e1"], ["0"] * 17 + ["cut off"], ["+.5"])
    blocks = [
        (["3.0"], None),
        (["322"], None),
        (None, ["NaN"]),
        (None, ["1,5"]),
        (None, [" "]),
    ]
    invalid = [
        (request_id, None, calls, opcodes, None, None)
        for request_id, (calls, opcodes) in enumerate(blocks, 2)
    ]
    assert run(
        features.parse_predict_requests, predict_requests=[valid, valid, *invalid]
    ) == [
        (1, True, [7, 321] + [0] * 148, [-15] + [0] * 116 + [0.5] + [0] * 79),
        *((request_id, False, None, None) for request_id in range(2, 7)),
    ]


PREDICTIONS = [
    make_prediction_row("a", [1, 2], [1, 1]),
    make_prediction_row("b", [1], [1, 3]),
    make_prediction_row("c", [], [3]),
    make_prediction_row("d", [2], []),
]
