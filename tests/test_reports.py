"""Test pipelines that read compressed reports against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from samplekin.operators import reports as operators
from samplekin.plans import preprocessing
from samplekin.queries import RUN_TIME, features, models, reports, streams
from samplekin.sources.model_store import newest_model
from samplekin.sources.tables import Tables
from tests import plain
from tests.support import assert_same_rows, get_executed_plan, read_table


def test_stage_reports(spark, any_dir):
    assert_same_rows(
        reports.stage_reports(spark, any_dir), plain.build_staged_reports(any_dir)
    )


def test_yara_matches(spark, any_dir):
    yara_reports = plain.read_listed_reports(any_dir, ["yara"])
    expected = [row for row in yara_reports if row[2] not in (None, '{"yara": []}')]
    assert_same_rows(reports.yara_matches(spark, any_dir), expected)


@pytest.mark.parametrize("service", plain.SERVICES)
def test_preprocess(spark, any_dir, service):
    query = getattr(reports, f"preprocess_{service.lower()}")
    assert_same_rows(
        query(spark, any_dir), plain.feature_rows(any_dir, RUN_TIME, [service])
    )


def test_stream_report_features(spark, any_dir):
    assert_same_rows(
        streams.stream_report_features(spark, any_dir),
        plain.feature_rows(any_dir, RUN_TIME),
    )


def test_build_feature_store(spark, any_dir):
    existing_rows = [row.values() for row in read_table(any_dir, "sample_features")]
    expected = plain.wide_rows(plain.feature_rows(any_dir, RUN_TIME), existing_rows)
    assert_same_rows(features.build_feature_store(spark, any_dir), expected)


def test_salting_skewed_samples_keeps_each_report_once(
    spark, awkward_dir, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(operators, "REPORTS_PER_LANE", 3)
    monkeypatch.setattr(operators, "_BATCH_BYTES", 1000)
    assert_same_rows(
        reports.stage_reports(spark, awkward_dir),
        plain.build_staged_reports(awkward_dir),
    )
    features_df = preprocessing.report_features(Tables(spark, awkward_dir), 5)
    assert_same_rows(features_df, plain.feature_rows(awkward_dir, 5))


def test_reports_are_decompressed_and_parsed_once(spark, awkward_dir, nothing_is_small):
    plan = get_executed_plan(
        preprocessing.report_features(Tables(spark, awkward_dir), 5)
    )
    assert plan.count("MapInArrow") == 1
    assert plan.count("from_json(") == len(plain.SERVICES)


def test_validate_reports(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table(any_dir, "service_results"):
        outcome, text = plain.decompress_report(row["results"])
        groups[row["service_name"], outcome].append((row["sha256"], text))
    expected = []
    for (service, outcome), rows in groups.items():
        text_stats = (
            (len(set(rows)), sum(len(t.encode()) for _, t in rows))
            if outcome == "ok"
            else (None, None)
        )
        expected.append((service, outcome, len(rows), len(dict(rows)), *text_stats))
    assert_same_rows(reports.validate_reports(spark, any_dir), expected)


def test_quarantines_all_unreadable_rows(workspace, awkward_dir):
    preprocessing.validate_reports(workspace)
    rows = [
        (*r.values(), plain.decompress_report(r["results"])[0])
        for r in read_table(awkward_dir, "service_results")
    ]
    assert_same_rows(
        workspace.load("quarantine"), [row for row in rows if row[3] != "ok"]
    )


def test_unknown_tokens(spark, any_dir):
    vocabularies = plain.read_vocabularies(any_dir)
    unknown_counts = defaultdict(Counter)
    for sha256, service, text, tags in plain.build_staged_reports(
        any_dir, ["CUCKOO", "objdump"]
    ):
        vocabulary = vocabularies["api_calls" if service == "CUCKOO" else "opcodes"]
        for token in (
            token
            for sequence in plain.extract_token_sequences(service, text) or []
            for token in sequence
        ):
            if (
                plain.parse_labels(tags) is not None
                and token is not None
                and token not in vocabulary
            ):
                unknown_counts[service, token][sha256, text] += 1
    expected = [
        (*key, counts.total(), len(counts), len({sample_id for sample_id, _ in counts}))
        for key, counts in unknown_counts.items()
    ]
    assert_same_rows(reports.unknown_tokens(spark, any_dir), expected)


def _score_reports(spark, input_dir):
    tables = Tables(spark, input_dir)
    model = newest_model(tables.read("model_tensors"))
    samples = plain.wide_rows(plain.feature_rows(input_dir, RUN_TIME))
    return tables.taxonomy, [
        (row[0], row[1:5], row[5], plain.logits(model, row[1:5])) for row in samples
    ]


def test_predict_from_reports(spark, any_dir):
    taxonomy, scored_rows = _score_reports(spark, any_dir)
    expected = [
        (
            sha256,
            labels,
            4 - feature_vectors.count(None),
            [name for name, z in zip(taxonomy.names, logits) if z > 0],
        )
        for sha256, feature_vectors, labels, logits in scored_rows
    ]
    assert_same_rows(models.predict_from_reports(spark, any_dir), expected)
