"""Test model promotion gates and rollback."""

import numpy as np
import pytest
from samplekin.operators import promotion, scoring
from samplekin.operators.promotion import AccuracyComparison
from samplekin.operators.training import TrainingSettings
from samplekin.plans import learning
from samplekin.queries import LAST_TRAINED, RUN_TIME, models, models_sql, shared_sql
from samplekin.sources.model_store import list_model_versions, read_models
from samplekin.sources.release_log import HELD_BACK, ONLY_INDEXED, RETRAINED
from samplekin.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    sample_id,
)

# Enough training for the model to predict the same family for every sample.
FAST_TRAINING_SETTINGS = TrainingSettings(epochs=2, batch_size=5, learning_rate=0.05)


def _make_single_family_updates(workspace, sample_numbers):
    taxonomy = workspace.tables.taxonomy
    labels = [taxonomy.names[taxonomy.family_count - 1]]
    rows = [
        (sample_id(n), "peinfo", [1], labels, RUN_TIME + 1, None)
        for n in sample_numbers
    ]
    return create_df(workspace.spark, rows, "service_features")


def _assert_index_is_current(workspace):
    release = workspace.release()
    taxonomy = workspace.tables.taxonomy
    expected_df = scoring.build_index(
        workspace.current_features(), workspace.served_model(release), taxonomy
    )
    assert_same_rows(workspace.served_index(release), expected_df)


def test_max_drop_is_inclusive_and_applies_to_both_accuracies():
    assert AccuracyComparison(0.8, 0.7, 0.9, 0.8).passes(
        0.1
    ) and AccuracyComparison().passes(0)
    assert not AccuracyComparison(0.8, 0.69, 0.5, 1).passes(0.1)
    assert not AccuracyComparison(None, None, 0.9, 0.79).passes(0.1)


def test_retention_between_saved_models_matches_reference_sql(spark, tiny_dir):
    workspace = Workspace.temporary(spark, tiny_dir)
    tensors_df = workspace.current_tensors()
    oldest_model, *_, latest_model = read_models(
        tensors_df, list_model_versions(tensors_df)
    )
    expected = run_sql(models_sql.RETENTION_SINCE_OLDEST_MODEL, tiny_dir)
    assert_same_rows(
        promotion.compute_retention(
            learning.load_training_examples(workspace), oldest_model, latest_model
        ),
        expected,
    )


def test_retention_metrics_cover_all_historical_samples(spark, data_dir):
    actual = collect_sorted_rows(models.retraining_retention(spark, data_dir))
    historical_counts_sql = f"SELECT stratum, count(*) FROM trainable WHERE written_at <= {LAST_TRAINED} GROUP BY ALL"
    assert [row[:2] for row in actual] == collect_sorted_rows(
        run_sql(
            f"WITH {shared_sql.encoded_labels_ctes()} {historical_counts_sql}", data_dir
        )
    )
    assert all(
        after == before - forgotten + gained
        for *_, before, after, forgotten, gained in actual
    )
    assert any(forgotten for *_, forgotten, _ in actual)


def test_promotion_decisions_match_stored_metrics(spark, tiny_dir):
    decisions = models.gated_releases(spark, tiny_dir).collect()
    assert [row.delivery for row in decisions] == ["early", "late"]
    for row in decisions:
        metrics = AccuracyComparison(
            *(row[name] for name in AccuracyComparison._fields)
        )
        gate_outcome = (
            RETRAINED if metrics.passes(models.MAX_ACCURACY_DROP) else HELD_BACK
        )
        assert row.outcome == (
            ONLY_INDEXED if metrics == AccuracyComparison() else gate_outcome
        )
    assert (decisions[1].model_version > decisions[0].model_version) == (
        decisions[1].outcome == RETRAINED
    )
