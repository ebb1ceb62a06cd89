"""Test model releases: initial deployment, refreshes, and serving during both."""

import shutil
import threading
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from samplekin.operators import training
from samplekin.operators.training import TrainingSettings
from samplekin.plans import search
from samplekin.queries import (
    FIRST_REFRESH,
    LAST_TRAINED,
    features,
    models,
    shared_sql,
    streams_sql,
)
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    sample_id,
)

FAST_TRAINING_SETTINGS = TrainingSettings(epochs=1, batch_size=10)


def test_refresh_reindexes_all_merged_samples_with_new_model(spark, data_dir):
    old_rows = collect_sorted_rows(run_sql(streams_sql.STREAM_INDEX_UPDATES, data_dir))
    new_rows = collect_sorted_rows(models.refresh_model_and_index(spark, data_dir))
    assert [(row[0], row[2], row[4] + 1) for row in old_rows] == [
        (row[0], row[2], row[4]) for row in new_rows
    ]
    assert not any(
        np.allclose(before[1], after[1]) for before, after in zip(old_rows, new_rows)
    )


def _make_updates(spark, sample_numbers, labels=("nitol",)):
    rows = [
        (sample_id(n), "peinfo", [1], list(labels), LAST_TRAINED + 9, None)
        for n in sample_numbers
    ]
    return create_df(spark, rows, "service_features")


def test_each_release_stores_cross_validation_metrics_for_its_new_samples(
    spark, data_dir, tmp_path
):
    for name in ("label_taxonomy", "sample_features"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    updates = pq.read_table(f"{data_dir}/service_features.parquet")
    early_updates = updates.filter(
        pc.field("arrived_at").cast("int64") < FIRST_REFRESH * 10**6
    )
    pq.write_table(early_updates, tmp_path / "service_features.parquet")
    merged_ctes = f"WITH {shared_sql.merged_features_ctes(with_stored=True)}, {shared_sql.encoded_labels_ctes('merged')}"

    history = models.release_history(spark, data_dir).collect()
    checkpoint = LAST_TRAINED
    initial_model = Workspace.temporary(spark, data_dir).newest_model()
    for release_number, input_dir in enumerate([str(tmp_path), data_dir], start=1):
        strata_sql = f"{merged_ctes} SELECT count(*) FROM trainable WHERE written_at > {checkpoint} GROUP BY stratum"
        stratum_sizes = run_sql(strata_sql, input_dir)[0].to_numpy()
        totals_sql = f"{merged_ctes} SELECT max(written_at), (SELECT count(*) FROM coded) FROM merged"
        [(checkpoint, indexed_count)] = collect_sorted_rows(
            run_sql(totals_sql, input_dir)
        )
        for fold in range(3):
            train_sizes = stratum_sizes - (stratum_sizes + 2 - fold) // 3
            expected_counts = (
                indexed_count,
                (stratum_sizes - train_sizes).sum(),
                np.count_nonzero(train_sizes) * train_sizes.max(),
            )
            row = history[3 * (release_number - 1) + fold]
            assert row[:7] == (
                release_number,
                fold,
                initial_model.version + release_number,
                checkpoint,
                *expected_counts,
            )
            assert (row.loss_after != row.loss_before) == (row.train_rows >= 100)

    new_samples_df = features.upsert_sample_features(spark, str(tmp_path)).filter(
        f"written_at > {LAST_TRAINED}"
    )
    examples_df = training.training_examples(
        new_samples_df, Tables(spark, data_dir).taxonomy
    )
    baseline_df = training.cross_validate_retraining(
        examples_df, initial_model, settings=replace(FAST_TRAINING_SETTINGS, epochs=0)
    )
    expected_df = baseline_df.select("fold", "loss_before", "accuracy_before")
    assert_same_rows(
        [(row.fold, row.loss_before, row.accuracy_before) for row in history[:3]],
        expected_df,
    )
    assert len(history) == 6


def test_releases_are_recorded_for_empty_tables(spark, empty_dir):
    version = Workspace.temporary(spark, empty_dir).newest_model().version + 1
    empty_release_fields = version, LAST_TRAINED, 0, 0, 0, None, None, None, None
    expected = [
        (release_number, fold, *empty_release_fields)
        for release_number in (1, 2)
        for fold in range(3)
    ]
    assert collect_sorted_rows(models.release_history(spark, empty_dir)) == expected
