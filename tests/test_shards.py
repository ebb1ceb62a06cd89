"""Test the metadata that a training run stores alongside its model."""

from dataclasses import replace

import numpy as np
import pytest

from samplekin.operators import sampling, training
from samplekin.operators.training import TrainingSettings
from samplekin.taxonomy import STANDARD_TAXONOMY
from tests.support import create_df, collect_sorted_rows, sample_id

# The 12 batches run as 3 rounds on 2 shards, with 2 local steps each.
SETTINGS = TrainingSettings(epochs=1, batch_size=5, local_steps=2, shards=2)


def _make_training_examples(spark):
    rows = [
        (sample_id(n), [1 + n % 7] * n, None, [float(n)] * 17, [], ["nitol"], 0)
        for n in range(60)
    ]
    return training.training_examples(
        create_df(spark, rows, "sample_features"), STANDARD_TAXONOMY
    )


def test_batch_log_writes_one_file_per_round(spark, tmp_path):
    training.train(_make_training_examples(spark), 29, 1, SETTINGS, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 12
    assert len(list(tmp_path.glob("*.parquet"))) == 3


@pytest.mark.parametrize("batch_size", [10, 26, 51])
def test_batched_samples_match_schedule_without_global_sort(
    spark, monkeypatch, batch_size
):
    examples_df = create_df(
        spark,
        [(sample_id(n), n // 25) for n in range(40)],
        "sha256 string, stratum bigint",
    )
    schedule_df = sampling.balanced_batches(
        examples_df.selectExpr("0 AS run", "*"), batch_size, by=["run"]
    )
    monkeypatch.setattr(
        sampling, "seeded_shuffle", lambda *_: pytest.fail("all draws were sorted")
    )
    batched_df = training.batched_samples(
        examples_df, replace(SETTINGS, batch_size=batch_size)
    )
    assert collect_sorted_rows(batched_df) == collect_sorted_rows(
        schedule_df.select("sha256").distinct()
    )
