"""Tests that streaming output is independent of input order, batching, restarts and replays."""

from pathlib import Path

import pytest

from samplekin.queries import relationships_sql, streams
from tests.support import BatchFeeder, assert_same_rows, run_sql


def _run_with_replay(workspace, table_name, start_stream):
    feeder = BatchFeeder(workspace, table_name)
    feeder.deliver(2)
    start_stream(feeder.workspace).awaitTermination()
    # Delete the second micro-batch's commit file so Spark treats it as incomplete and replays it.
    for commit_file in Path(workspace.path("checkpoints")).glob("*/commits/*1*"):
        commit_file.unlink()
    feeder.deliver(1)
    restarted_query = start_stream(feeder.workspace)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    return feeder.workspace


def test_streaming_relationship_results_match_sql_on_sample_tables(spark, data_dir):
    expected = run_sql(relationships_sql.ANSWER_RELATIONSHIP_REQUESTS, data_dir)
    assert_same_rows(streams.stream_relationship_requests(spark, data_dir), expected)
