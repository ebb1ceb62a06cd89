"""Tests for input formats and storage guarantees across job failures and reruns."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from samplekin import files, session
from samplekin.model import Model
from samplekin.operators import scoring, upserts
from samplekin.plans import learning, preprocessing, search
from samplekin.queries import LAST_TRAINED
from samplekin.sources import id_ranges
from samplekin.sources.commits import CommitLog
from samplekin.sources.feature_store import FeatureTable
from samplekin.sources.index_store import IndexStore
from samplekin.sources.markers import Marker
from samplekin.sources.tables import Tables
from samplekin.taxonomy import STANDARD_TAXONOMY
from tests import plain
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    collect_sorted_rows,
    sample_id,
)


@pytest.mark.parametrize("format", ["orc", "json"])
def test_reads_tables_in_other_file_formats(spark, workspace, tmp_path, format):
    results = workspace.tables.read("service_results")
    results.withColumn("extra", F.lit(1)).write.save(
        str(tmp_path / f"service_results.{format}"), format
    )
    assert_same_rows(
        Tables(spark, str(tmp_path), format).read("service_results"), results
    )


def test_catalog_table_is_projected_to_declared_schema(spark):
    source_df = spark.sql("SELECT 7 AS sha256, 1 AS extra, 'yara' AS service_name")
    source_df.createOrReplaceGlobalTempView("service_catalog")
    assert collect_sorted_rows(
        Tables(spark, "global_temp", "table").read("service_catalog")
    ) == [("yara", "7")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_auto_created_shared_folder_is_removed_at_exit(tmp_path, monkeypatch):
    exit_handlers = []
    fake_atexit = SimpleNamespace(
        register=lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs))
    )
    monkeypatch.setattr(session, "atexit", fake_atexit)
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    folders = [
        Path(
            session.shared_folder(SimpleNamespace(sparkContext=context, conf=settings))
        )
        for settings in ({session.CHECKPOINT_SETTING: str(tmp_path)}, {})
    ]
    for handler in exit_handlers:
        handler()
    assert [folder.exists() for folder in folders] == [True, False]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = session.scratch_folder(spark)
    second = session.scratch_folder(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3"):
        session.collect_bounded(spark.range(4), 3, "it")


def test_write_supersedes_commit_with_same_name_and_failed_write_is_ignored(
    spark, tmp_path
):
    commit_log = CommitLog(spark, str(tmp_path / "odd [name]"), "id bigint")
    assert collect_sorted_rows(commit_log.read()) == []
    first_commit = commit_log.write(spark.range(1), "a")
    commit_log.write(spark.range(5, 6), "b")
    commit_log.write(spark.range(2, 3), "a")
    with pytest.raises(PySparkException):
        commit_log.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_rows(commit_log.read()) == [(2,), (5,)]
    assert commit_log.superseded() == [first_commit]
    commit_log.write(spark.range(7, 8))
    assert collect_sorted_rows(commit_log.read()) == [(7,)]


def test_restaging_one_service_preserves_other_services(
    spark, workspace, awkward_dir, empty_dir
):
    preprocessing.stage_reports(workspace)
    preprocessing.stage_reports(workspace, ["peinfo"])
    assert_same_rows(
        workspace.staging.read(plain.SERVICES), plain.build_staged_reports(awkward_dir)
    )
    preprocessing.stage_reports(
        replace(workspace, tables=Tables(spark, empty_dir)), ["CUCKOO"]
    )
    assert_same_rows(
        workspace.staging.read(plain.SERVICES),
        plain.build_staged_reports(awkward_dir, plain.SERVICES[1:]),
    )


def test_preprocessing_is_order_independent_and_idempotent(workspace, awkward_dir):
    for service in ("richheader", "CUCKOO", "peinfo", "CUCKOO", "objdump"):
        preprocessing.preprocess(workspace, service, 9)
    expected = plain.feature_rows(awkward_dir, 9)
    assert_same_rows(workspace.feature_log.read(), expected)
    assert_same_rows(workspace.features.read(), plain.wide_rows(expected))


def test_preprocessing_one_service_preserves_existing_samples_and_other_blocks(
    workspace,
):
    updates_df = preprocessing.preprocess(workspace, "peinfo", 9)
    expected = upserts.upsert_sample_features(
        workspace.tables.read("sample_features"), updates_df
    )
    assert_same_rows(workspace.current_features(), expected)
    expected_index = scoring.build_index(
        expected, workspace.newest_model(), workspace.tables.taxonomy
    )
    assert_same_rows(search.build_index(workspace), expected_index)

    without_base = replace(
        workspace.tables, locations={"sample_features": f"{workspace.root}/absent"}
    )
    assert_same_rows(
        replace(workspace, tables=without_base).current_features(),
        upserts.pivot_to_wide(updates_df),
    )


def test_store_initialized_empty_never_imports_existing_samples(workspace, awkward_dir):
    preprocessing.build_feature_store(workspace, 9, adopt=False)
    workspace.features.upsert(workspace.feature_log.read())
    assert_same_rows(
        workspace.current_features(),
        plain.wide_rows(plain.feature_rows(awkward_dir, 9)),
    )


def test_late_update_is_resolved_by_per_column_timestamp(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path), max_deltas=1)
    updates = [
        ("CUCKOO", [1], ["a"], 1),
        ("peinfo", [9], ["c"], 9),
        ("peinfo", None, None, 10),
        ("CUCKOO", [5], ["b"], 5),
    ]
    for update in updates:
        table.upsert(create_df(spark, [("s", *update, None)], "service_features"))
    assert collect_sorted_rows(table.read()) == [("s", [5], None, [9], None, ["c"], 10)]
    assert table.is_overlay()


def test_merge_updates_is_idempotent(workspace):
    read = workspace.tables.read
    expected = collect_sorted_rows(
        upserts.upsert_sample_features(
            read("sample_features"), read("service_features")
        )
    )
    for _ in range(2):
        assert collect_sorted_rows(preprocessing.merge_updates(workspace)) == expected


def test_export_is_redelivered_after_failure_before_checkpoint(workspace, monkeypatch):
    expected = workspace.tables.read("sample_features").filter(
        f"written_at > {LAST_TRAINED}"
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Marker, "set", None)
        preprocessing.export_training_delta(workspace, LAST_TRAINED)
    exported_df = preprocessing.export_training_delta(workspace, LAST_TRAINED)
    assert_same_rows(exported_df.drop("next_checkpoint"), expected.drop("written_at"))
    assert preprocessing.export_training_delta(workspace, LAST_TRAINED).count() == 0
    assert preprocessing.export_checkpoint(workspace).get() == {
        "written_at": LAST_TRAINED + 2
    }


def test_latest_model_is_highest_committed_version(workspace):
    store = workspace.models
    model = workspace.newest_model()
    with pytest.raises(LookupError):
        store.load()
    for version in (10, 9, 11):
        store.save(replace(model, version=version), STANDARD_TAXONOMY)
    [marker] = Path(workspace.path("models")).glob("*version_11-*/_SUCCESS")
    marker.unlink()
    restored = store.load()
    assert restored.version == 10 and store.load_taxonomy() == STANDARD_TAXONOMY
    assert all(
        np.array_equal(model.weights[name], restored.weights[name])
        for name in model.weights
    )


def test_model_versions_are_imported_without_collecting_weights(workspace, monkeypatch):
    tensors = workspace.tables.read("model_tensors")
    with monkeypatch.context() as patch:
        patch.setattr(Model, "from_tensors", None)
        learning.import_models(workspace)
    with pytest.raises(PySparkException, match="missing or repeated"):
        workspace.models.copy_from(tensors, -1, STANDARD_TAXONOMY)
    assert_same_rows(workspace.models.all_tensors(), tensors)
    assert (
        workspace.models.load_taxonomy() == STANDARD_TAXONOMY
        and workspace.models.load().history == ()
    )


def test_rebuilding_an_index_replaces_only_its_version(spark, workspace, empty_dir):
    model = workspace.newest_model()
    v1_rows = collect_sorted_rows(
        search.build_index(workspace, replace(model, version=1))
    )
    search.build_index(workspace, model)
    search.build_index(replace(workspace, tables=Tables(spark, empty_dir)), model)
    assert workspace.indexes.load(model.version).count() == 0
    assert v1_rows and collect_sorted_rows(workspace.indexes.load(1)) == v1_rows


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path), max_deltas=1)
    update_exprs = (
        "'peinfo' AS service_name",
        "array(rand(0)) AS features",
        "array('a') AS labels",
    )
    base_df = spark.range(5_000).selectExpr(
        "sha2(string(id), 256) AS sha256", *update_exprs, "1L AS written_at"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.rewrite(base_df, by_id=True)
    for ts in (2, 3, 4):
        table.upsert(
            create_df(
                spark,
                [(sample_id(ts % 2), "peinfo", [ts], None, ts, None)],
                "service_features",
            )
        )
    assert len(list(tmp_path.glob("*-whole-*"))) == 1

    matched_df = table.read(
        create_df(
            spark, [(sample_id(0),), (sample_id(1),), ("absent",)], "sha256 string"
        )
    )
    assert_same_rows(
        matched_df.select("sha256", "features_peinfo"),
        [(sample_id(0), [4]), (sample_id(1), [3])],
    )
    assert len(matched_df.inputFiles()) <= 4 < len(table.read().inputFiles())
    assert table.read().count() == 5_000


def test_bytes_read_scale_with_batch_size_even_when_ids_span_all_files(
    spark, tmp_path, monkeypatch
):
    def measure_bytes_read(batch_size):
        ids = spark.range(batch_size).selectExpr("sha2(string(id), 256) AS sha256")
        df = table.read(ids)
        hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
        bytes_before = sum(
            stats.getBytesRead() for stats in hadoop_fs.getAllStatistics()
        )
        assert {row.sha256 for row in df.collect()} == set(
            map(sample_id, range(batch_size))
        )
        return (
            sum(stats.getBytesRead() for stats in hadoop_fs.getAllStatistics())
            - bytes_before
        )

    table = FeatureTable(spark, str(tmp_path))
    block_sql = ", ".join(f"rand({seed})" for seed in range(40))
    update_exprs = (
        "'peinfo' AS service_name",
        f"array({block_sql}) AS features",
        "array('a') labels",
        "1L written_at",
    )
    table.rewrite(
        spark.range(120_000).selectExpr(
            "sha2(string(id), 256) AS sha256", *update_exprs
        )
    )
    with configured(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        small_batch_bytes = measure_bytes_read(2)
        large_batch_bytes = measure_bytes_read(16)
        monkeypatch.setattr(id_ranges, "MAX_LISTED_IDS", 0)
        assert 2 * small_batch_bytes < large_batch_bytes < measure_bytes_read(16) / 2.5


def test_fingerprint_changes_when_any_table_file_is_modified(spark, tmp_path):
    def compute_fingerprint():
        return files.fingerprint(spark, spark.read.parquet(str(table_dir)).inputFiles())

    table_dir = tmp_path / "a table"
    spark.range(3, numPartitions=3).write.parquet(str(table_dir))
    original_fingerprint = compute_fingerprint()
    middle_file = sorted(table_dir.glob("*.parquet"))[1]
    assert compute_fingerprint() == original_fingerprint
    os.utime(middle_file, (0, middle_file.stat().st_mtime + 1))
    assert compute_fingerprint() != original_fingerprint


@pytest.mark.parametrize("max_deltas, rewrite_share", [(1, 0), (1, 99), (9, 0)])
def test_index_store_applies_inserts_updates_and_deletes(
    spark, tmp_path, monkeypatch, max_deltas, rewrite_share
):
    monkeypatch.setattr("samplekin.sources.commits.REWRITE_SHARE", rewrite_share)

    def make_index_df(**embeddings):
        return create_df(
            spark, embeddings.items(), "sha256 string, embedding array<double>"
        )

    def make_ids_df(ids):
        return create_df(spark, zip(ids), "sha256 string")

    store = IndexStore(spark, str(tmp_path), max_deltas)
    store.save(make_index_df(a=[1], b=[1], c=[1]), 1)
    store.update(make_ids_df("abd"), make_index_df(a=[2], d=[2]), 1)
    store.update(make_ids_df("bd"), make_index_df(b=[3]), 1)
    store.update(make_ids_df("e"), make_index_df(e=[4]), 1)
    assert_same_rows(
        store.load(1).select("sha256", "embedding"),
        make_index_df(a=[2], b=[3], c=[1], e=[4]),
    )
    assert store.count(1) == 4
