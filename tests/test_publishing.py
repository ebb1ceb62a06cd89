"""Test that published tables stay consistent when deliveries are split, replayed or interrupted."""

import pyarrow.parquet as pq
import pytest

from samplekin import cli, files
from samplekin.operators import upserts
from samplekin.operators.changes import LONG_LAYOUT, WIDE_LAYOUT, find_discrepancies
from samplekin.operators.reports import filter_service
from samplekin.plans import publishing
from samplekin.queries import features
from samplekin.schemas import FEATURE_SERVICES
from samplekin.sources.commits import CommitLog
from samplekin.sources.destinations import Destination, DirectoryTable
from samplekin.sources.ledger import DeliveryLedger
from samplekin.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)


def _compute_expected_rows(tables):
    updates_df = filter_service(tables.read("service_features"), *FEATURE_SERVICES)
    wide_df = upserts.upsert_sample_features(tables.read("sample_features"), updates_df)
    return collect_sorted_rows(
        upserts.latest_service_features(updates_df)
    ), collect_sorted_rows(wide_df)


def _make_update(spark, service, value, written_at, sha256="s"):
    return create_df(
        spark, [(sha256, service, [value], None, written_at, None)], "service_features"
    )


def _inject_failure_after(patch, target, attr_name, num_calls=1):
    """Patch a callable to raise InterruptedError right after it completes `num_calls` calls."""
    original, results = getattr(target, attr_name), []

    def failing_wrapper(*args):
        results.append(original(*args))
        if len(results) == num_calls:
            raise InterruptedError
        return results[-1]

    patch.setattr(target, attr_name, failing_wrapper)


def test_published_tables_contain_each_latest_row_once(spark, any_dir):
    long_rows, wide_rows = _compute_expected_rows(Tables(spark, any_dir))
    expected = [("long", *row) for row in long_rows] + [
        ("wide", sha256, service, vector, labels, written_at)
        for sha256, *feature_vectors, labels, written_at in wide_rows
        for service, vector in zip(FEATURE_SERVICES, feature_vectors, strict=True)
    ]
    assert_same_rows(features.publish_feature_tables(spark, any_dir), expected)


def test_empty_input_publishes_empty_tables(spark, empty_dir):
    assert features.publish_feature_tables(spark, empty_dir).isEmpty()


def test_catalog_tables_stay_current_and_are_recreated_if_dropped(
    spark, workspace, awkward_dir
):
    argv = ["publish-features", "--data", awkward_dir, "--workspace", workspace.root]
    argv += [
        "--long-table",
        "long_rows",
        "--wide-table",
        "wide_rows",
        "--wide-format",
        "orc",
    ]
    cli.main(argv)
    spark.sql("DROP TABLE long_rows")
    cli.main(argv)
    actual = collect_sorted_rows(spark.table("long_rows")), collect_sorted_rows(
        spark.table("wide_rows")
    )
    assert actual == _compute_expected_rows(workspace.tables)


def test_published_tables_are_independent_of_batching_and_order(
    spark, workspace, tmp_path
):
    long_dest = Destination(f"{tmp_path}/long rows", "json")
    wide_dest = Destination(f"{tmp_path}/wide rows")
    workspace.tables.read("sample_features").write.parquet(wide_dest.name)
    updates_df = workspace.tables.read("service_features")
    for bucket in (2, 0, 1, 0):
        sinks = [
            publishing.create_table_sink(workspace, *args)
            for args in ((long_dest, LONG_LAYOUT), (wide_dest, WIDE_LAYOUT))
        ]
        publishing.deliver(updates_df.filter(f"pmod(hash(*), 3) = {bucket}"), sinks)
    actual = collect_sorted_rows(
        spark.read.json(long_dest.name, LONG_LAYOUT.schema)
    ), collect_sorted_rows(spark.read.parquet(wide_dest.name))
    assert actual == _compute_expected_rows(workspace.tables)
    assert collect_sorted_rows(pq.read_table(wide_dest.name)) == actual[1]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_interrupted_delivery_keeps_keys_unique_and_preserves_files(
    spark, workspace, tmp_path, monkeypatch, in_catalog
):
    def read_features():
        df = (
            spark.table(wide_dest.name)
            if in_catalog
            else spark.read.parquet(wide_dest.name)
        )
        return collect_sorted_rows(df.select("sha256", "features_peinfo"))

    def deliver(value):
        sink = publishing.create_table_sink(workspace, wide_dest, WIDE_LAYOUT)
        publishing.deliver(
            _make_update(spark, "peinfo", value, value).union(unchanged_df), [sink]
        )

    wide_dest = Destination(
        "stopped_rows" if in_catalog else f"{tmp_path}/wide rows", in_catalog=in_catalog
    )
    unchanged_df = _make_update(spark, "peinfo", 0, 0, sha256="t")
    # Each entry is (target, attribute, calls completed before failure, whether readers see the new data).
    failure_points = [(CommitLog, "write", 1, False)]
    if in_catalog:
        failure_points += [
            (CommitLog, "write", 2, False),
            (publishing.CatalogTable, "_replace", 1, True),
        ]
    else:
        failure_points += [
            (Destination, "append", 1, False),
            (files, "create", 1, True),
        ]
        failure_points += [(files, "move_into", 1, True)]
    deliver(0)
    for value, (*failure_point, is_visible) in enumerate(failure_points, start=1):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            _inject_failure_after(patch, *failure_point)
            deliver(value)
        assert read_features() == [
            ("s", [value if is_visible else value - 1]),
            ("t", [0]),
        ]
        files_before_retry = {path.name for path in tmp_path.rglob("*.parquet")}
        deliver(value)
        assert read_features() == [("s", [value]), ("t", [0])]
        assert files_before_retry < {path.name for path in tmp_path.rglob("*.parquet")}


def test_delivery_avoids_shuffling_existing_rows_and_skips_noop_writes(
    spark, workspace, tmp_path, monkeypatch
):
    sink = publishing.create_table_sink(
        workspace, Destination(f"{tmp_path}/wide"), WIDE_LAYOUT
    )
    plans = []
    publishing.deliver_rows(workspace.tables.read("sample_features"), sink)
    monkeypatch.setattr(
        DirectoryTable, "_replace", lambda _, df: plans.append(get_executed_plan(df))
    )
    publishing.deliver_rows(workspace.tables.read("sample_features"), sink)
    publishing.deliver(_make_update(spark, "peinfo", 1, 1), [sink])
    [plan] = plans
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_late_updates_use_per_column_timestamps_after_compaction(spark, tmp_path):
    ledger = DeliveryLedger(spark, str(tmp_path), WIDE_LAYOUT, max_deltas=1)
    sent_rows = []
    updates = [
        ("peinfo", 1, 10),
        ("objdump", 3, 30),
        ("peinfo", 2, 20),
        ("peinfo", 2, 25),
        ("peinfo", 9, 22),
    ]
    for delivery_id, update in enumerate(updates):
        incoming_df = WIDE_LAYOUT.from_updates(_make_update(spark, *update))
        ledger.deliver(
            incoming_df,
            lambda df: sent_rows.extend(collect_sorted_rows(df)),
            str(delivery_id),
        )
    assert sent_rows == [
        ("s", None, None, [1], None, None, 10, "0", True),
        ("s", None, [3], [1], None, None, 30, "1", False),
        ("s", None, [3], [2], None, None, 30, "2", False),
    ]


def test_failed_delivery_is_retried_only_before_next_delivery(spark, tmp_path):
    def deliver(value, send):
        ledger.deliver(
            LONG_LAYOUT.from_updates(_make_update(spark, "peinfo", value, value)), send
        )

    def record_timestamps(df):
        sent_timestamps.extend(row.written_at for row in df.collect())

    ledger = DeliveryLedger(spark, str(tmp_path), LONG_LAYOUT)
    sent_timestamps = []
    with pytest.raises(TypeError):
        deliver(1, send=None)
    for value in (2, 1, 2):
        deliver(value, record_timestamps)
    assert sent_timestamps == [1, 2]


def test_rejects_incompatible_destinations_without_modifying_them(
    spark, workspace, tmp_path
):
    samples_df = workspace.tables.read("sample_features")
    spark.range(3).write.parquet(f"{tmp_path}/other")
    samples_df.createOrReplaceTempView("just_a_view")
    samples_df.write.partitionBy("written_at").saveAsTable("by_time")
    incompatible_dests = [
        Destination(f"{tmp_path}/other"),
        Destination("somewhere", "jdbc"),
    ]
    incompatible_dests += [
        Destination(name, in_catalog=True) for name in ("just_a_view", "by_time")
    ]
    for destination in incompatible_dests:
        with pytest.raises(ValueError):
            publishing.create_table_sink(workspace, destination, WIDE_LAYOUT)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/other")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_discrepancies_report_type_and_mismatched_columns(spark):
    def make_long_df(rows):
        return create_df(
            spark,
            [(key, "peinfo", vector, None, 1) for key, vector in rows],
            LONG_LAYOUT.schema,
        )

    expected_df = make_long_df(
        [("same", [1]), ("lost", [1]), ("emptied", None), ("twice", [1]), ("hot", [1])]
    )
    actual_rows = [
        ("same", [1]),
        ("emptied", []),
        ("twice", [1]),
        ("twice", [2]),
        (None, [1]),
        (None, [2]),
    ]
    assert collect_sorted_rows(
        find_discrepancies(
            make_long_df(actual_rows + [("hot", [1])] * 500), expected_df, LONG_LAYOUT
        ).drop("service_name")
    ) == [
        (None, "unknown", 2, []),
        ("emptied", "stale", 1, ["features"]),
        ("hot", "doubled", 500, []),
        ("lost", "missing", 0, []),
        ("twice", "doubled", 2, ["features"]),
    ]


def test_audit_detects_and_repairs_external_changes(spark, workspace, tmp_path):
    long_dest = Destination(f"{tmp_path}/long")
    wide_dest = Destination("audited_rows", in_catalog=True)
    with pytest.raises(LookupError):
        publishing.audit_destinations(workspace, long_dest, wide_dest)
    sinks = [
        publishing.create_table_sink(workspace, *args)
        for args in ((long_dest, LONG_LAYOUT), (wide_dest, WIDE_LAYOUT))
    ]
    updates = [(sha256, "peinfo", [1], None, 1, None) for sha256 in "abcd"]
    publishing.deliver(create_df(spark, updates, "service_features"), sinks)
    a, b, c, d = collect_sorted_rows(spark.table(wide_dest.name))
    external_row = ("z", *a[1:])
    modified_df = create_df(
        spark, [a, b, b, (*c[:-1], 0), external_row], WIDE_LAYOUT.schema
    )
    modified_df.write.insertInto(wide_dest.name, overwrite=True)

    assert collect_sorted_rows(
        publishing.audit_destinations(workspace, long_dest, wide_dest).drop(
            "service_name"
        )
    ) == [
        ("wide", "b", "doubled", 2, []),
        ("wide", "c", "stale", 1, ["written_at"]),
        ("wide", "d", "missing", 0, []),
        ("wide", "z", "unknown", 1, []),
    ]
    assert collect_sorted_rows(spark.table(wide_dest.name)) == collect_sorted_rows(
        modified_df
    )
    argv = [
        "audit-destinations",
        "--data",
        workspace.tables.root,
        "--workspace",
        workspace.root,
        "--repair",
    ]
    cli.main([*argv, "--long-to", long_dest.name, "--wide-table", wide_dest.name])
    assert collect_sorted_rows(spark.table(wide_dest.name)) == [
        a,
        b,
        c,
        d,
        external_row,
    ]


def test_repair_sends_only_missing_rows_to_upsert_sink(spark, workspace, monkeypatch):
    def fake_upsert(destination, df):
        sent_rows.extend(incoming_rows := collect_sorted_rows(df))
        stores[destination.name] |= {
            row[: 2 if destination == long_dest else 1]: row for row in incoming_rows
        }

    def fake_read(destination, _, schema):
        return create_df(spark, stores[destination.name].values(), schema)

    long_dest = Destination("long", "by-key")
    wide_dest = Destination("wide", "by-key")
    stores, sent_rows = {"long": {}, "wide": {}}, []
    monkeypatch.setattr(Destination, "append", fake_upsert)
    monkeypatch.setattr(Destination, "read", fake_read)
    updates_df = _make_update(spark, "peinfo", 1, 1).union(
        _make_update(spark, "objdump", 2, 2)
    )
    publishing.deliver(
        updates_df,
        publishing.create_upsert_sinks(workspace, long_dest, wide_dest, adopt=False),
    )
    missing_row = stores["long"].pop(("s", "peinfo"))
    sent_rows.clear()
    assert (
        publishing.audit_destinations(
            workspace, long_dest, wide_dest, repair=True
        ).count()
        == 1
    )
    assert sent_rows == [missing_row]
