"""Test exact neighbor searches against brute force, and approximate searches against exact results."""

from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from samplekin.operators import relationships
from samplekin.operators.neighbors import (
    BROADCAST_SETTING,
    CellIndex,
    CellSearch,
    exact_search,
)
from samplekin.operators.neighbors.block import Block
from samplekin.operators.neighbors.cells import sample_points
from samplekin.operators.neighbors.geometry import (
    cell_count,
    cells_within_radius,
    nearest_pivot,
    fit_pivots,
)
from samplekin.operators.neighbors.screen import CandidateFilter
from samplekin.plans import search
from samplekin.queries import relationships_sql
from samplekin.vectors import from_matrix
from tests import plain
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    sample_id,
)

SCHEMA = "sha256 string, embedding array<double>"


def _points(kind: str, count: int = 240) -> dict[str, list[float]]:
    rng = np.random.default_rng(3)
    points = rng.normal(size=(count, 5)) + 12 * rng.integers(0, 3, (count, 1))
    if kind == "copies":
        points[::3] = points[0]
    elif kind == "near_copies":
        points[::3] = points[0] + 1e-9 * points[::3]
    elif kind == "lattice":
        points = rng.integers(0, 3, (count, 5)).astype(float)
    elif kind == "outliers":
        points[:4] *= [[1e4], [-1e9], [1e30], [1e-30]]
    elif kind == "far_from_origin":
        points = 1e9 + points / 100
    elif kind == "minute":
        points *= 1e-25
    return {sample_id(i): point for i, point in enumerate(points.tolist())}


def _brute_force_neighbors(queries, corpus, k, decimals=None):
    return [
        (query_id, rank, sha256, distance)
        for query_id, vector in queries.items()
        for rank, (distance, sha256) in enumerate(
            plain.nearest(vector, corpus, k, decimals)
        )
    ]


parametrize_distributions = pytest.mark.parametrize(
    "kind",
    [
        "clusters",
        "copies",
        "near_copies",
        "lattice",
        "outliers",
        "far_from_origin",
        "minute",
    ],
)


@parametrize_distributions
@pytest.mark.parametrize("cells", [1, 30])
@pytest.mark.parametrize("k, decimals", [(1, None), (20, None), (20, 1), (5000, None)])
def test_block_search_matches_brute_force(kind, k, decimals, cells):
    corpus = _points(kind, 2500)
    points = pa.table({"sha256": list(corpus), "embedding": list(corpus.values())})
    pivots = fit_pivots(np.array(list(corpus.values())), cells)
    block = Block(points.sort_by("sha256"), k, ["sha256"], decimals, pivots)
    result = pa.Table.from_batches(block.search(points[:40].to_batches()))
    assert len(result) == 40
    for vector, neighbors in zip(
        result["embedding"].to_pylist(), result["neighbors"].to_pylist()
    ):
        distances, ids = map(list, zip(*plain.nearest(vector, corpus, k, decimals)))
        assert [row["sha256"] for row in neighbors] == ids
        assert [row["distance"] for row in neighbors] == pytest.approx(
            distances, rel=1e-15, abs=0
        )


@parametrize_distributions
def test_broadcast_search_matches_brute_force(spark, kind):
    corpus = _points(kind)
    result_df = relationships.knn_self_join(
        create_df(spark, corpus.items(), SCHEMA), k=7
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        _brute_force_neighbors(corpus, corpus, 7)
    )


@parametrize_distributions
def test_cell_search_is_exact_with_split_cells_query_buckets_and_tree_merge(
    spark, tmp_path, kind
):
    corpus = _points(kind)
    corpus_df = create_df(spark, corpus.items(), SCHEMA)
    index = CellIndex.build(corpus_df, 7, str(tmp_path), cells=12)
    searcher = CellSearch(
        index, 7, points_per_part=12, visitors_per_lane=50, merge_fan_in=4
    )
    assert len(index.pivots) > 1 or kind == "far_from_origin"
    assert collect_sorted_rows(
        relationships.ranked_neighbors(searcher, corpus_df)
    ) == collect_sorted_rows(_brute_force_neighbors(corpus, corpus, 7))


@pytest.mark.parametrize("k, decimals", [(3, 0), (300, None)])
def test_saved_index_supports_queries_outside_corpus(spark, tmp_path, k, decimals):
    corpus = _points("copies")
    queries = _points("outliers", 30)
    CellIndex.build(
        create_df(spark, corpus.items(), SCHEMA), k, str(tmp_path), cells=12
    )
    searcher = CellSearch(
        CellIndex.load(spark, str(tmp_path)), k, decimals=decimals, max_tasks=0
    )
    result_df = relationships.ranked_neighbors(
        searcher, create_df(spark, queries.items(), SCHEMA)
    )
    assert_same_rows(result_df, _brute_force_neighbors(queries, corpus, k, decimals))


@pytest.mark.parametrize("start", [240, 0])
def test_updated_index_is_exact_and_restores_pruned_duplicates(spark, tmp_path, start):
    corpus = dict(list(_points("copies").items())[:start])
    new_points = list(_points("outliers", 9).values())
    index = CellIndex.build(
        create_df(spark, corpus.items(), SCHEMA), 7, str(tmp_path), cells=12
    )
    duplicate_point = _points("copies")[sample_id(0)]
    duplicate_ids = sorted(
        sha256 for sha256, point in corpus.items() if point == duplicate_point
    )
    changes = dict.fromkeys(
        [*duplicate_ids[:3], *duplicate_ids[8:9], sample_id(1), "never there"]
    )
    changes |= dict(zip([*duplicate_ids[3:5], sample_id(2), *"vwxyz"], new_points)) | {
        "0": duplicate_point,
        "zz": duplicate_point,
    }
    updated_corpus = {
        sha256: point for sha256, point in (corpus | changes).items() if point
    }
    updated_df = create_df(spark, updated_corpus.items(), SCHEMA)
    updated_index = index.updated(create_df(spark, changes.items(), SCHEMA), updated_df)
    result_df = relationships.ranked_neighbors(CellSearch(updated_index, 7), updated_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        _brute_force_neighbors(updated_corpus, updated_corpus, 7)
    )


def test_cell_search_rejects_k_above_index_duplicate_limit(spark, tmp_path):
    index = CellIndex.build(
        create_df(spark, _points("copies").items(), SCHEMA), 5, str(tmp_path)
    )
    assert index.sizes.sum() == 160 + 5
    with pytest.raises(ValueError, match="at most 5"):
        CellSearch(index, 6)


def test_queries_skip_cells_in_distant_clusters():
    points = np.array(list(_points("clusters", 3000).values()))
    pivots = fit_pivots(points, 30)
    cells, counts = cells_within_radius(points[:100], np.full(100, 1.0), pivots)
    assert counts.mean() < 10
    assigned_cells = nearest_pivot(points, pivots)
    for point, probed_cells in zip(points, np.split(cells, counts.cumsum()[:-1])):
        assert set(assigned_cells[np.linalg.norm(points - point, axis=1) <= 1]) <= set(
            probed_cells
        )


def test_uses_cell_search_when_both_sides_exceed_broadcast_threshold(
    spark, nothing_is_small
):
    corpus_df = create_df(spark, _points("clusters").items(), SCHEMA)
    plan = get_executed_plan(exact_search(corpus_df, 3).nearest(corpus_df))
    assert "_cell" in plan and "Broadcast" not in plan and "Cartesian" not in plan


def _count_shuffle_rows(node) -> int:
    children = (node.children().apply(i) for i in range(node.children().size()))
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(map(_count_shuffle_rows, children))


def test_points_queries_and_candidates_are_shuffled_in_batches(spark, tmp_path):
    corpus_df = create_df(spark, _points("clusters", 3000).items(), SCHEMA).coalesce(2)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = CellSearch(
            CellIndex.build(corpus_df, 7, str(tmp_path), cells=6), 7
        ).nearest(corpus_df)
        assert len(result_df.collect()) == 3000
    assert 0 < _count_shuffle_rows(result_df._jdf.queryExecution().executedPlan()) < 300


def test_candidates_are_merged_by_query_across_batches(spark, tmp_path, monkeypatch):
    corpus = _points("lattice")
    corpus_df = create_df(spark, corpus.items(), SCHEMA)
    monkeypatch.setattr("samplekin.operators.neighbors.cells.FINDS_PER_BUNDLE", 50)
    searcher = CellSearch(
        CellIndex.build(corpus_df, 7, str(tmp_path), cells=4), 7, visitors_per_lane=30
    )
    assert collect_sorted_rows(
        relationships.ranked_neighbors(searcher, corpus_df)
    ) == collect_sorted_rows(_brute_force_neighbors(corpus, corpus, 7))


@pytest.mark.parametrize("kind, decimals", [("lattice", None), ("copies", 0)])
def test_small_query_set_avoids_rescanning_points(spark, tmp_path, kind, decimals):
    corpus = _points(kind)
    queries = dict(list(corpus.items())[:8])
    index = CellIndex.build(
        create_df(spark, corpus.items(), SCHEMA), 7, str(tmp_path), cells=4
    )
    searcher = CellSearch(index, 7, decimals=decimals, points_per_part=40)
    result_df = relationships.ranked_neighbors(
        searcher, create_df(spark, queries.items(), SCHEMA)
    )
    # The only remaining scan probes cells other than each query's assigned cell.
    assert get_executed_plan(result_df).count("FileScan") == 1
    assert_same_rows(result_df, _brute_force_neighbors(queries, corpus, 7, decimals))


@pytest.mark.parametrize("shared_beginning", ["", "0" * 30])
def test_tiebreaker_ids_are_truncated_unless_prefixes_collide(
    spark, tmp_path, shared_beginning
):
    corpus = {
        shared_beginning + sha256: point for sha256, point in _points("lattice").items()
    }
    corpus_df = create_df(spark, corpus.items(), SCHEMA).selectExpr(
        "*", "sha256 AS name"
    )
    searcher = CellSearch(
        CellIndex.build(corpus_df, 7, str(tmp_path), cells=4),
        7,
        ["name"],
        points_per_part=40,
    )
    result_df = relationships.ranked_neighbors(searcher, corpus_df)
    assert ("substring(sha256" in get_executed_plan(result_df)) == (
        not shared_beginning
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        _brute_force_neighbors(corpus, corpus, 7)
    )


def _assert_partitions_bounded_and_sorted(df, queries_per_task):
    for rows in df.rdd.glom().collect():
        assert len({row.query_sha256 for row in rows}) <= 3 * queries_per_task
        assert [row.sha256 for row in rows] == sorted(row.sha256 for row in rows)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_self_join_partitions_are_bounded_and_sorted_by_neighbor(
    spark, monkeypatch, broadcast_bytes
):
    corpus = _points("clusters")
    monkeypatch.setattr(relationships, "QUERIES_PER_TASK", 8)
    monkeypatch.setattr(
        "samplekin.operators.neighbors.geometry.cell_count", lambda *_: 5
    )
    with configured(spark, {BROADCAST_SETTING: broadcast_bytes}):
        result_df = relationships.knn_self_join(
            create_df(spark, corpus.items(), SCHEMA), k=7
        )
    _assert_partitions_bounded_and_sorted(result_df, 8)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        _brute_force_neighbors(corpus, corpus, 7)
    )


def test_small_partitions_do_not_change_approximate_neighbors(spark, monkeypatch):
    corpus_df = create_df(spark, _points("clusters").items(), SCHEMA)
    monkeypatch.setattr(relationships, "QUERIES_PER_TASK", 8)
    monkeypatch.setattr(
        "samplekin.operators.neighbors.geometry.cell_count", lambda *_: 5
    )
    result_df = relationships.approx_knn_self_join(corpus_df, k=7)
    _assert_partitions_bounded_and_sorted(result_df, 8)
    searcher = relationships.approximate_search(
        corpus_df, 7, relationships.APPROXIMATE_REACH
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        relationships.ranked_neighbors(searcher, corpus_df)
    )


def test_cell_size_grows_before_cell_count():
    assert (
        cell_count(5_000_000, 100)
        == cell_count(500_000, 100)
        < cell_count(50_000_000, 100)
    )


@parametrize_distributions
def test_small_query_set_scans_large_corpus_once(spark, monkeypatch, kind):
    corpus, queries = _points(kind), _points(kind, 5)
    monkeypatch.setattr("samplekin.operators.neighbors.search.POINTS_PER_PART", 35)
    with configured(spark, {BROADCAST_SETTING: "2000"}):
        searcher = exact_search(create_df(spark, corpus.items(), SCHEMA).coalesce(2), 7)
        result_df = relationships.ranked_neighbors(
            searcher, create_df(spark, queries.items(), SCHEMA)
        )
    merge_plan, scan_plan = get_executed_plan(result_df).split("MapInArrow")
    assert "collect_list" in merge_plan and "Exchange" not in scan_plan
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        _brute_force_neighbors(queries, corpus, 7)
    )


def _group_by_query(result_df):
    grouped = defaultdict(list)
    for query_id, rank, sha256, distance in collect_sorted_rows(
        result_df.select("query_sha256", "rank", "sha256", "distance")
    ):
        assert rank == len(grouped[query_id])
        grouped[query_id].append((distance, sha256))
    return grouped


def test_subdivided_block_meets_exact_and_approximate_recall_targets():
    corpus = _points("clusters", 9_000)
    points = pa.table(
        {"sha256": list(corpus), "embedding": list(corpus.values())}
    ).sort_by("sha256")

    def find_neighbor_pairs(block):
        rows = pa.Table.from_batches(block.search(points[:50].to_batches())).to_pylist()
        return {
            (row["sha256"], neighbor["sha256"])
            for row in rows
            for neighbor in row["neighbors"]
        }

    exact_pairs = find_neighbor_pairs(Block(points, 20, ["sha256"]))
    assert (
        find_neighbor_pairs(Block.subdivided(points, 20, ["sha256"], None, 1.0))
        == exact_pairs
    )
    assert len(
        find_neighbor_pairs(Block.subdivided(points, 20, ["sha256"], None, 0.35))
        & exact_pairs
    ) >= 0.9 * len(exact_pairs)


def test_prunes_distant_candidates_within_dense_cluster(monkeypatch):
    points = np.random.default_rng(0).normal(size=(16_384, 29)) * np.geomspace(
        6, 0.8, 29
    )
    table = pa.table(
        {"sha256": np.arange(len(points)), "embedding": from_matrix(points)}
    )
    original_candidates = CandidateFilter.candidates
    pair_counts = []

    def spy_candidates(self, queries, radius, indices):
        pair_counts.append(len(queries) * len(indices))
        return original_candidates(self, queries, radius, indices)

    monkeypatch.setattr(CandidateFilter, "candidates", spy_candidates)
    block = Block.subdivided(table, 10, ["sha256"], None, 1.0)
    result = pa.Table.from_batches(block.search(table.to_batches()))
    assert len(result) == len(points) and sum(pair_counts) < 0.7 * len(points) ** 2
    for row in result[::200].to_pylist():
        expected_ids = np.argsort(
            np.linalg.norm(points - points[row["sha256"]], axis=1)
        )[:10]
        assert [
            neighbor["sha256"] for neighbor in row["neighbors"]
        ] == expected_ids.tolist()


def test_pivot_sampling_filters_rows_before_sorting(spark):
    corpus_df = spark.range(200_000, numPartitions=40).selectExpr(
        "string(id) AS sha256", "array(id) AS embedding"
    )
    sample_df = sample_points(corpus_df, 200_000, 2_000)
    assert sample_df.collect() == corpus_df.orderBy(F.xxhash64("sha256")).select(
        "embedding"
    ).take(2_000)
    node = sample_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Filter":
        node = node.child()
    assert 2_000 <= node.metrics().apply("numOutputRows").value() < 2_500


def test_exact_requests_build_cells_once_per_index_version(
    workspace, awkward_dir, nothing_is_small
):
    search.answer_requests(workspace)
    expected = run_sql(relationships_sql.RELATED_SAMPLES, awkward_dir)
    assert_same_rows(
        search.related_samples(
            workspace, workspace.tables.read("relationship_requests")
        ),
        expected,
    )
    assert len(list(Path(workspace.path("cells")).glob("*/*/cells"))) == 1

    workspace.tables.read("embedding_index").limit(5).write.parquet(
        other_index_path := f"{workspace.root}/other index"
    )
    tables = replace(workspace.tables, locations={"embedding_index": other_index_path})
    with pytest.raises(LookupError):
        search.saved_search(replace(workspace, tables=tables), None)
