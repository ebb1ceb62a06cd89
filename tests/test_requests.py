import gzip
import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from samplekin.operators import graphs
from samplekin.plans import search
from samplekin.queries import graphs as queries
from samplekin.sources.graph_files import read_graph_files
from tests.support import assert_same_rows, collect_sorted_rows


def test_offline_requests_do_not_require_object_table(workspace):
    tables_without_objects = replace(
        workspace.tables, locations={"sample_objects": "/absent"}
    )
    offline_df = search.answer_requests(
        replace(workspace, tables=tables_without_objects), offline=True
    )
    assert_same_rows(
        offline_df,
        [
            (*row[:-1], [])
            for row in collect_sorted_rows(search.answer_requests(workspace))
        ],
    )


def test_exported_json_matches_relationship_graphs(spark, any_dir):
    expected = defaultdict(lambda: {"nodes": [], "links": []})
    rows = collect_sorted_rows(queries.relationship_graph(spark, any_dir))
    for request_id, _, node_id, labels, distance, features, source in rows:
        expected[request_id]["nodes"].append(
            {
                "id": node_id,
                "name": node_id,
                "labels": labels,
                "match": distance,
                "features": features,
            }
        )
        expected[request_id]["links"] += (
            [{"source": source, "target": node_id}] if source else []
        )
    exported_rows = queries.export_graph_json(spark, any_dir).collect()
    assert {
        row.request_id: json.loads(row.graph_json) for row in exported_rows
    } == expected
    for row in exported_rows:
        nodes = expected[row.request_id]["nodes"]
        assert row.query_sha256 == nodes[0]["id"]
        assert (row.node_count, row.link_count) == (len(nodes), len(nodes) - 1)


def test_graph_json_round_trip_preserves_nodes_and_links(workspace):
    expected = search.relationship_graphs(workspace)
    actual = graphs.read_graph_json(
        search.export_graphs(workspace).select("graph_id", graphs.graph_json())
    )
    assert_same_rows(actual.nodes, expected.nodes.drop("link_source"))
    assert_same_rows(actual.links, expected.links)


def test_exported_files_are_compressed_by_default(workspace):
    def read_exported_bytes(pattern):
        return b"".join(
            path.read_bytes()
            for path in Path(workspace.path("graph_documents")).glob(pattern)
        )

    search.export_graphs(workspace)
    search.export_graphs(workspace, compression="none")
    compressed = read_exported_bytes("*/*.json.gz")
    uncompressed = read_exported_bytes("*/*.json")
    assert 0 < len(compressed) < len(uncompressed) / 3
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )


def test_reads_graphs_from_files(spark, tmp_path):
    document = {
        "nodes": [{"id": "a"}, {"id": "b"}],
        "links": [{"source": "a", "target": "a"}],
    }
    (tmp_path / "saved.json").write_text(json.dumps(document, indent=2))
    degrees_df = graphs.node_degree(
        graphs.read_graph_json(read_graph_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(degrees_df.drop("graph_id")) == [
        ("a", 2, 0),
        ("b", 0, 1),
    ]
