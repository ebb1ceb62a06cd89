"""Tests for the saved-graph queries, using a hand-edited graph and manually computed results."""

import json

import pytest

from samplekin.operators import graphs as operators
from samplekin.queries import graphs
from samplekin.sources.tables import Tables
from tests.support import assert_same_rows, get_executed_plan, write_table

# Node b is defined twice, c has no name, d has the same name as a, and e is isolated.
NODES = [
    ("a", "Anna", 0),
    ("b", "old", 9),
    ("b", "2-beta", 4),
    ("c", None, 7),
    ("d", "Anna", 4),
    ("e", "Prüfer", None),
]
# A regular edge, a dangling edge, the reverse of the first, a self-loop, and two more regular edges.
EDGES = ["ab", "ax", "ba", "cc", "bd", "ac"]

EXPECTED = {
    graphs.read_graph_json: [
        (node, node_index, name, None, match, None)
        for node_index, (node, name, match) in enumerate(NODES)
        if node_index != 1
    ],
    graphs.resolve_links: [
        (0, "a", "Anna", 0, "b", "2-beta", 4),
        (2, "b", "2-beta", 4, "a", "Anna", 0),
        (3, "c", None, 7, "c", None, 7),
        (4, "b", "2-beta", 4, "d", "Anna", 4),
        (5, "a", "Anna", 0, "c", None, 7),
    ],
    graphs.induced_subgraph: [(0, "a", "b"), (2, "b", "a"), (4, "b", "d")],
    graphs.adjacent_nodes: [
        ("a", "b", [0, 2]),
        ("a", "c", [5]),
        ("b", "a", [0, 2]),
        ("b", "d", [4]),
        ("c", "a", [5]),
        ("c", "c", [3]),
        ("d", "b", [4]),
    ],
    graphs.node_counts: [(0, 4, 2), (1, 0, 1), (2, 7, 1)],
    graphs.node_degree: [
        ("Anna", 4, 0),
        ("2-beta", 3, 1),
        ("c", 3, 2),
        ("Prüfer", 0, 3),
    ],
    graphs.search_nodes: [
        ("a", "Anna", False),
        ("b", "2-beta", True),
        ("c", None, False),
        ("d", "Anna", False),
        ("e", "Prüfer", True),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    graphs_dir = tmp_path_factory.mktemp("graphs")
    nodes = [dict(zip(("id", "name", "match"), node)) for node in NODES]
    links = [dict(zip(("source", "target"), link)) for link in EDGES]
    documents = [{"nodes": nodes, "links": links}, {"links": links}]
    write_table(
        graphs_dir,
        "saved_graphs",
        [
            (graph_id, None, json.dumps(doc))
            for graph_id, doc in enumerate(documents, 1)
        ],
    )
    return str(graphs_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows_with_one_scan_and_one_shuffle(
    spark, folder, query
):
    actual_df = query(spark, folder)
    plan = get_executed_plan(actual_df)
    assert (
        plan.count("FileScan"),
        plan.count("from_json"),
        plan.count("Exchange"),
    ) == (1, 1, 1)
    assert_same_rows(actual_df, [(1, *row) for row in EXPECTED[query]])


def test_graphs_from_node_and_link_tables(spark, folder):
    parsed = operators.read_graph_json(Tables(spark, folder).read("saved_graphs"))
    rebuilt_graphs = operators.from_tables(operators.Graphs(parsed.nodes, parsed.links))
    assert_same_rows(
        operators.node_degree(rebuilt_graphs),
        [(1, *row) for row in EXPECTED[graphs.node_degree]],
    )
