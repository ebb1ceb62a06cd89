"""Queries that build graphs for requests and analyse graphs saved by earlier sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin.operators import graphs
from samplekin.plans import search
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Workspace

NODE_FILTER = "distance <= 5"
SEARCH_PATTERN = "^[0-3].*A$|FFF|PRÜF"


def relationship_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of each request's star graph, each with the source of its incoming link."""
    nodes = search.relationship_graphs(Workspace.temporary(spark, data_dir)).nodes
    return nodes.selectExpr(
        "graph_id request_id", "node_no rank", "* EXCEPT (graph_id, node_no, node_name)"
    )


def export_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each request's graph as a JSON document for a graph viewer."""
    return search.export_graphs(Workspace.temporary(spark, data_dir)).select(
        F.expr("graph_id AS request_id"),
        "query_sha256",
        F.expr("size(nodes) AS node_count"),
        F.expr("size(links) AS link_count"),
        graphs.graph_json(),
    )


def read_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved graphs and return their nodes."""
    return _read_saved_graphs(spark, data_dir).nodes


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved graphs' links to their source and target nodes."""
    return graphs.resolve_links(_read_saved_graphs(spark, data_dir))


def induced_subgraph(
    spark: SparkSession, data_dir: str, keep: str = NODE_FILTER
) -> DataFrame:
    """Return the saved graphs' links whose endpoints both satisfy the ``keep`` predicate."""
    return graphs.induced_subgraph(_read_saved_graphs(spark, data_dir), keep).links


def adjacent_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's direct neighbours in its saved graph."""
    return graphs.adjacent_nodes(_read_saved_graphs(spark, data_dir))


def node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved graph's distance values by node count."""
    counts = graphs.count_nodes_by_attribute(_read_saved_graphs(spark, data_dir).nodes)
    return counts.select("graph_id", "rank", "distance", "nodes")


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved graph's samples by degree."""
    return graphs.node_degree(_read_saved_graphs(spark, data_dir))


def search_nodes(
    spark: SparkSession, data_dir: str, pattern: str = SEARCH_PATTERN
) -> DataFrame:
    """Return the saved graphs' nodes, flagging those whose name matches ``pattern``."""
    nodes = _read_saved_graphs(spark, data_dir).nodes.select(
        "graph_id", "node_id", "node_name"
    )
    return graphs.search_nodes(nodes, pattern)


def _read_saved_graphs(spark: SparkSession, data_dir: str) -> graphs.Graphs:
    return graphs.read_graph_json(Tables(spark, data_dir).read("saved_graphs"))
