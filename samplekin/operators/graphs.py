"""Batch operations on relationship graphs stored as node and link tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.functions.sql import parse_json_sql

DEFAULT_NODE_LIMIT = 500

# Schema of the JSON document loaded by graph viewers.
DOCUMENT_FIELDS = """
    nodes array<struct<
        id: string, name: string, labels: string, `match`: double, features: array<string>>>,
    links array<struct<source: string, target: string>>"""


class Graphs(NamedTuple):
    """Node and link tables for multiple graphs, with ``graph_id`` as part of every key.

    ``nodes``: ``graph_id, node_id, node_no, node_name, label_text, distance, features``
    ``links``: ``graph_id, link_no, source_id, target_id``

    Each graph fits in a single document, which bounds the size of every group in this module.
    """

    nodes: DataFrame
    links: DataFrame


class GraphEntries(NamedTuple):
    """Graphs stored in one table, partitioned by graph so each analysis needs one scan and one shuffle.

    The table has one row per node and one per link endpoint that references an existing node. Both
    row types include the node's columns; endpoint rows also set ``link_no`` and ``is_target``.
    """

    entries: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.entries.filter("link_no IS NULL").drop("link_no", "is_target")

    @property
    def links(self) -> DataFrame:
        """The links whose source and target nodes both exist."""
        return resolve_links(self).select(
            "graph_id", "link_no", "source_id", "target_id"
        )


def limit_nodes(results: DataFrame) -> DataFrame:
    """Keep the query sample and up to ``node_limit`` neighbours for each request."""
    return results.filter(f"rank <= coalesce(node_limit, {DEFAULT_NODE_LIMIT})")


def build_star_nodes(results: DataFrame) -> DataFrame:
    """Build star graph nodes for each request with results. Leaves reference the centre in ``link_source``."""
    return limit_nodes(results).selectExpr(
        "request_id AS graph_id",
        "sha256 AS node_id",
        "rank AS node_no",
        "sha256 AS node_name",
        "array_join(labels, ',') AS label_text",
        "distance",
        "features",
        "if(rank > 0, query_sha256, NULL) AS link_source",
    )


def build_star_links(nodes: DataFrame) -> DataFrame:
    """Build a link from the centre to each leaf node in the output of ``build_star_nodes``."""
    return nodes.filter("link_source IS NOT NULL").selectExpr(
        "graph_id",
        "node_no - 1 AS link_no",
        "link_source AS source_id",
        "node_id AS target_id",
    )


def build_star_documents(nodes: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_star_nodes`` into ``graph_id, query_sha256, nodes, links`` rows."""
    node_expr = "struct(node_id AS id, node_name AS name, label_text AS labels, distance AS `match`, features)"
    links_expr = "transform(slice(nodes, 2, size(nodes)), node -> struct(nodes[0].id source, node.id target))"
    return (
        nodes.groupBy("graph_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(node_no, {node_expr} AS node))).node AS nodes"
            )
        )
        .selectExpr(
            "graph_id", "nodes[0].id AS query_sha256", "nodes", f"{links_expr} AS links"
        )
    )


def graph_json() -> Column:
    """Serialize the ``nodes`` and ``links`` columns as a JSON document."""
    return F.expr("to_json(struct(nodes, links)) AS graph_json")


def read_graph_json(json_df: DataFrame) -> GraphEntries:
    """Parse graphs from ``graph_id, graph_json`` rows, skipping malformed documents."""
    document_expr = parse_json_sql("graph_json", f"struct<{DOCUMENT_FIELDS}>")
    return from_documents(
        json_df.selectExpr("graph_id", f"inline(array({document_expr}))")
    )


def from_documents(documents: DataFrame) -> GraphEntries:
    """Build graph entries from ``graph_id, nodes, links`` rows. Deduplicate nodes by id, keeping the last."""
    node_expr = "struct(at node_no, it.name node_name, it.labels label_text, it.`match` distance, it.features)"
    nodes_expr = f"transform(nodes, (it, at) -> {_node_entry_expr('it.id', node_expr)})"
    endpoints_expr = f"flatten(transform(links, (it, at) -> {_link_entries_expr('at', 'it.source', 'it.target')}))"
    entries_expr = f"inline(concat(coalesce({nodes_expr}, array()), coalesce({endpoints_expr}, array())))"
    return _partition_by_graph(documents.selectExpr("graph_id", entries_expr))


def from_tables(graphs: Graphs) -> GraphEntries:
    """Build graph entries from separate node and link tables."""
    node_expr = "struct(node_no, node_name, label_text, distance, features)"
    nodes = graphs.nodes.selectExpr(
        "graph_id", f"inline(array({_node_entry_expr('node_id', node_expr)}))"
    )
    endpoints = graphs.links.selectExpr(
        "graph_id", f"inline({_link_entries_expr('link_no', 'source_id', 'target_id')})"
    )
    return _partition_by_graph(nodes.union(endpoints))


def resolve_links(graphs: GraphEntries) -> DataFrame:
    """Return the links between existing nodes, with the name and distance of both endpoints."""
    endpoint_template = (
        "struct(node_id {0}_id, node_name {0}_name, distance {0}_distance)"
    )
    source = F.expr(
        f"min_by({endpoint_template.format('source')}, is_target) AS source"
    )
    target = F.expr(
        f"max_by({endpoint_template.format('target')}, is_target) AS target"
    )
    return (
        graphs.entries.filter("link_no IS NOT NULL")
        .groupBy("graph_id", "link_no")
        .agg(source, target, F.expr("count(*) AS known_ends"))
        .filter("known_ends = 2")
        .select("graph_id", "link_no", "source.*", "target.*")
    )


def induced_subgraph(graphs: GraphEntries, condition: Column | str) -> GraphEntries:
    """Return the nodes that satisfy ``condition`` and the links between them."""
    return GraphEntries(graphs.entries.filter(condition))


def adjacent_nodes(graphs: GraphEntries) -> DataFrame:
    """Return each node's neighbours in either direction, with the connecting links in ``link_nos``."""
    bidirectional_expr = """inline(array_distinct(array(
        struct(source_id AS node_id, target_id AS neighbor_id),
        struct(target_id AS node_id, source_id AS neighbor_id))))"""
    return (
        resolve_links(graphs)
        .selectExpr("graph_id", "link_no", bidirectional_expr)
        .groupBy("graph_id", "node_id", "neighbor_id")
        .agg(F.expr("sort_array(collect_list(link_no)) AS link_nos"))
    )


def count_nodes_by_attribute(
    nodes: DataFrame, attribute: str = "distance"
) -> DataFrame:
    """Count nodes per non-null value of ``attribute`` and rank the counts within each graph."""
    counts = (
        nodes.dropna(subset=attribute)
        .groupBy("graph_id", attribute)
        .agg(F.expr("count(*) nodes"))
    )
    return rank_samples(counts, "nodes", attribute)


def node_degree(graphs: GraphEntries) -> DataFrame:
    """Compute the total degree per node name, ranked within each graph. Unnamed nodes use their id."""
    entries = graphs.entries.selectExpr(
        "graph_id",
        "coalesce(node_name, node_id) AS node_name",
        "count(link_no) OVER (PARTITION BY graph_id, link_no) AS known_ends",
    )
    degrees = entries.groupBy("graph_id", "node_name").agg(
        F.expr("count_if(known_ends = 2) AS degree")
    )
    return rank_samples(degrees, "degree", "node_name")


def rank_samples(df: DataFrame, order_col: str, tiebreak_col: str) -> DataFrame:
    """Add a zero-based ``rank`` within each graph, by ``order_col`` descending and then ``tiebreak_col``."""
    window_spec = f"PARTITION BY graph_id ORDER BY {order_col} DESC, {tiebreak_col}"
    return df.selectExpr("*", f"row_number() OVER ({window_spec}) - 1 AS rank")


def search_nodes(nodes: DataFrame, pattern: str) -> DataFrame:
    """Add a ``searched`` flag for node names matching the regex. Both name and pattern are lowercased."""
    is_match = F.lower("node_name").rlike(pattern.lower()) if pattern else F.lit(False)
    return nodes.withColumn("searched", F.coalesce(is_match, F.lit(False)))


def _node_entry_expr(node_id: str, node_expr: str) -> str:
    return f"struct({node_id} AS node_id, {node_expr} AS node, int(NULL) AS link_no, boolean(NULL) AS is_target)"


def _link_entries_expr(link_no: str, source_id: str, target_id: str) -> str:
    endpoint_exprs = (
        f"struct({node_id} AS node_id, NULL AS node, {link_no} AS link_no, {is_target} AS is_target)"
        for node_id, is_target in ((source_id, False), (target_id, True))
    )
    return f"array({', '.join(endpoint_exprs)})"


def _partition_by_graph(entries: DataFrame) -> GraphEntries:
    return GraphEntries(
        entries.filter("node_id IS NOT NULL")
        .repartition("graph_id")
        .selectExpr(
            "*",
            "max_by(node, node.node_no) OVER (PARTITION BY graph_id, node_id) AS known",
        )
        .filter(
            "known IS NOT NULL AND (link_no IS NOT NULL OR node.node_no = known.node_no)"
        )
        .select("graph_id", "node_id", "known.*", "link_no", "is_target")
    )
