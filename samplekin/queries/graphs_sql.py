"""DuckDB SQL for the graph queries."""

from samplekin.queries.relationships_sql import ANSWERS_CTES

_SAVED_GRAPHS_CTES = """
documents AS (
    SELECT graph_id, from_json(CASE WHEN json_valid(graph_json) THEN graph_json END, '{
        "nodes": [{"id": "VARCHAR", "name": "VARCHAR", "labels": "VARCHAR", "match": "DOUBLE",
                   "features": ["VARCHAR"]}],
        "links": [{"source": "VARCHAR", "target": "VARCHAR"}]}') AS doc
    FROM saved_graphs),
nodes AS (
    SELECT graph_id, node.id AS node_id, node_no, node.name AS node_name, node.labels AS label_text,
           node."match" AS distance, node.features AS features
    FROM (SELECT graph_id, unnest(doc.nodes) AS node, unnest(range(len(doc.nodes)))::INT AS node_no
          FROM documents)
    WHERE node.id IS NOT NULL QUALIFY node_no = max(node_no) OVER (PARTITION BY graph_id, node.id)),
links AS (
    SELECT l.graph_id, link_no,
           s.node_id AS source_id, s.node_name AS source_name, s.distance AS source_distance,
           t.node_id AS target_id, t.node_name AS target_name, t.distance AS target_distance
    FROM (SELECT graph_id, unnest(doc.links) AS link, unnest(range(len(doc.links)))::INT AS link_no
          FROM documents) l
    JOIN nodes s ON s.graph_id = l.graph_id AND s.node_id = link.source
    JOIN nodes t ON t.graph_id = l.graph_id AND t.node_id = link.target)"""

RELATIONSHIP_GRAPH = f"""
WITH {ANSWERS_CTES}
SELECT request_id, rank, sha256 AS node_id, coalesce(array_to_string(labels, ','), '') AS label_text,
       distance, features, CASE WHEN rank > 0 THEN query_sha256 END AS link_source
FROM answers WHERE rank <= coalesce(node_limit, 500)"""

READ_GRAPH_JSON = f"WITH {_SAVED_GRAPHS_CTES} SELECT * FROM nodes"

RESOLVE_LINKS = f"WITH {_SAVED_GRAPHS_CTES} SELECT * FROM links"

INDUCED_SUBGRAPH = f"""
WITH {_SAVED_GRAPHS_CTES}
SELECT graph_id, link_no, source_id, target_id
FROM links WHERE source_distance <= 5 AND target_distance <= 5"""

ADJACENT_NODES = f"""
WITH {_SAVED_GRAPHS_CTES},
both_ways(graph_id, node_id, neighbor_id, link_no) AS (
    SELECT graph_id, source_id, target_id, link_no FROM links
    UNION SELECT graph_id, target_id, source_id, link_no FROM links)
SELECT graph_id, node_id, neighbor_id, list(link_no ORDER BY link_no) AS link_nos
FROM both_ways GROUP BY ALL"""

NODE_COUNTS = f"""
WITH {_SAVED_GRAPHS_CTES}
SELECT graph_id,
       (row_number() OVER (PARTITION BY graph_id ORDER BY count(*) DESC, distance) - 1)::INT AS rank,
       distance, count(*) AS nodes
FROM nodes WHERE distance IS NOT NULL GROUP BY graph_id, distance"""

NODE_DEGREE = f"""
WITH {_SAVED_GRAPHS_CTES},
ends AS (SELECT graph_id, unnest([source_id, target_id]) AS node_id, link_no FROM links),
degrees AS (
    SELECT graph_id, coalesce(node_name, node_id) AS node_name, count(link_no) AS degree
    FROM nodes LEFT JOIN ends USING (graph_id, node_id) GROUP BY 1, 2)
SELECT *, (row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, node_name) - 1)::INT AS rank
FROM degrees"""

SEARCH_NODES = f"""
WITH {_SAVED_GRAPHS_CTES}
SELECT graph_id, node_id, node_name,
       coalesce(regexp_matches(lower(node_name), '^[0-3].*a$|fff|prüf'), false) AS searched
FROM nodes"""
