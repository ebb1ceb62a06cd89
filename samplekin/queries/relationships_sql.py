"""DuckDB SQL for the relationship queries. Computes all pairwise distances, so only suits small tables."""

from samplekin.queries.models_sql import network_ctes
from samplekin.queries.shared_sql import (
    TAXONOMY_CTE,
    code_set,
    encoded_labels_ctes,
    names,
    nearest,
    positive_codes,
)

_REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT request_id, sha256, node_limit,
           CASE WHEN len(indicators) > 0 THEN indicators ELSE ['object_type'] END AS wanted,
           list_has_all(['sha256', 'source_tags', 'object_type', 'file_mime', 'md5'], wanted) AS valid
    FROM relationship_requests)"""

_FEATURES_EXPR = """list_transform(wanted, lambda name: CASE name
    WHEN 'sha256' THEN o.sha256 WHEN 'source_tags' THEN o.source_tags
    WHEN 'object_type' THEN o.object_type WHEN 'file_mime' THEN o.file_mime ELSE o.md5 END)"""

_REQUESTED_SAMPLES_CTE = """
asked AS (
    SELECT * FROM embedding_index
    WHERE length(sha256) = 64 AND sha256 IN (SELECT sha256 FROM relationship_requests))"""


def _related_ctes(codes_expr: str) -> str:
    return f"""{_REQUESTED_SAMPLES_CTE}, {TAXONOMY_CTE}, {nearest("asked", "embedding_index", 500)},
labelled AS (SELECT sha256, {codes_expr} AS codes FROM embedding_index),
kept AS (
    SELECT sha256 AS query_sha256, sha256, 0::DOUBLE AS distance, -1 AS rank FROM asked
    UNION ALL SELECT * FROM nearest WHERE sha256 != query_sha256),
related AS (
    SELECT query_sha256,
           (row_number() OVER (PARTITION BY query_sha256 ORDER BY kept.rank) - 1)::INT AS rank,
           kept.sha256, {names("other.codes")} AS labels, distance
    FROM kept JOIN labelled own ON own.sha256 = query_sha256
    JOIN labelled other ON other.sha256 = kept.sha256, taxonomy
    WHERE {code_set("own.codes")} = {code_set("other.codes")})"""


def _links_ctes(k: int) -> str:
    return f"""{nearest("embedding_index", "embedding_index", k)},
links AS MATERIALIZED (
    SELECT q.sha256 AS a, c.sha256 AS b
    FROM nearest n JOIN embedding_index q ON q.sha256 = n.query_sha256
    JOIN embedding_index c ON c.sha256 = n.sha256
    WHERE {code_set("q.label_codes")} = {code_set("c.label_codes")})"""


ANSWERS_CTES = f"""{_REQUESTS_CTE}, {_related_ctes("label_codes")},
answers AS (
    SELECT request_id, node_limit, related.*,
           CASE WHEN o.sha256 IS NULL THEN [] ELSE {_FEATURES_EXPR} END AS features
    FROM requests JOIN related ON requests.sha256 = query_sha256
    LEFT JOIN sample_objects o ON o.sha256 = related.sha256 WHERE valid)"""

LOOKUP_SAMPLES = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, r.sha256,
       CASE WHEN length(r.sha256) IS DISTINCT FROM 64 THEN 'bad_id' WHEN NOT valid THEN 'bad_indicator'
            WHEN i.sha256 IS NULL THEN 'unknown' ELSE 'found' END AS outcome,
       CASE WHEN outcome = 'found' THEN i.label_codes END AS label_codes
FROM requests r LEFT JOIN embedding_index i ON i.sha256 = r.sha256"""

FETCH_METADATA = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, o.sha256, wanted AS indicators, {_FEATURES_EXPR} AS features
FROM requests r JOIN sample_objects o ON o.sha256 = r.sha256 WHERE valid"""

KNN_QUERY = f"""
WITH {_REQUESTED_SAMPLES_CTE}, {nearest("asked", "embedding_index", 500)}
SELECT query_sha256, rank, sha256, distance FROM nearest"""

KNN_SELF_JOIN = f"""
WITH {nearest("embedding_index", "embedding_index", 100)}
SELECT query_sha256, rank, sha256, distance FROM nearest"""

RELATED_SAMPLES = f"WITH {_related_ctes('label_codes')} SELECT * FROM related"

RELATED_BY_PREDICTION = f"""
WITH {_related_ctes(positive_codes("embedding"))}
SELECT query_sha256, rank, sha256, labels AS predicted_labels, distance FROM related"""

ANSWER_RELATIONSHIP_REQUESTS = f"""
WITH {ANSWERS_CTES} SELECT request_id, rank, sha256, labels, distance, features FROM answers"""

NEAREST_KNOWN_SAMPLES = f"""
WITH {network_ctes()}, {encoded_labels_ctes()},
known AS (SELECT sha256, x AS embedding FROM out SEMI JOIN trainable USING (sha256)),
doubtful AS (SELECT sha256, x AS embedding FROM out ANTI JOIN trainable USING (sha256)),
{nearest("doubtful", "known", 10, distance="round({}, 6)")}
SELECT query_sha256, rank, sha256, labels, distance FROM nearest JOIN sample_features USING (sha256)"""

RELATIONSHIP_HOPS = f"""
WITH RECURSIVE {_REQUESTED_SAMPLES_CTE}, {_links_ctes(10)},
walks(query_sha256, sha256, hops) AS (
    SELECT sha256, sha256, 0 FROM asked
    UNION SELECT query_sha256, b, hops + 1 FROM walks JOIN links ON a = sha256 WHERE hops < 3)
SELECT query_sha256, sha256, min(hops) AS hops FROM walks GROUP BY ALL"""

RELATIONSHIP_CLUSTERS = f"""
WITH RECURSIVE {_links_ctes(100)},
both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(start, sha256) AS (
    SELECT sha256, sha256 FROM embedding_index
    WHERE sha256 NOT IN (SELECT a FROM both_ways WHERE b < a)
    UNION SELECT start, b FROM reached JOIN both_ways ON a = sha256)
SELECT sha256, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY sha256"""
