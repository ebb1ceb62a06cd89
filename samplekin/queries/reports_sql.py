"""DuckDB SQL for the report queries that need no decompression."""

RECONCILE_SOURCES = """
WITH listed AS (SELECT sha256, service_name, count(*) AS n FROM service_catalog GROUP BY ALL),
stored AS (SELECT sha256, service_name, count(*) AS n FROM service_results GROUP BY ALL),
pairs AS (
    SELECT sha256, service_name, coalesce(listed.n, 0) AS catalog_rows,
           coalesce(stored.n, 0) AS result_rows,
           sha256 IN (SELECT sha256 FROM sample_objects) AS has_object
    FROM listed FULL JOIN stored USING (sha256, service_name))
SELECT * FROM pairs
WHERE catalog_rows = 0 OR result_rows = 0 OR (NOT has_object AND service_name != 'yara')"""

ATTACH_TAGS = """
SELECT DISTINCT sha256, service_name, source_tags
FROM service_catalog JOIN sample_objects USING (sha256)
WHERE service_name IN ('CUCKOO', 'objdump', 'peinfo', 'richheader')"""

PARSE_TAGS = """
WITH split AS (
    SELECT sha256, string_split(source_tags[2:-2], ',') AS pieces
    FROM sample_objects WHERE NOT contains(source_tags, 'benign'))
SELECT sha256, list_filter(
    pieces, lambda piece, i: i IS DISTINCT FROM list_position(pieces, 'malicious')) AS labels
FROM split"""

LOAD_VOCABULARY = """
SELECT vocab, token, min(line_no) + (vocab = 'api_calls')::INT AS token_id
FROM vocab_lines GROUP BY vocab, token"""
