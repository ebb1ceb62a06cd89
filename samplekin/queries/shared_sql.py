"""DuckDB CTEs and SQL expressions shared by several queries."""

BLOCK_SERVICES = {
    "features_cuckoo": "CUCKOO",
    "features_objdump": "objdump",
    "features_peinfo": "peinfo",
    "features_richheader": "richheader",
}


def pad_or_truncate(column: str, width: int) -> str:
    return f"list_resize(coalesce({column}, []), {width}, 0)"


def positive_codes(logits: str) -> str:
    return f"list_filter(range(29), lambda code: {logits}[code + 1] > 0)::INT[]"


def code_set(codes_expr: str) -> str:
    return f"list_sort(list_distinct({codes_expr}))"


def names(codes_expr: str) -> str:
    """Build an expression mapping label codes to names. Requires ``taxonomy`` in the FROM clause."""
    return f"list_transform({codes_expr}, lambda c: taxonomy.names[c + 1])"


def loss(logits: str) -> str:
    return f"""list_avg(list_transform({logits}::DOUBLE[], lambda z, i:
        greatest(z, 0) - z * list_contains(label_codes, i - 1)::INT + ln(1 + exp(-abs(z)))))"""


TAXONOMY_CTE = """
taxonomy AS (
    SELECT list(label_name ORDER BY label_code) AS names,
           list(category_code ORDER BY label_code) AS categories
    FROM label_taxonomy)"""


def encoded_labels_ctes(source: str = "sample_features") -> str:
    """Build the CTEs ``coded`` (samples with no unknown labels) and ``trainable`` (its labelled subset)."""
    return f"""{TAXONOMY_CTE},
families AS (
    SELECT s.*, taxonomy.categories, list_transform(
        coalesce(labels, []), lambda l: list_position(taxonomy.names[:20], l) - 1) AS codes
    FROM {source} s, taxonomy),
coded AS (
    SELECT *, (CASE WHEN len(codes) = 1 AND categories[codes[1] + 1] IS NOT NULL
                    THEN [codes[1], categories[codes[1] + 1]] ELSE codes END)::INT[] AS label_codes
    FROM families WHERE list_count(codes) = len(codes)),
trainable AS (
    SELECT *, 100 * label_codes[1] + coalesce(label_codes[2], 29) AS stratum
    FROM coded WHERE len(label_codes) > 0)"""


def model_input_ctes(source: str = "sample_features") -> str:
    """Build the CTEs ``inputs`` (fixed-width blocks) and ``dense_values`` (a row per sample and position)."""
    return f"""
inputs AS (
    SELECT sha256, {pad_or_truncate("features_cuckoo", 150)} AS seq,
           {pad_or_truncate("features_objdump", 100)} || {pad_or_truncate("features_peinfo", 17)}
           || {pad_or_truncate("features_richheader", 80)} AS dense
    FROM {source}),
dense_values AS (SELECT sha256, unnest(range(197))::INT AS pos, unnest(dense) AS value FROM inputs)"""


def merged_features_ctes(with_stored: bool) -> str:
    """Build the ``merged`` CTE: the update log pivoted to wide rows, optionally merged with stored rows."""
    block_columns = ", ".join(
        f"CASE WHEN service_name = '{service}' THEN features END AS {column}"
        for column, service in BLOCK_SERVICES.items()
    )
    latest_values = ", ".join(
        f"first({c} ORDER BY written_at DESC, {c} DESC) FILTER ({c} IS NOT NULL) AS {c}"
        for c in (*BLOCK_SERVICES, "labels")
    )
    return f"""
offers AS (
    SELECT sha256, {block_columns}, labels, written_at
    FROM service_features WHERE service_name IN {tuple(BLOCK_SERVICES.values())}
    {"UNION ALL BY NAME SELECT * FROM sample_features" if with_stored else ""}),
merged AS (
    SELECT * REPLACE (features_cuckoo::INT[] AS features_cuckoo)
    FROM (SELECT sha256, {latest_values}, max(written_at) AS written_at FROM offers GROUP BY sha256))"""


def nearest(queries: str, corpus: str, k: int, distance: str = "{}") -> str:
    """Build the ``nearest`` CTE: a brute-force k-NN search of ``corpus`` for each row of ``queries``."""
    distance_expr = distance.format(
        "list_distance(q.embedding::DOUBLE[], c.embedding::DOUBLE[])"
    )
    return f"""
nearest AS (
    SELECT q.sha256 AS query_sha256, c.sha256, {distance_expr} AS distance,
           (row_number() OVER (PARTITION BY q.sha256 ORDER BY distance, c.sha256) - 1)::INT AS rank
    FROM {queries} q, {corpus} c QUALIFY rank < {k})"""
