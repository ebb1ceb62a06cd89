"""DuckDB SQL for the feature queries."""

from samplekin.queries import LAST_TRAINED
from samplekin.queries.shared_sql import (
    BLOCK_SERVICES,
    encoded_labels_ctes,
    pad_or_truncate,
    model_input_ctes,
    merged_features_ctes,
)

_BLOCK_WIDTHS = {"cuckoo": 150, "objdump": 100, "peinfo": 17, "richheader": 80}
_TARGET_EXPR = (
    "list_transform(range(29), lambda code: list_contains(label_codes, code)::INT)"
)
_SAVED_SCALER_CTE = """
scaler AS (
    SELECT unnest(range(197))::INT AS pos, unnest(low) AS saved_min, unnest(high) AS saved_max
    FROM (SELECT arg_max(weights, model_version) FILTER (tensor = 'scale_min') AS low,
                 arg_max(weights, model_version) FILTER (tensor = 'scale_max') AS high
          FROM model_tensors))"""

UPSERT_SAMPLE_FEATURES = (
    f"WITH {merged_features_ctes(with_stored=True)} SELECT * FROM merged"
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.sha256 IS NOT NULL AND s.{column} IS DISTINCT FROM m.{column} THEN '{column}' END"
    for column in (*BLOCK_SERVICES, "labels", "written_at")
)
OUTDATED_FEATURE_ROWS = f"""
WITH {merged_features_ctes(with_stored=True)},
compared AS (
    SELECT m.sha256, CASE WHEN s.sha256 IS NULL THEN 'missing' ELSE 'stale' END AS problem,
           list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS "columns"
    FROM merged m LEFT JOIN sample_features s ON s.sha256 = m.sha256)
SELECT * FROM compared WHERE problem = 'missing' OR len("columns") > 0"""

LATEST_SERVICE_FEATURES = """
SELECT sha256, service_name, features, labels, written_at FROM service_features
QUALIFY row_number() OVER (
    PARTITION BY sha256, service_name
    ORDER BY written_at DESC, features DESC NULLS LAST, labels DESC NULLS LAST) = 1"""

# For each day a sample is updated, recompute its state before (side 0) and after (side 1) that day.
DELIVER_FEATURE_CHANGES = f"""
WITH updates AS (
    SELECT * EXCLUDE (arrived_at), make_timestamp(epoch_us(arrived_at))::DATE AS day
    FROM service_features WHERE service_name IN {tuple(BLOCK_SERVICES.values())}),
stored AS (
    SELECT sha256, unnest({list(BLOCK_SERVICES.values())}) AS service_name,
           unnest([{", ".join(BLOCK_SERVICES)}]::DOUBLE[][]) AS features, labels, written_at
    FROM sample_features),
offers AS (
    SELECT * FROM (SELECT DISTINCT day AS delivery_day, sha256 FROM updates)
    JOIN (FROM updates UNION ALL BY NAME FROM stored) USING (sha256), range(2) sides(side)
    WHERE day IS NULL OR day < delivery_day + side::INT),
long_rows AS (
    SELECT side, delivery_day, 'long' AS destination, sha256, service_name, features, labels, written_at
    FROM offers WHERE day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, delivery_day, sha256, service_name
        ORDER BY written_at DESC, features DESC NULLS LAST, labels DESC NULLS LAST) = 1),
wide_rows AS (
    SELECT side, delivery_day, 'wide', sha256, block,
           first(features ORDER BY written_at DESC, features DESC)
               FILTER (service_name = block AND features IS NOT NULL),
           first(labels ORDER BY written_at DESC, labels DESC) FILTER (labels IS NOT NULL), max(written_at)
    FROM offers, unnest({list(BLOCK_SERVICES.values())}) blocks(block) GROUP BY ALL),
states AS (
    SELECT *, if(destination = 'long', service_name, 'wide') AS row_key
    FROM (FROM long_rows UNION ALL FROM wide_rows)),
earlier AS (SELECT * EXCLUDE (side) FROM states WHERE side = 0),
later AS (SELECT * EXCLUDE (side) FROM states WHERE side = 1)
SELECT delivery_day, destination, sha256, service_name,
       NOT EXISTS (
           FROM earlier e
           WHERE e.delivery_day = l.delivery_day AND e.sha256 = l.sha256 AND e.row_key = l.row_key
       ) AS is_new,
       features, labels, written_at
FROM later l SEMI JOIN (FROM later EXCEPT FROM earlier) USING (delivery_day, sha256, row_key)"""

EXPORT_TRAINING_DELTA = f"""
SELECT * EXCLUDE (written_at), max(written_at) OVER () AS next_checkpoint
FROM sample_features WHERE written_at > {LAST_TRAINED}"""

ADVANCE_CHECKPOINT = """
WITH arrivals AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS fetch_day, written_at FROM service_features),
days AS (
    SELECT fetch_day,
           (SELECT greatest(max(written_at), 0) FROM arrivals a WHERE a.fetch_day < d.fetch_day)
               AS checkpoint_before,
           (SELECT greatest(max(written_at), 0) FROM arrivals a WHERE a.fetch_day <= d.fetch_day)
               AS checkpoint_after
    FROM (SELECT DISTINCT fetch_day FROM arrivals) d)
SELECT fetch_day, checkpoint_before, checkpoint_after,
       count(*) FILTER (written_at > checkpoint_before) AS delivered_rows,
       count(*) FILTER (written_at <= checkpoint_before) AS skipped_rows
FROM arrivals JOIN days USING (fetch_day) GROUP BY ALL"""

_BLOCKS_UNION = " UNION ALL ".join(
    f"SELECT '{name}' AS block_name, features_{name}::DOUBLE[] AS block FROM sample_features"
    for name in _BLOCK_WIDTHS
)
BLOCK_COVERAGE = f"""
WITH widths(block_name, width) AS (VALUES {", ".join(map(str, _BLOCK_WIDTHS.items()))}),
blocks AS (SELECT *, coalesce(len(block), 0) AS n FROM ({_BLOCKS_UNION}))
SELECT block_name, count(*) FILTER (n = 0) AS missing_rows,
       count(*) FILTER (n > 0 AND n < width) AS short_rows,
       count(*) FILTER (n = width) AS exact_rows, count(*) FILTER (n > width) AS long_rows,
       count(*) FILTER (n > 0 AND list_filter(block, lambda x: x != 0) = []) AS all_zero_rows,
       coalesce(sum(n - width) FILTER (n > width), 0)::BIGINT AS values_cut
FROM widths LEFT JOIN blocks USING (block_name) GROUP BY block_name"""

_FILLED_BLOCK_COLUMNS = ", ".join(
    f"{pad_or_truncate(f'features_{n}', w)} AS features_{n}"
    for n, w in _BLOCK_WIDTHS.items()
)
FILL_MISSING_BLOCKS = f"SELECT sha256, {_FILLED_BLOCK_COLUMNS} FROM sample_features"

UNKNOWN_LABELS = """
WITH strays AS (
    SELECT *, count(*) OVER (PARTITION BY sha256) AS per_sample
    FROM (SELECT DISTINCT sha256, unnest(labels) AS label FROM sample_features)
    WHERE label NOT IN (SELECT label_name FROM label_taxonomy WHERE label_code < 20))
SELECT label, count(*) AS samples, count(*) FILTER (per_sample = 1) AS sole_cause
FROM strays GROUP BY label"""

ENCODE_LABELS = f"""
WITH {encoded_labels_ctes()} SELECT sha256, label_codes, stratum, {_TARGET_EXPR} AS target FROM trainable"""

_FEATURE_RANGES_CTES = f"""{encoded_labels_ctes()}, {model_input_ctes()},
ranges AS (
    SELECT pos, min(value) AS min_value, max(value) AS max_value
    FROM dense_values SEMI JOIN trainable USING (sha256) GROUP BY pos)"""

FIT_MINMAX = f"WITH {_FEATURE_RANGES_CTES} SELECT * FROM ranges"

PREPARE_MODEL_INPUT = f"""
WITH {_FEATURE_RANGES_CTES},
scaled AS (
    SELECT sha256, list(CASE WHEN max_value = min_value THEN 0
        ELSE (value - min_value) / (max_value - min_value) END ORDER BY pos) AS dense
    FROM dense_values JOIN ranges USING (pos) GROUP BY sha256)
SELECT sha256, seq, scaled.dense, stratum, {_TARGET_EXPR} AS target
FROM trainable JOIN inputs USING (sha256) JOIN scaled USING (sha256)"""

APPLY_MINMAX = f"""
WITH {model_input_ctes()}, {_SAVED_SCALER_CTE}
SELECT sha256,
       list((value - saved_min) / coalesce(nullif(saved_max - saved_min, 0), 1) ORDER BY pos) AS dense
FROM dense_values JOIN scaler USING (pos) GROUP BY sha256"""

SCALER_DRIFT = f"""
WITH {model_input_ctes()}, {_SAVED_SCALER_CTE}
SELECT pos, saved_min, saved_max, count(*) FILTER (value < saved_min) AS below_rows,
       count(*) FILTER (value > saved_max) AS above_rows
FROM scaler LEFT JOIN dense_values USING (pos) GROUP BY ALL"""

_TEXT_BLOCK_EXPRS = {
    n: f"list_resize(coalesce(features_{n}, []), {w}, '0')"
    for n, w in _BLOCK_WIDTHS.items()
}
PARSE_PREDICT_REQUESTS = rf"""
WITH texts AS (
    SELECT DISTINCT request_id, {_TEXT_BLOCK_EXPRS["cuckoo"]} AS calls,
           {_TEXT_BLOCK_EXPRS["objdump"]} || {_TEXT_BLOCK_EXPRS["peinfo"]} || {_TEXT_BLOCK_EXPRS["richheader"]} AS others
    FROM predict_requests),
checked AS (
    SELECT *,
           list_bool_and(list_transform(calls, lambda t:
               regexp_full_match(t, ' *[0-9]+ *') AND coalesce(try_cast(t AS INT) <= 321, false)))
           AND list_bool_and(list_transform(others, lambda t:
               regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(try_cast(t AS DOUBLE)), false))) AS is_valid
    FROM texts)
SELECT request_id, is_valid, CASE WHEN is_valid THEN try_cast(calls AS INT[]) END AS seq,
       CASE WHEN is_valid THEN try_cast(others AS DOUBLE[]) END AS dense
FROM checked"""
