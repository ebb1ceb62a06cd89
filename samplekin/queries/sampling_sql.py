"""DuckDB SQL for the sampling queries that use no randomness."""

from samplekin.queries.shared_sql import encoded_labels_ctes, model_input_ctes

_FOLDS_CTES = f"""{encoded_labels_ctes()},
folds AS (
    SELECT sha256, stratum, (ntile(3) OVER (PARTITION BY stratum ORDER BY sha256) - 1)::INT AS fold
    FROM trainable)"""

CLASS_COUNTS = f"""
WITH {encoded_labels_ctes()}, sizes AS (SELECT stratum, count(*) AS rows_before FROM trainable GROUP BY stratum)
SELECT stratum, names[stratum // 100 + 1] AS first_label, names[stratum % 100 + 1] AS second_label,
       rows_before, max(rows_before) OVER () AS rows_after
FROM sizes, taxonomy"""

STRATIFIED_FOLDS = f"WITH {_FOLDS_CTES} SELECT * FROM folds"

FOLD_SCALERS = f"""
WITH {_FOLDS_CTES}, {model_input_ctes()},
folded AS (SELECT fold, pos, value FROM dense_values JOIN folds USING (sha256)),
ranges AS (
    SELECT held_out_fold, pos, min(value) AS min_value, max(value) AS max_value
    FROM folded JOIN (VALUES (0), (1), (2)) h(held_out_fold) ON fold != held_out_fold GROUP BY ALL)
SELECT ranges.*, count(*) FILTER (value < min_value OR value > max_value) AS outside_rows
FROM ranges LEFT JOIN folded ON fold = held_out_fold AND folded.pos = ranges.pos GROUP BY ALL"""
