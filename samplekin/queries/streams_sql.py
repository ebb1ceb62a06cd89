"""DuckDB queries for the output tables of streaming jobs after all input has been processed."""

from samplekin.queries.features_sql import PARSE_PREDICT_REQUESTS
from samplekin.queries.models_sql import INDEX_ENTRIES, network_ctes
from samplekin.queries.shared_sql import (
    TAXONOMY_CTE,
    encoded_labels_ctes,
    merged_features_ctes,
    names,
    positive_codes,
)

TRAINING_FEED = f"WITH {merged_features_ctes(with_stored=False)} SELECT * FROM merged"

STREAM_INDEX_UPDATES = f"""
WITH {merged_features_ctes(with_stored=True)}, {network_ctes("merged")}, {encoded_labels_ctes("merged")} {INDEX_ENTRIES}"""

STREAM_CLASS_COUNTS = f"""
WITH {merged_features_ctes(with_stored=False)}, {encoded_labels_ctes("merged")}
SELECT coalesce(stratum, -1) AS stratum, count(*) AS samples
FROM merged LEFT JOIN trainable USING (sha256) GROUP BY 1"""

PREDICT_STREAM = f"""
WITH parsed AS ({PARSE_PREDICT_REQUESTS}),
submitted AS (
    SELECT request_id AS sha256, seq AS features_cuckoo, dense[:100] AS features_objdump,
           dense[101:117] AS features_peinfo, dense[118:] AS features_richheader
    FROM parsed WHERE is_valid),
{network_ctes("submitted")}, {TAXONOMY_CTE}
SELECT request_id, x IS NOT NULL AS is_valid,
       CASE WHEN x IS NOT NULL THEN {names(positive_codes("x"))} END AS predicted_labels
FROM predict_requests LEFT JOIN out ON sha256 = request_id, taxonomy"""
