"""DuckDB statements for the evaluation queries."""

from samplekin.queries.shared_sql import (
    TAXONOMY_CTE,
    code_set,
    loss,
    names,
    nearest,
    positive_codes,
)

_LABEL_SETS_CTE = f"""
sets AS (
    SELECT *, {code_set("label_codes")} AS actual, {positive_codes("embedding")} AS predicted,
           coalesce(array_to_string({code_set("label_codes")}, ','), '') AS label_set
    FROM embedding_index)"""

_SAMPLE_METRICS_CTES = f"""{_LABEL_SETS_CTE},
graded AS (
    SELECT *, {loss("embedding")} AS loss, (actual = predicted)::INT AS exact
    FROM sets WHERE len(label_codes) > 0)"""

_NEIGHBOR_PAIRS_CTES = f"""{_LABEL_SETS_CTE}, {nearest("embedding_index", "embedding_index", 100)},
pairs AS (
    SELECT n.*, q.label_codes, q.label_set, q.actual AS own, c.actual AS other
    FROM nearest n JOIN sets q ON q.sha256 = n.query_sha256 JOIN sets c ON c.sha256 = n.sha256)"""

DECODE_PREDICTIONS = f"""
WITH {_LABEL_SETS_CTE}, {TAXONOMY_CTE}
SELECT sha256, {names("predicted")} AS predicted_labels, {names("label_codes")} AS true_labels,
       CASE WHEN len(actual) > 0 THEN actual = predicted END AS is_exact
FROM sets, taxonomy"""

LOSS_AND_ACCURACY = f"""
WITH {_SAMPLE_METRICS_CTES}
SELECT label_set, count(*) AS samples, avg(loss) AS loss, avg(exact) AS accuracy
FROM (SELECT label_set, loss, exact FROM graded UNION ALL SELECT 'all', loss, exact FROM graded)
GROUP BY label_set"""

BATCH_METRICS = f"""
WITH {_SAMPLE_METRICS_CTES}
SELECT batch_no, min(sha256) AS first_sha256, avg(loss) AS loss, avg(exact) AS accuracy
FROM (SELECT *, (row_number() OVER (ORDER BY sha256) - 1) // 100 AS batch_no FROM graded)
GROUP BY batch_no HAVING count(*) = 100"""

CONFUSION_MATRIX = """
SELECT p::INT AS predicted_code, t::INT AS true_code, count(sha256) AS samples
FROM range(29) a(p) CROSS JOIN range(29) b(t)
LEFT JOIN embedding_index ON embedding[p + 1] > 0 AND list_contains(label_codes, t)
GROUP BY p, t"""

LABEL_PRECISION_RECALL = """
WITH verdicts AS (
    SELECT label_code, label_name, embedding[label_code + 1] > 0 AS predicted,
           list_contains(label_codes, label_code) AS actual
    FROM label_taxonomy LEFT JOIN embedding_index ON len(label_codes) > 0)
SELECT label_code, label_name, count(*) FILTER (predicted AND actual) AS true_positives,
       count(*) FILTER (predicted AND NOT actual) AS false_positives,
       count(*) FILTER (actual AND NOT predicted) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM verdicts GROUP BY label_code, label_name"""

NEIGHBOR_AGREEMENT = f"""
WITH {_NEIGHBOR_PAIRS_CTES}
SELECT query_sha256 AS sha256, label_codes,
       coalesce(list(rank ORDER BY rank) FILTER (own = other), []) AS matching_ranks
FROM pairs GROUP BY query_sha256, label_codes"""

NEIGHBOR_PRECISION = f"""
WITH {_NEIGHBOR_PAIRS_CTES}
SELECT label_set, count(DISTINCT query_sha256) AS samples,
       avg((own = other)::INT) FILTER (rank < 10) AS precision_at_10,
       avg((own = other)::INT) AS precision_at_100
FROM pairs GROUP BY label_set"""

SUSPECT_LABELS = f"""
WITH {_NEIGHBOR_PAIRS_CTES},
tallies AS (
    SELECT query_sha256, own, other, count(*)::INT AS votes,
           (sum(count(*)) OVER (PARTITION BY query_sha256))::INT AS voters
    FROM pairs WHERE sha256 != query_sha256 AND len(other) > 0 GROUP BY query_sha256, own, other)
SELECT query_sha256 AS sha256, own AS own_codes, other AS suggested_codes, votes, voters
FROM tallies WHERE 2 * votes > voters AND own != other"""
