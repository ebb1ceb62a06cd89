"""DuckDB SQL for the queries that run a saved network's forward pass, layer by layer."""

from samplekin.queries.shared_sql import (
    TAXONOMY_CTE,
    code_set,
    encoded_labels_ctes,
    model_input_ctes,
    loss,
    names,
    positive_codes,
)

_LATEST_VERSION_FILTER = (
    "model_version = (SELECT max(model_version) FROM model_tensors)"
)


def _layer_units_cte(
    layer: str, inputs_per_unit: int, units: int, weight_expr: str, bias_index: str
) -> str:
    """Build a CTE with one row per output unit, holding its bias and the weight of each input ``i``."""
    return f"""
{layer}_units AS (
    SELECT model_version, unit, b.weights[{bias_index} + 1] AS bias,
           list_transform(range({inputs_per_unit}), lambda i: {weight_expr}) AS factors
    FROM models w JOIN models b USING (model_version), range({units}) r(unit)
    WHERE w.tensor = '{layer}_w' AND b.tensor = '{layer}_b')"""


def _linear_ctes(
    layer: str, source: str, input_dim: int, units: int, lower_bound: str
) -> str:
    return f"""{_layer_units_cte(layer, input_dim, units, f"w.weights[i * {units} + unit + 1]", "unit")},
{layer} AS (
    SELECT model_version, sha256,
           list(greatest({lower_bound}, bias + list_dot_product(x, factors)) ORDER BY unit) AS x
    FROM {source} JOIN {layer}_units USING (model_version) GROUP BY model_version, sha256)"""


def _convolution_ctes(
    layer: str, source: str, channels: int, filters: int, pool_size: int
) -> str:
    """Build CTEs for a convolution over grid rows ``r, x``, then average pooling over ``pool_size`` rows."""
    width = 10 * channels
    kernel_col = f"(i % {width} // {channels} - unit // {filters} + 4)"
    index = f"((i // {width} * 10 + {kernel_col}) * {channels} + i % {channels}) * {filters} + unit % {filters}"
    weight_expr = (
        f"CASE WHEN {kernel_col} BETWEEN 0 AND 9 THEN w.weights[{index} + 1] ELSE 0 END"
    )
    zeros = f"list_resize([]::DOUBLE[], {width}, 0)"
    return f"""{_layer_units_cte(layer, 3 * width, 10 * filters, weight_expr, f"unit % {filters}")},
{layer}_windows AS (
    SELECT model_version, sha256, r,
           coalesce(lag(x) OVER grid, {zeros}) || x || coalesce(lead(x) OVER grid, {zeros}) AS x
    FROM {source} WINDOW grid AS (PARTITION BY model_version, sha256 ORDER BY r)),
{layer} AS (
    SELECT model_version, sha256, pool AS r, list(mean ORDER BY unit) AS x
    FROM (SELECT model_version, sha256, r // {pool_size} AS pool, unit,
                 avg(greatest(0, bias + list_dot_product(x, factors))) AS mean
          FROM {layer}_windows JOIN {layer}_units USING (model_version) GROUP BY ALL)
    GROUP BY ALL)"""


def network_ctes(
    source: str = "sample_features", versions: str = _LATEST_VERSION_FILTER
) -> str:
    """Build the network's layers as CTEs. The last, ``out``, holds each sample's logits in ``x``."""
    return f"""{model_input_ctes(source)},
models AS (SELECT * FROM model_tensors WHERE {versions}),
scaled AS (
    SELECT model_version, sha256, list_transform(dense, lambda v, i:
        (v - low.weights[i]) / coalesce(nullif(high.weights[i] - low.weights[i], 0), 1)) AS x
    FROM models low JOIN models high USING (model_version), inputs
    WHERE low.tensor = 'scale_min' AND high.tensor = 'scale_max'),
{_linear_ctes("dense1", "scaled", 197, 197, "0")},
{_linear_ctes("dense2", "dense1", 197, 197, "0")},
tokens AS (
    SELECT model_version, id, weights[10 * id + 1:10 * id + 10] AS x
    FROM models, range(322) r(id) WHERE tensor = 'token_emb'),
embedded AS (
    SELECT model_version, sha256, r, x
    FROM (SELECT sha256, unnest(range(150)) AS r, unnest(seq) AS id FROM inputs) JOIN tokens USING (id)),
{_convolution_ctes("conv1", "embedded", 1, 3, 2)},
{_convolution_ctes("conv2", "conv1", 3, 6, 75)},
hidden AS (
    SELECT model_version, sha256, dense2.x || conv2.x AS x
    FROM dense2 JOIN conv2 USING (model_version, sha256)),
{_linear_ctes("out", "hidden", 257, 29, "NULL")}"""


INDEX_ENTRIES = f"""
SELECT sha256, x AS embedding, label_codes, {positive_codes("x")} AS predicted_codes, model_version
FROM out JOIN coded USING (sha256)"""

LATEST_MODEL = f"SELECT tensor, model_version, shape, weights FROM model_tensors WHERE {_LATEST_VERSION_FILTER}"

ENCODE_DENSE = f"WITH {network_ctes()} SELECT sha256, x AS encoded FROM dense2"

ENCODE_SEQUENCE = f"WITH {network_ctes()} SELECT sha256, x AS encoded FROM conv2"

SCORE_SAMPLES = f"""
WITH {network_ctes()} SELECT sha256, unnest(range(29))::INT AS label_code, unnest(x) AS logit FROM out"""

PREDICT_LABELS = f"""
WITH {network_ctes()}, {TAXONOMY_CTE}
SELECT sha256, {positive_codes("x")} AS predicted_codes,
       {names(positive_codes("x"))} AS predicted_labels
FROM out, taxonomy"""

BUILD_INDEX = f"WITH {network_ctes()}, {encoded_labels_ctes()} {INDEX_ENTRIES}"

COMPARE_MODEL_VERSIONS = f"""
WITH {network_ctes(versions="true")}, {encoded_labels_ctes()},
graded AS (
    SELECT model_version, sha256, {loss("x")} AS loss, {positive_codes("x")} AS predicted,
           {code_set("label_codes")} AS actual
    FROM out JOIN trainable USING (sha256)),
compared AS (
    SELECT *, predicted != lag(predicted) OVER (PARTITION BY sha256 ORDER BY model_version) AS changed
    FROM graded)
SELECT model_version, count(sha256) AS samples, avg(loss) AS loss,
       avg((predicted = actual)::INT) AS accuracy,
       CASE WHEN model_version > min(model_version) OVER () THEN count(*) FILTER (changed) END
           AS changed_samples
FROM (SELECT DISTINCT model_version FROM model_tensors) LEFT JOIN compared USING (model_version)
GROUP BY model_version"""

# SQL equivalent of ``promotion.compute_retention`` for the oldest and latest saved models.
RETENTION_SINCE_OLDEST_MODEL = f"""
WITH {network_ctes(versions="true")}, {encoded_labels_ctes()},
graded AS (
    SELECT model_version, sha256, stratum, {positive_codes("x")} = {code_set("label_codes")} AS is_exact
    FROM out JOIN trainable USING (sha256)),
paired AS (
    SELECT stratum, arg_min(is_exact, model_version) AS was_right, arg_max(is_exact, model_version) is_right
    FROM graded GROUP BY sha256, stratum)
SELECT stratum, count(*) AS samples, count(*) FILTER (was_right) AS right_before,
       count(*) FILTER (is_right) AS right_after, count(*) FILTER (was_right AND NOT is_right) AS forgotten,
       count(*) FILTER (is_right AND NOT was_right) AS gained
FROM paired GROUP BY stratum"""
