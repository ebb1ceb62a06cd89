"""Prepare model inputs from wide feature rows: label encoding, fixed-width blocks and scaling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.functions import labels
from samplekin.functions.blocks import (
    assemble_dense_features,
    resize_block,
    parse_block,
    min_max_scale,
)
from samplekin.model import Scaler
from samplekin.schemas import BLOCKS, CUCKOO
from samplekin.taxonomy import Taxonomy


def is_trainable(taxonomy: Taxonomy) -> Column:
    """Return whether a sample has labels and all of them are known families. Never null."""
    return F.expr(
        "coalesce(array_size(labels), 0) > 0"
    ) & labels.all_labels_are_families("labels", taxonomy)


def drop_unknown_labels(samples: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Drop samples with any label that is not a known family. Unlabelled samples are kept."""
    return samples.filter(labels.all_labels_are_families("labels", taxonomy))


def with_label_codes(samples: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``label_codes``: the family codes, plus the category code for single-family samples."""
    encoded_df = samples.withColumn(
        "label_codes", labels.encode_families("labels", taxonomy)
    )
    return encoded_df.withColumn(
        "label_codes", labels.append_category("label_codes", taxonomy)
    )


def encode_labels(samples: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Filter to trainable samples and add ``label_codes``, ``stratum`` and a multi-hot ``target``."""
    return with_label_codes(
        samples.filter(is_trainable(taxonomy)), taxonomy
    ).withColumns(
        {
            "stratum": labels.stratum_key("label_codes", taxonomy),
            "target": labels.encode_multi_hot("label_codes", len(taxonomy)),
        }
    )


def fill_missing_blocks(samples: DataFrame) -> DataFrame:
    """Pad or truncate each of the four feature blocks to its fixed width, zero-filling missing blocks."""
    return samples.withColumns({block.column: resize_block(block) for block in BLOCKS})


def assemble_features(samples: DataFrame) -> DataFrame:
    """Add the model's two inputs: the call ids ``seq`` and the unscaled ``dense`` values."""
    return samples.withColumns(
        {"seq": resize_block(CUCKOO), "dense": assemble_dense_features()}
    )


def apply_minmax(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Apply min-max scaling to the ``dense`` column."""
    return df.withColumn("dense", min_max_scale("dense", scaler))


def parse_predict_requests(requests: DataFrame) -> DataFrame:
    """Parse text blocks into ``request_id, is_valid, seq, dense``. Any invalid value nulls both arrays."""
    parsed_df = requests.withColumns(
        {block.column: parse_block(block) for block in BLOCKS}
    )
    is_valid = "NOT exists(seq, x -> x IS NULL) AND NOT exists(dense, x -> x IS NULL) AS is_valid"
    return (
        assemble_features(parsed_df)
        .selectExpr("request_id", is_valid, "seq", "dense")
        .selectExpr(
            "request_id",
            "is_valid",
            *(f"if(is_valid, {c}, NULL) {c}" for c in ("seq", "dense")),
        )
    )


def block_coverage(samples: DataFrame) -> DataFrame:
    """Count the samples that need zero-filling, padding or truncation for each feature block."""

    def build_counts_expr(block) -> str:
        length = f"coalesce(array_size({block.column}), 0)"
        is_all_zero = f"array_min({block.column}) = 0 AND array_max({block.column}) = 0"
        return f"""named_struct(
            'block_name', '{block.name}',
            'missing_rows', count_if({length} = 0),
            'short_rows', count_if({length} > 0 AND {length} < {block.width}),
            'exact_rows', count_if({length} = {block.width}),
            'long_rows', count_if({length} > {block.width}),
            'all_zero_rows', count_if({is_all_zero}),
            'values_cut', coalesce(sum(greatest({length} - {block.width}, 0)), 0))"""

    totals = samples.selectExpr(
        f"array({', '.join(map(build_counts_expr, BLOCKS))}) AS blocks"
    )
    return totals.selectExpr("inline(blocks)")


def summarize_unknown_labels(samples: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """For each non-family label, count the samples it excludes and those where it is the sole cause."""
    return (
        samples.select(labels.get_non_family_labels("labels", taxonomy).alias("strays"))
        .selectExpr("explode_outer(strays) AS label", "size(strays) = 1 AS alone")
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.expr("count(*) AS samples"), F.expr("count_if(alone) AS sole_cause"))
    )
