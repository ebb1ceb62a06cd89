"""Upsert per-service feature updates into one row per sample.

Each column keeps its latest non-null value (last write wins), with ties going to the greatest array.
This is a ``max`` aggregation, so Spark partially aggregates hot keys before the shuffle, and the
merge is order-independent and idempotent. To preserve these properties across merges, *stamped*
rows store a separate write timestamp for each value column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.operators.reports import filter_service
from samplekin.schemas import BLOCK_COLUMNS, BLOCKS, FEATURE_SERVICES, TABLES

_VALUE_COLUMNS = (*BLOCK_COLUMNS, "labels")
TIMESTAMPED_SCHEMA = ", ".join(
    [TABLES["sample_features"], *(f"{name}_at bigint" for name in _VALUE_COLUMNS)]
)


def upsert_sample_features(current_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the long-format ``updates`` into the wide table ``current_df``."""
    return drop_column_timestamps(
        merge(stamp_samples(current_df).unionByName(stamp_updates(updates)))
    )


def pivot_to_wide(updates: DataFrame) -> DataFrame:
    """Pivot the long-format ``updates`` to one wide row per sample."""
    return drop_column_timestamps(merge(stamp_updates(updates)))


def unpivot_to_long(samples: DataFrame) -> DataFrame:
    """Unpivot each wide row to one row per service, including null feature blocks."""
    block_structs = (
        f"struct('{block.service}', CAST({block.column} AS array<double>) AS col2)"
        for block in BLOCKS
    )
    unpivot_expr = (
        f"inline(array({', '.join(block_structs)})) AS (service_name, features)"
    )
    return samples.selectExpr(
        "sha256", unpivot_expr, *samples.drop("sha256", *BLOCK_COLUMNS).columns
    )


def stamp_samples(samples: DataFrame) -> DataFrame:
    """Add per-column timestamps to wide rows, each set to the row's ``written_at``."""
    timestamp_exprs = (f"written_at AS {name}_at" for name in _VALUE_COLUMNS)
    return samples.selectExpr("sha256", *_VALUE_COLUMNS, "written_at", *timestamp_exprs)


def stamp_updates(updates: DataFrame) -> DataFrame:
    """Convert long rows to timestamped wide rows with one feature block each, ignoring non-feature services."""
    block_exprs = (
        f"CAST(if(service_name = '{block.service}', features, NULL) AS array<{block.element}>) {block.column}"
        for block in BLOCKS
    )
    feature_updates_df = filter_service(updates, *FEATURE_SERVICES)
    return stamp_samples(
        feature_updates_df.selectExpr("sha256", *block_exprs, "labels", "written_at")
    )


def merge(stamped: DataFrame) -> DataFrame:
    """Merge timestamped rows into one per sample, keeping each column's latest non-null value."""
    latest_value_exprs = (
        F.expr(
            f"max(if({name} IS NULL, NULL, struct({name}_at, {name}))) AS last_{name}"
        )
        for name in _VALUE_COLUMNS
    )
    merged_df = stamped.groupBy("sha256").agg(
        F.expr("max(written_at) AS written_at"), *latest_value_exprs
    )
    return merged_df.selectExpr(
        "sha256", "written_at", *(f"last_{name}.*" for name in _VALUE_COLUMNS)
    )


def drop_column_timestamps(stamped: DataFrame) -> DataFrame:
    return stamped.selectExpr("sha256", *_VALUE_COLUMNS, "written_at")


def latest_service_features(log: DataFrame) -> DataFrame:
    """Return the latest long-format row for each sample and service, preserving its null values."""
    latest_row_expr = F.expr("max(struct(written_at, features, labels)) AS newest")
    return (
        log.groupBy("sha256", "service_name")
        .agg(latest_row_expr)
        .select(
            "sha256",
            "service_name",
            "newest.features",
            "newest.labels",
            "newest.written_at",
        )
    )
