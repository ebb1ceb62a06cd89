"""Queries that maintain the feature store and turn it into model input."""

from pyspark.sql import DataFrame, SparkSession

from samplekin import files
from samplekin.operators import deltas, model_input, scaling, upserts
from samplekin.operators.changes import (
    LONG_LAYOUT,
    WIDE_LAYOUT,
    TableLayout,
    find_discrepancies,
)
from samplekin.plans import learning, preprocessing, publishing
from samplekin.queries import LAST_TRAINED, RUN_TIME
from samplekin.schemas import BLOCK_COLUMNS
from samplekin.sources.destinations import Destination
from samplekin.sources.model_store import newest_model
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Workspace


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after merging in the features of all stored reports."""
    return preprocessing.build_feature_store(
        Workspace.temporary(spark, data_dir), RUN_TIME
    )


def upsert_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after merging in the update log."""
    return preprocessing.merge_updates(Workspace.temporary(spark, data_dir))


def latest_service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the update log to the latest row per sample and service."""
    return preprocessing.compact_feature_log(Workspace.temporary(spark, data_dir))


def publish_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the update log twice, and read both published tables back as plain Parquet."""
    workspace = Workspace.temporary(spark, data_dir)
    long = Destination(workspace.path("long"))
    wide = Destination(workspace.path("wide"))
    publishing.publish_features(workspace, long, wide)
    publishing.publish_features(workspace, long, wide, adopt=False)
    return _union_destinations(
        spark.read.parquet(long.name), spark.read.parquet(wide.name)
    )


def deliver_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the update log in daily batches, and return all rows sent to the long and wide destinations."""
    workspace = Workspace.temporary(spark, data_dir)
    long = Destination(workspace.path("long"))
    wide = Destination(workspace.path("wide"))
    sinks = publishing.create_upsert_sinks(workspace, long, wide, traced=True)
    for day, updates in deltas.iter_daily_batches(
        workspace.tables.read("service_features")
    ):
        publishing.deliver(updates, sinks, str(day))

    def read_delivered(destination: Destination, layout: TableLayout) -> DataFrame:
        schema = f"{layout.schema}, delivery string, is_new boolean"
        paths = [destination.name] if files.exists(spark, destination.name) else []
        return spark.read.load(paths, destination.format, schema)

    return _union_destinations(
        read_delivered(long, LONG_LAYOUT), read_delivered(wide, WIDE_LAYOUT)
    ).selectExpr(
        "try_cast(delivery AS date) AS delivery_day",
        *(
            "destination",
            "sha256",
            "service_name",
            "is_new",
            "features",
            "labels",
            "written_at",
        ),
    )


def outdated_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples missing or stale in the wide table relative to the update log, and the affected columns."""
    read = Tables(spark, data_dir).read
    expected_df = upserts.upsert_sample_features(
        read("sample_features"), read("service_features")
    )
    return find_discrepancies(read("sample_features"), expected_df, WIDE_LAYOUT).drop(
        "copies"
    )


def export_training_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide rows written since the last training run, with the next checkpoint."""
    workspace = Workspace.temporary(spark, data_dir)
    preprocessing.export_checkpoint(workspace).set(written_at=LAST_TRAINED)
    return preprocessing.export_training_delta(workspace)


def advance_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the update log rows that daily timestamp-based fetches deliver and miss."""
    return deltas.summarize_daily_fetches(
        Tables(spark, data_dir).read("service_features")
    )


def block_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in which each feature block is missing, too short, the expected width or too long."""
    return model_input.block_coverage(Tables(spark, data_dir).read("sample_features"))


def fill_missing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample's four feature blocks, unscaled, at the widths the model expects."""
    filled = model_input.fill_missing_blocks(
        Tables(spark, data_dir).read("sample_features")
    )
    return filled.select("sha256", *BLOCK_COLUMNS)


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels outside the taxonomy, and how many samples each excludes from training."""
    tables = Tables(spark, data_dir)
    return model_input.summarize_unknown_labels(
        tables.read("sample_features"), tables.taxonomy
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label codes, stratum and multi-hot target of every trainable sample."""
    tables = Tables(spark, data_dir)
    encoded = model_input.encode_labels(tables.read("sample_features"), tables.taxonomy)
    return encoded.select("sha256", "label_codes", "stratum", "target")


def fit_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each dense feature over the trainable samples."""
    tables = Tables(spark, data_dir)
    trainable = tables.read("sample_features").filter(
        model_input.is_trainable(tables.taxonomy)
    )
    return scaling.fit_minmax(model_input.assemble_features(trainable))


def apply_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every sample's dense features with the latest model's scaler."""
    read = Tables(spark, data_dir).read
    features_df = model_input.assemble_features(read("sample_features")).select(
        "sha256", "dense"
    )
    return model_input.apply_minmax(
        features_df, newest_model(read("model_tensors")).scaler
    )


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where current features fall outside the range of the latest model's scaler."""
    read = Tables(spark, data_dir).read
    features_df = model_input.assemble_features(read("sample_features"))
    return scaling.scaler_drift(features_df, newest_model(read("model_tensors")).scaler)


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows with call ids, scaled dense features, stratum and target."""
    return learning.prepare_model_input(Workspace.temporary(spark, data_dir))


def parse_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prediction requests, and parse them into validated, fixed-width numeric vectors."""
    requests = Tables(spark, data_dir).read("predict_requests").drop("sent_at")
    return model_input.parse_predict_requests(requests.distinct())


def _union_destinations(long_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Union both tables, unpivoting the wide one to one row per feature block."""
    unpivoted_df = upserts.unpivot_to_long(wide_df).selectExpr(
        "'wide' AS destination", "*"
    )
    return long_df.selectExpr("'long' AS destination", "*").unionByName(unpivoted_df)
