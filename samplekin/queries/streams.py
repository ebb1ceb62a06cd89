"""Queries that run a stream over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from samplekin.queries import RUN_TIME
from samplekin.sources.workspace import Workspace
from samplekin.streaming import features, requests


def stream_report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the report stream and return the long-format feature table."""
    workspace = Workspace.temporary(spark, data_dir)
    features.report_feed(workspace, RUN_TIME).awaitTermination()
    return workspace.feature_log.read()


def training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feature update stream and return the wide-format feature table."""
    workspace = Workspace.temporary(spark, data_dir)
    features.training_feed(workspace).awaitTermination()
    return workspace.features.read()


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feature update stream to the latest model's index and return the updated index."""
    workspace = Workspace.temporary(spark, data_dir)
    model = workspace.newest_model()
    features.index_feed(workspace, model=model).awaitTermination()
    return workspace.indexes.load(model.version)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per stratum in the feature update stream, using each sample's latest labels."""
    workspace = Workspace.temporary(spark, data_dir)
    features.class_count_feed(workspace).awaitTermination()
    return features.current_class_counts(workspace)


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the prediction request stream and return the responses."""
    workspace = Workspace.temporary(spark, data_dir)
    requests.prediction_feed(workspace).awaitTermination()
    return requests.predictions(workspace).read().drop("model_version")


def stream_relationship_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the relationship request stream and return the responses."""
    workspace = Workspace.temporary(spark, data_dir)
    requests.relationship_feed(workspace).awaitTermination()
    return (
        requests.relationships(workspace)
        .read()
        .drop("query_sha256", "node_limit", "model_version")
    )
