"""Queries that store, train and run the classifier."""

from pyspark.sql import DataFrame, SparkSession

from samplekin.functions.logits import predicted_codes, sample_loss
from samplekin.model import Model
from samplekin.operators import scoring, upserts
from samplekin.operators.model_input import assemble_features
from samplekin.plans import learning, preprocessing, releases, search
from samplekin.queries import FIRST_REFRESH, LAST_TRAINED, RUN_TIME
from samplekin.schemas import BLOCK_COLUMNS
from samplekin.sources.model_store import newest_model
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Workspace

MAX_ACCURACY_DROP = 0.02


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all versions into the model store and return the latest model's tensors."""
    tensors = learning.import_models(Workspace.temporary(spark, data_dir))
    return tensors.select("tensor", "model_version", "shape", "weights")


def encode_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sample's static features with the latest model."""
    samples, model = _load_samples_and_model(Tables(spark, data_dir))
    return assemble_features(samples).select(
        "sha256", scoring.dense_encoding(model).alias("encoded")
    )


def encode_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sample's API call sequence with the latest model."""
    samples, model = _load_samples_and_model(Tables(spark, data_dir))
    return assemble_features(samples).select(
        "sha256", scoring.sequence_encoding(model).alias("encoded")
    )


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's logit for each sample and label."""
    scored = scoring.score(*_load_samples_and_model(Tables(spark, data_dir)))
    return scored.selectExpr(
        "sha256", "posexplode_outer(logits) AS (label_code, logit)"
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for each stored sample with the latest model."""
    tables = Tables(spark, data_dir)
    predictions = scoring.predict_labels(
        *_load_samples_and_model(tables), tables.taxonomy
    )
    return predictions.select("sha256", "predicted_codes", "predicted_labels")


def predict_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels predicted directly from stored reports, alongside the labels parsed from tags."""
    tables = Tables(spark, data_dir)
    samples = upserts.pivot_to_wide(preprocessing.report_features(tables, RUN_TIME))
    block_count = " + ".join(f"int({column} IS NOT NULL)" for column in BLOCK_COLUMNS)
    predictions = scoring.predict_labels(
        samples, newest_model(tables.read("model_tensors")), tables.taxonomy
    )
    return predictions.selectExpr(
        "sha256", "labels", f"{block_count} AS blocks_present", "predicted_labels"
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding index of the stored samples with the latest model."""
    return search.build_index(Workspace.temporary(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the current samples and count prediction changes between versions."""
    return learning.compare_model_versions(Workspace.temporary(spark, data_dir))


def compare_index_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sample's 100 nearest neighbours between the previous and latest models' indexes."""
    return search.compare_index_versions(Workspace.temporary(spark, data_dir))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from scratch and return its logits and predictions on the training set."""
    workspace = Workspace.temporary(spark, data_dir)
    model = learning.train_classifier(workspace)
    return (
        learning.load_training_examples(workspace, spread=True)
        .select("sha256", "label_codes", scoring.logits(model).alias("logits"))
        .withColumn("predicted_codes", predicted_codes("logits"))
    )


def training_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from scratch and return each batch's loss and accuracy, logged after its update step."""
    workspace = Workspace.temporary(spark, data_dir)
    return workspace.models.batch_log(
        learning.train_classifier(workspace, log_batches=True).version
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out loss and accuracy from stratified three-fold cross-validation."""
    return learning.cross_validate(Workspace.temporary(spark, data_dir))


def retrain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the latest model on the new samples and return each sample's loss before and after."""
    workspace = Workspace.temporary(spark, data_dir)
    base_model = workspace.newest_model()
    retrained_model = learning.retrain_classifier(
        workspace, LAST_TRAINED, start=base_model
    )
    scored = learning.load_training_examples(
        workspace, LAST_TRAINED, spread=True
    ).withColumns(
        {"before": scoring.logits(base_model), "after": scoring.logits(retrained_model)}
    )
    return scored.select(
        "sha256",
        "label_codes",
        sample_loss("before", "label_codes").alias("loss_before"),
        sample_loss("after", "label_codes").alias("loss_after"),
        predicted_codes("after").alias("predicted_codes"),
    )


def retraining_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the latest model on the new samples and return loss and accuracy per epoch."""
    workspace = Workspace.temporary(spark, data_dir)
    return workspace.models.history(
        learning.retrain_classifier(workspace, LAST_TRAINED).version
    )


def cross_validate_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out loss and accuracy on the new samples before and after retraining the latest model."""
    return learning.validate_retraining(
        Workspace.temporary(spark, data_dir), LAST_TRAINED
    )


def validate_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``cross_validate_retraining`` results with ``cross_validate`` column names for comparison."""
    return cross_validate_retraining(spark, data_dir).selectExpr(
        "* EXCEPT (loss_before, accuracy_before, loss_after, accuracy_after)",
        "loss_after AS loss",
        "accuracy_after AS accuracy",
        "loss_before",
        "accuracy_before",
    )


def retraining_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per stratum, older samples that become incorrect or correct after retraining on new samples."""
    return learning.measure_forgetting(
        Workspace.temporary(spark, data_dir), LAST_TRAINED
    )


def refresh_model_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update log, retrain the model and return the published index."""
    workspace = Workspace.temporary(spark, data_dir)
    return workspace.served_index(releases.refresh(workspace, LAST_TRAINED))


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out metrics of two releases: one for the first week's updates, one for the rest."""
    workspace = Workspace.temporary(spark, data_dir)
    for name, updates in _split_update_log(workspace.tables).items():
        releases.refresh_with(
            workspace, updates, LAST_TRAINED, carry_over=False, delivery=name
        )
    return releases.release_history(workspace)


def gated_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model promotion decisions for two refreshes, allowing an accuracy drop of at most two points."""
    workspace = Workspace.temporary(spark, data_dir)
    for name, updates in _split_update_log(workspace.tables).items():
        releases.refresh_with(
            workspace, updates, LAST_TRAINED, delivery=name, max_drop=MAX_ACCURACY_DROP
        )
    return releases.release_decisions(workspace)


def bootstrap_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial model from stored reports alone and use it to answer the relationship requests."""
    return releases.bootstrap(Workspace.temporary(spark, data_dir), RUN_TIME).drop(
        "node_limit"
    )


def _split_update_log(tables: Tables) -> dict[str, DataFrame]:
    updates = tables.read("service_features")
    is_early = f"unix_seconds(arrived_at) < {FIRST_REFRESH}"
    return {
        "early": updates.filter(is_early),
        "late": updates.filter(f"({is_early}) IS NOT TRUE"),
    }


def _load_samples_and_model(tables: Tables) -> tuple[DataFrame, Model]:
    return tables.read_spread("sample_features"), newest_model(
        tables.read("model_tensors")
    )
