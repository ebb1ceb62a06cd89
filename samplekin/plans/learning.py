"""Jobs that prepare training data, and train, evaluate and store models."""

from functools import reduce

from pyspark.sql import DataFrame

from samplekin.model import Model
from samplekin.operators import metrics, model_input, promotion, scaling, training
from samplekin.operators.deltas import filter_after_checkpoint
from samplekin.operators.mixing import BATCH_LOG
from samplekin.operators.sampling import FOLDS
from samplekin.operators.training import DEFAULT_SETTINGS, TrainingSettings
from samplekin.session import scratch_folder
from samplekin.sources.model_store import list_model_versions, read_models
from samplekin.sources.workspace import Workspace

# Maximum number of models held in memory, or in one query plan, at a time.
MAX_CONCURRENT_MODELS = 16


def load_training_examples(
    workspace: Workspace, since: int | None = None, spread: bool = False
) -> DataFrame:
    """Load training examples from the current features, optionally only those written after ``since``."""
    samples = workspace.current_features(spread)
    selected = samples if since is None else filter_after_checkpoint(samples, since)
    return training.training_examples(selected, workspace.tables.taxonomy)


def prepare_model_input(workspace: Workspace) -> DataFrame:
    """Write the scaled training rows to ``model_input``, and the fitted ranges to ``scaler``."""
    examples = load_training_examples(workspace).select(
        "sha256", "seq", "dense", "stratum", "target"
    )
    scaler = scaling.to_scaler(workspace.save("scaler", scaling.fit_minmax(examples)))
    return workspace.save("model_input", model_input.apply_minmax(examples, scaler))


def train_classifier(
    workspace: Workspace,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    log_batches: bool = False,
) -> Model:
    """Train from scratch on all labelled samples, and save the next version in ``models``.

    With ``log_batches``, also compute and save each batch's metrics after its training step.
    """
    label_count = len(workspace.tables.taxonomy)
    version = workspace.models.next_version()
    log_folder = scratch_folder(workspace.spark) if log_batches else None
    model = training.train(
        load_training_examples(workspace), label_count, version, settings, log_folder
    )
    return _save_model(workspace, model, log_folder)


def retrain_classifier(
    workspace: Workspace,
    since: int,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    start: Model | None = None,
    log_batches: bool = False,
) -> Model:
    """Fine-tune ``start`` or the latest model on samples written after ``since``, and save the next version."""
    start = start or workspace.newest_model()
    version = workspace.models.next_version(after=start.version)
    log_folder = scratch_folder(workspace.spark) if log_batches else None
    model = training.retrain(
        load_training_examples(workspace, since), start, version, settings, log_folder
    )
    return _save_model(workspace, model, log_folder)


def cross_validate(
    workspace: Workspace,
    folds: int = FOLDS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate a model trained from scratch, and write the metrics to ``evaluation``."""
    cv_metrics = training.cross_validate(
        load_training_examples(workspace),
        len(workspace.tables.taxonomy),
        folds,
        settings,
    )
    return workspace.save("evaluation", cv_metrics)


def validate_retraining(
    workspace: Workspace,
    since: int,
    folds: int = FOLDS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the held-out improvement from retraining on the samples written after ``since``.

    Each fold is evaluated with the latest model, before and after fine-tuning it on the other
    folds. The metrics are written to ``retraining_evaluation``, and no model is saved.
    """
    examples = load_training_examples(workspace, since)
    model = workspace.newest_model()
    cv_metrics = training.cross_validate_retraining(examples, model, folds, settings)
    return workspace.save("retraining_evaluation", cv_metrics)


def measure_forgetting(
    workspace: Workspace, since: int, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure per-stratum forgetting of earlier samples after retraining on those written after ``since``.

    The counts are written to ``retention``, and no model is saved.
    """
    base_model = workspace.newest_model()
    retrained_model = training.retrain(
        load_training_examples(workspace, since),
        base_model,
        base_model.version,
        settings,
    )
    earlier_samples = workspace.current_features(spread=True).filter(
        f"written_at <= {since:d}"
    )
    examples = training.training_examples(earlier_samples, workspace.tables.taxonomy)
    return workspace.save(
        "retention", promotion.compute_retention(examples, base_model, retrained_model)
    )


def import_models(workspace: Workspace) -> DataFrame:
    """Copy every version in ``model_tensors`` to ``models``, and return the latest version's tensors."""
    tensors = workspace.tables.read("model_tensors")
    for version in list_model_versions(tensors):
        workspace.models.copy_from(tensors, version, workspace.tables.taxonomy)
    return workspace.models.tensors()


def compare_model_versions(
    workspace: Workspace, models_at_once: int = MAX_CONCURRENT_MODELS
) -> DataFrame:
    """Evaluate every model version on the current samples, comparing each with the previous version."""
    tensors = workspace.current_tensors()
    examples = load_training_examples(workspace, spread=True)
    versions = list_model_versions(tensors)
    comparisons = []
    for start in range(0, len(versions), models_at_once):
        models = read_models(
            tensors, versions[max(start - 1, 0) : start + models_at_once]
        )
        comparisons.append(
            metrics.compare_models(examples, models).filter(
                f"model_version >= {versions[start]}"
            )
        )
    return reduce(DataFrame.unionByName, comparisons)


def _save_model(workspace: Workspace, model: Model, log_folder: str | None) -> Model:
    batch_log = None
    if log_folder:
        batch_log = (
            workspace.spark.read.schema(BATCH_LOG).parquet(log_folder).drop("run")
        )
    workspace.models.save(model, workspace.tables.taxonomy, batch_log)
    return workspace.models.load(model.version)
