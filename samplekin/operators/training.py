"""Training, retraining and cross-validating the classifier."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.model import Model
from samplekin.operators import metrics, sampling, scoring
from samplekin.operators.mixing import TrainingSettings, train_side_by_side
from samplekin.operators.model_input import assemble_features, encode_labels
from samplekin.operators.scaling import fit_fold_scalers, fit_minmax, to_scaler
from samplekin.session import materialize
from samplekin.taxonomy import Taxonomy

DEFAULT_SETTINGS = TrainingSettings()


def training_examples(samples_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Convert trainable wide rows to the examples this module expects, leaving ``dense`` unscaled."""
    features_df = assemble_features(encode_labels(samples_df, taxonomy))
    return features_df.select(
        "sha256", "label_codes", "stratum", "target", "seq", "dense"
    )


def train(
    examples_df: DataFrame,
    label_count: int,
    version: int,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    log_dir: str | None = None,
) -> Model:
    """Fit a scaler, initialize a new model and train it with ``retrain``."""
    initial_model = Model.untrained(
        version, to_scaler(fit_minmax(examples_df)), label_count, settings.seed
    )
    return retrain(examples_df, initial_model, version, settings, log_dir)


def retrain(
    examples_df: DataFrame,
    model: Model,
    version: int,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    log_dir: str | None = None,
) -> Model:
    """Fine-tune all layers, keeping the model's scaler. Per-batch metrics are written to ``log_dir``."""
    assignments_df = examples_df.selectExpr("0 AS run", "sha256", "stratum")
    initial_model = replace(model, version=version, history=())
    return train_side_by_side(
        examples_df, assignments_df, {0: initial_model}, settings, log_dir
    )[0]


def batched_samples(
    examples_df: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``sha256`` of the examples that ``retrain`` trains on, i.e. those in a full batch."""
    assignments_df = examples_df.selectExpr("0 AS run", "sha256", "stratum")
    return sampling.batched_ids(assignments_df, settings.batch_size, by=["run"])


def held_out_logits(
    folds_df: DataFrame, initial_models: Mapping[int, Model], settings: TrainingSettings
) -> DataFrame:
    """Add out-of-fold ``logits``, scoring each ``fold`` with a model trained on the other folds.

    ``initial_models`` is keyed by fold. Folds without an initial model produce no rows.
    """
    return _score_folds(
        folds_df,
        train_side_by_side(
            folds_df,
            _training_splits(folds_df, initial_models),
            initial_models,
            settings,
        ),
    )


def cross_validate(
    examples_df: DataFrame,
    label_count: int,
    num_folds: int = sampling.FOLDS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the train and test sizes and held-out ``loss`` and ``accuracy`` for each stratified fold.

    Each model is trained from scratch with its own scaler. Metrics are null if either split is empty.
    """
    folds_df = sampling.stratified_folds(examples_df, num_folds)
    initial_models = {
        fold: Model.untrained(fold, scaler, label_count, settings.seed)
        for fold, scaler in fit_fold_scalers(folds_df, num_folds).items()
    }
    metrics_df = _fold_metrics(held_out_logits(folds_df, initial_models, settings))
    return sampling.fold_sizes(folds_df, num_folds).join(metrics_df, "fold", "left")


def cross_validate_retraining(
    examples_df: DataFrame,
    model: Model,
    num_folds: int = sampling.FOLDS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each stratified fold's sizes, and its loss and accuracy before and after retraining on the rest.

    Every fold starts from ``model`` and keeps its scaler. An empty fold has null metrics. If the
    training split is smaller than one batch, no training occurs and the metrics are unchanged.
    """
    folds_df = sampling.stratified_folds(examples_df, num_folds)
    initial_models = dict.fromkeys(range(num_folds), model)
    return _compare_fold_metrics(
        folds_df,
        model,
        held_out_logits(folds_df, initial_models, settings),
        num_folds,
        settings,
    )


def retrain_and_validate(
    examples_df: DataFrame,
    model: Model,
    version: int,
    num_folds: int = sampling.FOLDS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> tuple[Model, DataFrame]:
    """Return the same model as ``retrain``, plus held-out metrics as in ``cross_validate_retraining``.

    The fold models train concurrently in the same jobs, so validation uses more cores but no extra rounds.
    """
    folds_df = materialize(sampling.stratified_folds(examples_df, num_folds))
    splits_df = _training_splits(folds_df, range(num_folds)).withColumn(
        "run", F.col("run") + 1
    )
    assignments_df = folds_df.selectExpr("0 AS run", "sha256", "stratum").unionByName(
        splits_df
    )
    initial_models = dict.fromkeys(
        range(num_folds + 1), replace(model, version=version, history=())
    )
    retrained_model, *fold_models = train_side_by_side(
        folds_df, assignments_df, initial_models, settings
    ).values()
    scored_df = _score_folds(folds_df, dict(enumerate(fold_models)))
    return retrained_model, _compare_fold_metrics(
        folds_df, model, scored_df, num_folds, settings
    )


def _training_splits(folds_df: DataFrame, fold_ids: Collection[int]) -> DataFrame:
    """Return ``sha256, stratum, run``, with one training run per fold that contains all the other folds."""
    splits_df = sampling.expand_training_splits(
        folds_df.select("sha256", "stratum", "fold"), max(fold_ids, default=0) + 1
    )
    return splits_df.withColumnRenamed("held_out_fold", "run").filter(
        F.col("run").isin(list(fold_ids))
    )


def _score_folds(folds_df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    scored_df = folds_df.limit(0).selectExpr(
        "*", "CAST(NULL AS array<double>) AS logits"
    )
    for fold, model in models.items():
        held_out_df = folds_df.filter(f"fold = {fold}")
        scored_df = scored_df.unionByName(
            held_out_df.withColumn("logits", scoring.logits(model))
        )
    return scored_df


def _compare_fold_metrics(
    folds_df: DataFrame,
    model: Model,
    scored_df: DataFrame,
    num_folds: int,
    settings: TrainingSettings,
) -> DataFrame:
    before_df = _fold_metrics(
        folds_df.withColumn("logits", scoring.logits(model)), "_before"
    )
    after_df = _fold_metrics(scored_df, "_after")
    comparison_df = (
        sampling.fold_sizes(folds_df, num_folds)
        .join(before_df, "fold", "left")
        .join(after_df, "fold", "left")
    )
    # Reuse loss_before for untrained folds: two means of the same losses may differ by floating-point error.
    is_untrained = f"train_rows < {settings.batch_size}"
    return comparison_df.withColumn(
        "loss_after", F.expr(f"if({is_untrained}, loss_before, loss_after)")
    )


def _fold_metrics(scored_df: DataFrame, suffix: str = "") -> DataFrame:
    metrics_df = metrics.grade(scored_df).groupBy("fold").agg(*metrics.quality())
    return metrics_df.selectExpr(
        "fold", f"loss AS loss{suffix}", f"accuracy AS accuracy{suffix}"
    )
