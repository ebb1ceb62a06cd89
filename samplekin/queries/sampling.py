"""Queries that show how the trainable samples are split, balanced, shuffled and batched."""

from pyspark.sql import DataFrame, SparkSession

from samplekin.operators import sampling, scaling
from samplekin.operators.training import training_examples
from samplekin.sources.tables import Tables


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per stratum before and after oversampling."""
    tables = Tables(spark, data_dir)
    return sampling.class_counts(_load_sample_strata(tables), tables.taxonomy)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to one of three folds, preserving label proportions."""
    return sampling.stratified_folds(_load_sample_strata(Tables(spark, data_dir)))


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample each stratum to the size of the largest."""
    balanced = sampling.oversample(_load_sample_strata(Tables(spark, data_dir)))
    return balanced.select("stratum", "slot", "sha256", "is_drawn")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's position in a reproducible random order."""
    return sampling.seeded_shuffle(_load_sample_strata(Tables(spark, data_dir))).drop(
        "group_size"
    )


def fold_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each held-out fold, build balanced, shuffled training batches from the other folds."""
    training_splits = sampling.expand_training_splits(stratified_folds(spark, data_dir))
    batches = sampling.balanced_batches(training_splits, by=["held_out_fold"])
    return batches.select("held_out_fold", "batch_no", "slot", "sha256", "stratum")


def fold_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on each training split and count the held-out fold's out-of-range values."""
    return scaling.fold_scalers(
        sampling.stratified_folds(_load_sample_strata(Tables(spark, data_dir), "dense"))
    )


def _load_sample_strata(tables: Tables, *extra_columns: str) -> DataFrame:
    examples = training_examples(tables.read("sample_features"), tables.taxonomy)
    return examples.select("sha256", "stratum", *extra_columns)
