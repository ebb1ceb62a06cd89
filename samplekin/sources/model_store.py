"""Storage for models, with one directory per version."""

import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplekin.functions.sql import constant
from samplekin.model import EpochMetrics, Model
from samplekin.model.parameters import TENSOR_NAMES
from samplekin.session import collect_bounded
from samplekin.sources.commits import Commit, CommitLog
from samplekin.taxonomy import Taxonomy

MAX_VERSIONS = 100_000

_TAXONOMY_TYPE = (
    "struct<names: array<string>, categories: array<int>, family_count: int>"
)
_HISTORY_TYPE = (
    "array<struct<epoch: int, batches: bigint, loss: double, accuracy: double>>"
)
SAVED_MODEL_SCHEMA = f"""
    model_version bigint,
    tensors array<struct<tensor: string, shape: array<int>, weights: array<double>>>,
    taxonomy {_TAXONOMY_TYPE},
    history {_HISTORY_TYPE},
    batch_log string"""
_BATCH_LOG_SCHEMA = "epoch int, batch_no bigint, loss double, accuracy double"


def list_model_versions(tensors_df: DataFrame) -> list[int]:
    """Return the versions in a ``model_version, tensor, shape, weights`` table, in ascending order."""
    rows = collect_bounded(
        tensors_df.select("model_version").distinct(), MAX_VERSIONS, "the model list"
    )
    return sorted(row.model_version for row in rows)


def newest_model(tensors_df: DataFrame) -> Model:
    """Load the model with the highest version from a tensor table."""
    rows = _known(tensors_df).orderBy(F.desc("model_version")).take(len(TENSOR_NAMES))
    if not rows:
        raise LookupError("the tensor table holds no model")
    version = rows[0].model_version
    return Model.from_tensors(
        version, (row for row in rows if row.model_version == version)
    )


def read_models(tensors_df: DataFrame, versions: Sequence[int]) -> list[Model]:
    """Load the given model versions from a tensor table."""
    selected_df = _known(tensors_df).where(F.col("model_version").isin(list(versions)))
    rows = collect_bounded(
        selected_df, len(versions) * len(TENSOR_NAMES), "the choice of models"
    )
    return [
        Model.from_tensors(v, (r for r in rows if r.model_version == v))
        for v in versions
    ]


def _known(tensors_df: DataFrame) -> DataFrame:
    return tensors_df.where(f"tensor IN {TENSOR_NAMES}")


class ModelStore:
    """Stores a model's weights, scaler, taxonomy and training history in one row so that saves are atomic.

    The batch log grows with the data, so it is written first as a separate table and referenced from that row.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = CommitLog(spark, path, SAVED_MODEL_SCHEMA)
        self._batch_logs = CommitLog(spark, f"{path}/batch_logs", _BATCH_LOG_SCHEMA)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._commits())

    def next_version(self, after: int = 0) -> int:
        """Return the next version greater than both ``after`` and every saved version."""
        return max([after, *self.versions()]) + 1

    def save(
        self, model: Model, taxonomy: Taxonomy, batch_log: DataFrame | None = None
    ) -> None:
        """Save a model under its version. Other versions are unaffected."""
        log_name = (
            None
            if batch_log is None
            else self._batch_logs.write(batch_log, uuid.uuid4().hex).name
        )
        record = {
            "model_version": model.version,
            "tensors": model.to_tensors(),
            "taxonomy": vars(taxonomy),
            "history": [epoch._asdict() for epoch in model.history],
            "batch_log": log_name,
        }
        arrow_table = pa.Table.from_pylist(
            [record], to_arrow_schema(StructType.fromDDL(SAVED_MODEL_SCHEMA))
        )
        self._folder.write(
            self._folder.spark.createDataFrame(arrow_table), f"version_{model.version}"
        )

    def copy_from(
        self, tensors_df: DataFrame, version: int, taxonomy: Taxonomy
    ) -> None:
        """Copy one version from a tensor table into the store without collecting its weights to the driver."""
        version_df = _known(tensors_df).where(f"model_version = {version:d}")
        expected_names = constant(sorted(TENSOR_NAMES), "array<string>")
        error_expr = f"raise_error('model {version:d} has missing or repeated tensors')"
        model_df = version_df.selectExpr(
            "sort_array(collect_list(struct(tensor, shape, weights))) AS found"
        ).selectExpr(
            f"{version:d}L AS model_version",
            f"if(found.tensor = {expected_names}, found, {error_expr}) AS tensors",
            f"{constant(vars(taxonomy), _TAXONOMY_TYPE)} AS taxonomy",
            f"{constant([], _HISTORY_TYPE)} AS history",
        )
        self._folder.write(model_df, f"version_{version}")

    def load(self, version: int | None = None) -> Model:
        """Load the given model version, or the latest by default."""
        row = self._read(version).first()
        history = (EpochMetrics(*epoch) for epoch in row.history)
        return Model.from_tensors(row.model_version, row.tensors, history)

    def load_taxonomy(self, version: int | None = None) -> Taxonomy:
        row = self._read(version).select("taxonomy.*").first()
        return Taxonomy.of(zip(row.names, row.categories), row.family_count)

    def tensors(self, version: int | None = None) -> DataFrame:
        """Return one model version as a tensor table."""
        return self._read(version).selectExpr("model_version", "inline(tensors)")

    def all_tensors(self) -> DataFrame:
        """Return all model versions as a single tensor table."""
        return self._folder.read().selectExpr("model_version", "inline(tensors)")

    def history(self, version: int | None = None) -> DataFrame:
        """Return a model version's training loss and accuracy per epoch."""
        return self._read(version).selectExpr("inline(history)")

    def batch_log(self, version: int | None = None) -> DataFrame:
        """Return loss and accuracy by ``epoch`` and ``batch_no``; empty if the version has no batch log."""
        log_name = self._read(version).select("batch_log").first().batch_log
        return self._batch_logs.read(
            [commit for commit in self._batch_logs.live() if commit.name == log_name]
        )

    def _commits(self) -> dict[int, Commit]:
        matches = (
            (re.fullmatch(r"version_(-?\d+)", c.name), c) for c in self._folder.live()
        )
        return {int(match[1]): commit for match, commit in matches if match}

    def _read(self, version: int | None) -> DataFrame:
        commits = self._commits()
        commit = commits.get(max(commits, default=None) if version is None else version)
        if commit is None:
            description = "model" if version is None else f"model version {version}"
            raise LookupError(f"{self._folder.root} holds no {description}")
        return self._folder.read([commit])
