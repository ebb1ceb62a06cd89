"""Job state and outputs persisted between runs under a single root directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplekin.model import Model
from samplekin.operators.promotion import AccuracyComparison
from samplekin.session import scratch_folder
from samplekin.sources.backlog import Backlog
from samplekin.sources.commits import CommitLog
from samplekin.sources.feature_store import FEATURE_LOG_SCHEMA, FeatureTable
from samplekin.sources.index_store import IndexStore
from samplekin.sources.model_store import ModelStore, newest_model
from samplekin.sources.release_log import Release, ReleaseLog
from samplekin.sources.staging import StagingArea
from samplekin.sources.tables import Tables
from samplekin.taxonomy import Taxonomy


@dataclass(frozen=True)
class Workspace:
    """The input ``tables``, plus a directory ``<root>/<name>`` for each job output.

    ``locations`` overrides the location of individual outputs. Jobs use the workspace's model and
    index if they exist, falling back to the input tables ``model_tensors`` and ``embedding_index``.
    Features are stored as an overlay on the input table ``sample_features`` until a job merges that
    table in or rebuilds the features from the reports.
    """

    tables: Tables
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Create an empty workspace over the Parquet tables in ``data_dir``, scoped to this application."""
        return cls(Tables(spark, data_dir), scratch_folder(spark))

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def path(self, name: str) -> str:
        return self.locations.get(name) or f"{str(self.root).rstrip('/')}/{name}"

    def folder(
        self, name: str, schema: str | StructType | None, format: str = "parquet"
    ) -> CommitLog:
        return CommitLog(self.spark, self.path(name), schema, format)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the output ``name`` with ``df`` and read it back."""
        return self.folder(name, df.schema).replace(df)

    def load(self, name: str) -> DataFrame:
        """Read a Parquet output previously written by a job."""
        return self.folder(name, None).read()

    @property
    def staging(self) -> StagingArea:
        return StagingArea(self.spark, self.path("staging"))

    @property
    def feature_log(self) -> CommitLog:
        return self.folder("feature_log", FEATURE_LOG_SCHEMA)

    @property
    def features(self) -> FeatureTable:
        return FeatureTable(self.spark, self.path("features"))

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    @property
    def indexes(self) -> IndexStore:
        return IndexStore(self.spark, self.path("indexes"))

    @property
    def releases(self) -> ReleaseLog:
        return ReleaseLog(self.spark, self.path("releases"))

    def backlog(self, model_version: int) -> Backlog:
        return Backlog(self.spark, f"{self.path('backlog')}/version_{model_version}")

    def release(self) -> Release | None:
        """Return the currently served release, or None if none has been published."""
        return self.releases.latest()

    def publish(
        self,
        release: Release,
        holdout_metrics_df: DataFrame | None = None,
        comparison: AccuracyComparison = AccuracyComparison(),
    ) -> None:
        """Start serving a saved model and its saved index, and record the release's metrics."""
        version = release.model_version
        indexed_samples = (
            self.indexes.count(version) if self.indexes.revision(version) else 0
        )
        self.releases.add(release, indexed_samples, holdout_metrics_df, comparison)

    def current_features(self, spread: bool = False) -> DataFrame:
        """Return the wide feature table. Set ``spread`` to distribute it across all cores for scoring."""
        if not self.features.revision():
            return (self.tables.read_spread if spread else self.tables.read)(
                "sample_features"
            )
        return self.features.read(base=self.feature_base())

    def feature_base(self) -> DataFrame | None:
        """Return the input table ``sample_features`` if it exists and ``features`` is an overlay on it."""
        if self.features.is_overlay() and self.tables.exists("sample_features"):
            return self.tables.read("sample_features")
        return None

    def current_tensors(self) -> DataFrame:
        """Return all model versions as a single tensor table."""
        if self.models.versions():
            return self.models.all_tensors()
        return self.tables.read("model_tensors")

    def newest_model(self) -> Model:
        """Load the highest model version, whether or not it is being served."""
        if self.models.versions():
            return self.models.load()
        return newest_model(self.tables.read("model_tensors"))

    def served_model(self, release: Release | None) -> Model:
        """Load the release's model, or the latest model in the input table if ``release`` is None."""
        if release:
            return self.models.load(release.model_version)
        return newest_model(self.tables.read("model_tensors"))

    def served_taxonomy(self, release: Release | None) -> Taxonomy:
        """Load the taxonomy saved with the release's model, or the input taxonomy if ``release`` is None."""
        return (
            self.models.load_taxonomy(release.model_version)
            if release
            else self.tables.taxonomy
        )

    def served_index(self, release: Release | None) -> DataFrame:
        """Load the release's index, or the input table ``embedding_index`` if ``release`` is None."""
        if release:
            return self.indexes.load(release.model_version)
        return self.tables.read("embedding_index")
