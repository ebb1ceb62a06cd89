"""Storage for embedding indexes, with one directory per model version."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin.sources.commits import CHANGES, FULL_SNAPSHOT, Commit, CommitLog
from samplekin.sources.id_ranges import SKIPPABLE, SampleLookup
from samplekin.sources.merged_table import MAX_DELTAS

_STORAGE_SCHEMA = (
    "sha256 string, embedding array<double>, label_codes array<int>, predicted_codes array<int>, "
    "model_version bigint, revision bigint"
)
_INDEX_COLUMNS = (
    "sha256",
    "embedding",
    "label_codes",
    "predicted_codes",
    "model_version",
)


class IndexState(NamedTuple):
    """An index's latest snapshot (``saved``), the snapshot's unique ``name``, and subsequent ``changes``.

    ``changes`` has one row per updated sample. A null embedding is a tombstone for a deleted sample.
    """

    name: str
    saved: DataFrame
    changes: DataFrame | None = None

    def rows(self) -> DataFrame:
        if self.changes is None:
            return self.saved
        unchanged_df = self.saved.join(self.changes, "sha256", "left_anti")
        return unchanged_df.unionByName(self.changes.filter("embedding IS NOT NULL"))


class IndexStore:
    """Stores each index as a full snapshot plus deltas that are merged on read."""

    def __init__(
        self, spark: SparkSession, path: str, max_deltas: int = MAX_DELTAS
    ) -> None:
        self._spark = spark
        self._path = path
        self._max_deltas = max_deltas

    def save(self, index_df: DataFrame, version: int) -> None:
        """Replace this version's index. Other versions are unaffected."""
        self._folder(version).write(index_df)

    def update(self, ids_df: DataFrame, entries_df: DataFrame, version: int) -> None:
        """Upsert entries for the samples in ``ids_df``, deleting those with no entry. IDs must be distinct."""
        commit_log = self._folder(version)
        revision = commit_log.revision() + 1
        delta_df = ids_df.join(entries_df.hint("merge"), "sha256", "left")
        commit_log.write(
            delta_df.selectExpr("*", f"{revision}L AS revision"), f"delta-{revision}"
        )
        if len(changes := commit_log.changes()) > self._max_deltas:
            if commit_log.is_worth_rewriting():
                self.save(self.load(version), version)
            else:
                commit_log.write(_get_latest_entries(commit_log.read(changes)), CHANGES)

    def load(self, version: int) -> DataFrame:
        """Load this version's index with all updates applied."""
        return self.state(version).rows()

    def state(self, version: int) -> IndexState:
        commit_log, (snapshot, *deltas) = self._folder(version), self._commits(version)
        changes_df = (
            _get_latest_entries(commit_log.read(deltas)).select(*_INDEX_COLUMNS)
            if deltas
            else None
        )
        snapshot_df = commit_log.read([snapshot]).select(*_INDEX_COLUMNS)
        return IndexState(
            f"version_{version}_{snapshot.number}", snapshot_df, changes_df
        )

    def count(self, version: int) -> int:
        """Count this version's indexed samples. Only updated rows are read; Parquet footers supply the rest."""
        _, snapshot_df, changes_df = self.state(version)
        if changes_df is None:
            return snapshot_df.count()
        replaced_df = SampleLookup(changes_df).in_writes(
            self._folder(version), self._commits(version)[:1]
        )
        return (
            snapshot_df.count()
            - replaced_df.count()
            + changes_df.filter("embedding IS NOT NULL").count()
        )

    def revision(self, version: int) -> int:
        """Return this version's index revision, which increases with every change, or 0 if it has no index."""
        return self._folder(version).revision()

    def _commits(self, version: int) -> list[Commit]:
        commits = self._folder(version).live()
        if not commits or commits[0].name != FULL_SNAPSHOT:
            raise LookupError(
                f"{self._path} holds no index for model version {version}"
            )
        return commits

    def _folder(self, version: int) -> CommitLog:
        return CommitLog(
            self._spark,
            f"{self._path}/version_{version}",
            _STORAGE_SCHEMA,
            options=SKIPPABLE,
        )


def _get_latest_entries(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy("sha256")
        .agg(F.expr("max_by(struct(*), revision) AS entry"))
        .select("entry.*")
    )
