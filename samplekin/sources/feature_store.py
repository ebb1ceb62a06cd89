"""The feature store: a long-format log of extracted blocks and a wide table with one row per sample."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from samplekin.operators import upserts
from samplekin.sources.commits import FULL_SNAPSHOT
from samplekin.sources.id_ranges import SampleLookup
from samplekin.sources.merged_table import MAX_DELTAS, MergedTable

FEATURE_LOG_SCHEMA = (
    "sha256 string, service_name string, features array<double>, labels array<string>, "
    "written_at bigint, parse_ok boolean"
)

_OVERLAY_SNAPSHOT = f"{FULL_SNAPSHOT}-overlay"


class FeatureTable:
    """The wide feature table, with column-level upserts.

    An upsert writes only a delta. Merging is idempotent and order-independent, so upserts can
    safely be retried or reordered.

    Until its first ``rewrite``, the table is an overlay that stores only changes to an external base table.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_deltas: int = MAX_DELTAS
    ) -> None:
        self._table = MergedTable(
            spark, path, upserts.TIMESTAMPED_SCHEMA, upserts.merge, max_deltas
        )
        self._folder = self._table.folder

    def revision(self) -> int:
        """Return the current revision, which starts at 0 and increases with every change."""
        return self._folder.revision()

    def is_overlay(self) -> bool:
        return all(commit.name != FULL_SNAPSHOT for commit in self._folder.live())

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert long-format rows of ``sha256, service_name, features, labels, written_at``."""
        self._table.add(upserts.merge(upserts.stamp_updates(updates_df)))
        self._table.compact(_OVERLAY_SNAPSHOT if self.is_overlay() else FULL_SNAPSHOT)

    def rewrite(
        self,
        updates_df: DataFrame | None = None,
        base: DataFrame | None = None,
        by_id: bool = False,
    ) -> None:
        """Write a full snapshot, merging in long-format ``updates_df`` and the wide rows in ``base``.

        Sorting with ``by_id`` costs an extra scan but lets small lookups skip most files.
        """
        dfs = [self._folder.read()]
        if updates_df is not None:
            timestamped_df = upserts.stamp_updates(updates_df)
            dfs.append(upserts.merge(timestamped_df) if by_id else timestamped_df)
        if base is not None:
            dfs.append(upserts.stamp_samples(base))
        combined_df = reduce(DataFrame.unionByName, dfs)
        if by_id:
            self._table.write_by_id(combined_df)
        else:
            self._folder.write(upserts.merge(combined_df))

    def read(
        self,
        ids_df: DataFrame | None = None,
        pending_df: DataFrame | None = None,
        base: DataFrame | None = None,
    ) -> DataFrame:
        """Read the wide rows, optionally filtered to the samples in ``ids_df``.

        Updates in ``pending_df`` and wide rows in ``base`` are merged on read, with the same result as ``rewrite``.
        """
        lookup = None if ids_df is None else SampleLookup(ids_df)
        extra_dfs = [] if pending_df is None else [upserts.stamp_updates(pending_df)]
        if base is not None:
            extra_dfs.append(
                upserts.stamp_samples(lookup.in_table(base) if lookup else base)
            )
        return upserts.drop_column_timestamps(self._table.read(lookup, *extra_dfs))

    def touched_since(self, revision: int) -> DataFrame:
        """Return the ``sha256`` of rows written after ``revision``, including unchanged rows that were compacted."""
        newer_commits = [
            commit for commit in self._folder.live() if commit.number > revision
        ]
        return self._folder.read(newer_commits).select("sha256")
