"""Merge-on-read sample tables that support cheap incremental updates."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from samplekin.sources.commits import CHANGES, FULL_SNAPSHOT, Commit, CommitLog
from samplekin.sources.id_ranges import SKIPPABLE, SampleLookup

MAX_DELTAS = 32

_DELTA_PREFIX = "delta-"


class MergedTable:
    """A merge-on-read table with a ``sha256`` column.

    ``merge`` must produce one row per key, regardless of input order or duplicates.

    Sample IDs are uniformly distributed, so any batch of updates touches every file and would
    require a full rewrite. Each batch is instead written as a delta and merged on read. Once there
    are more than ``max_deltas``, they are compacted together. They are merged into the snapshot only
    when they reach a significant fraction of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        self.folder = CommitLog(spark, path, schema, options=SKIPPABLE)
        self._merge = merge
        self._max_deltas = max_deltas

    def add(self, df: DataFrame) -> Commit:
        """Write already merged rows as a delta."""
        return self.folder.write(df, f"{_DELTA_PREFIX}{uuid.uuid4().hex}")

    def deltas(self) -> list[Commit]:
        """Return the uncompacted deltas, oldest first."""
        return [
            commit
            for commit in self.folder.changes()
            if commit.name.startswith(_DELTA_PREFIX)
        ]

    def compact(self, snapshot_name: str = FULL_SNAPSHOT) -> None:
        """Compact the deltas if there are more than ``max_deltas``."""
        if len(changes := self.folder.changes()) > self._max_deltas:
            commits, name = (
                (None, snapshot_name)
                if self.folder.is_worth_rewriting()
                else (changes, CHANGES)
            )
            self.write_by_id(self.folder.read(commits), name)

    def write_by_id(self, df: DataFrame, name: str = FULL_SNAPSHOT) -> None:
        """Merge rows and write them sorted by ID in a single shuffle. Each sample must have few rows."""
        merged_df = self._merge(df.repartitionByRange("sha256"))
        self.folder.write(merged_df.sortWithinPartitions("sha256"), name)

    def read(
        self, lookup: SampleLookup | None = None, *extra_dfs: DataFrame
    ) -> DataFrame:
        """Read the merged rows, optionally filtered by ``lookup``, and merge in ``extra_dfs``."""
        commits = self.folder.live()
        df = (
            lookup.in_writes(self.folder, commits)
            if lookup
            else self.folder.read(commits)
        )
        for extra_df in extra_dfs:
            df = df.unionByName(extra_df)
        return self._merge(df) if len(commits) > 1 or extra_dfs else df
