"""Data skipping for looking up a few samples in large commits without a full scan.

Files are pruned by their min/max ID. This is less effective once there are more IDs than files, so
files are also split into small row groups, which Parquet skips using Bloom filters on the ID column.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from samplekin import files
from samplekin.functions.sql import quote
from samplekin.operators.joins import MAX_BROADCAST_ROWS, filter_by_ids
from samplekin.session import collect_bounded
from samplekin.sources.commits import CHANGES, FULL_SNAPSHOT, Commit, CommitLog

MAX_FILES = 2_000_000
# Up to this many IDs are checked against each row group. Larger sets are joined against whole files.
MAX_LISTED_IDS = 10_000
ROWS_PER_GROUP = 2_000

# Parquet write options. Even with MAX_LISTED_IDS IDs, the false positive rate per row group is only 1%.
SKIPPABLE = {
    "parquet.block.row.count.limit": str(ROWS_PER_GROUP),
    "parquet.bloom.filter.enabled#sha256": "true",
    "parquet.bloom.filter.expected.ndv#sha256": str(ROWS_PER_GROUP),
    "parquet.bloom.filter.fpp#sha256": str(0.01 / MAX_LISTED_IDS),
}


class SampleLookup:
    """A lookup of the samples in the ``sha256`` column of ``ids``, reusable across tables."""

    def __init__(self, ids: DataFrame) -> None:
        self._ids = ids.select("sha256").dropna().distinct()
        collected_ids = (
            self._ids.limit(MAX_BROADCAST_ROWS + 1)
            .agg(F.collect_list("sha256"))
            .first()[0]
        )
        self._listed = (
            sorted(collected_ids) if len(collected_ids) <= MAX_BROADCAST_ROWS else None
        )

    def in_table(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these samples, using predicate pushdown when there are few IDs."""
        if self._listed is None or len(self._listed) > MAX_LISTED_IDS:
            return filter_by_ids(df, self._ids)
        return df.filter(
            f"sha256 IN ({', '.join(map(quote, self._listed))})"
            if self._listed
            else "false"
        )

    def in_writes(self, folder: CommitLog, commits: Sequence[Commit]) -> DataFrame:
        """Read these samples from Parquet commits. Compacted commits are sorted by ID, so most files are pruned."""
        if self._listed is None:
            return self.in_table(folder.read(commits))
        compacted = [
            commit
            for commit in commits
            if commit.name.startswith((FULL_SNAPSHOT, CHANGES))
        ]
        df = folder.read([commit for commit in commits if commit not in compacted])
        if paths := [
            path
            for c in compacted
            for path in find_files_with_ids(folder.spark, c.path, self._listed)
        ]:
            df = df.unionByName(folder.spark.read.schema(folder.schema).parquet(*paths))
        return self.in_table(df)


def find_files_with_ids(
    spark: SparkSession, folder: str, ids: Sequence[str]
) -> list[str]:
    """Return a commit's Parquet files whose ``sha256`` range covers any of ``ids``, which must be sorted."""
    return [
        files.escape_glob(f"{folder}/{unquote(file_name)}")
        for file_name, min_id, max_id in _get_file_id_ranges(spark, folder)
        if bisect_left(ids, min_id) < bisect_right(ids, max_id)
    ]


@lru_cache(maxsize=16)
def _get_file_id_ranges(spark: SparkSession, folder: str) -> list[Row]:
    """Return the min and max ``sha256`` of each file. Safe to cache because commits are immutable."""
    ids_df = (
        spark.read.schema("sha256 string")
        .parquet(files.escape_glob(folder))
        .filter("sha256 IS NOT NULL")
    )
    ranges_df = ids_df.groupBy("_metadata.file_name").agg(
        F.min("sha256"), F.max("sha256")
    )
    return collect_bounded(ranges_df, MAX_FILES, "the list of files")
