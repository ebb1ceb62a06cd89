"""Append-only commit logs that stay readable and free of duplicate writes when jobs fail or rerun.

Each write goes to a new ``<number>-<name>-<token>`` subdirectory and is committed once Spark creates
its ``_SUCCESS`` marker. A commit supersedes any earlier commit with the same name. Nothing is
overwritten or deleted, so no table format or atomic rename is required. Each log supports only one
writer at a time.
"""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplekin import files

# Name prefix of a full snapshot, which supersedes all earlier commits.
FULL_SNAPSHOT = "whole"
# Name of a commit that compacts and supersedes all changes since the last full snapshot.
CHANGES = "changes"
# Changes are merged into a new snapshot once they reach this fraction of the snapshot's size in bytes.
REWRITE_SHARE = 0.25

_COMMIT_PATH_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)-(?P<name>[\w+-]+)-[0-9a-f]{8})/_SUCCESS"
)
_BATCH_NAME_PATTERN = re.compile(r"batch-(?P<number>\d+)-of-(?P<stream>.+)")
# A compacted commit contains and supersedes a stream's previously uncompacted batches up to this ID.
_COMPACTED_NAME_PATTERN = re.compile(r"through-(?P<number>\d+)-of-(?P<stream>.+)")


def format_batch_name(stream: str, batch_id: int) -> str:
    """Return the commit name for a micro-batch, in the format that ``pack_batches`` recognises."""
    return f"batch-{batch_id}-of-{stream}"


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write."""

    number: int
    name: str
    path: str = field(compare=False)


@dataclass(frozen=True)
class CommitLog:
    """The commits under ``root``. If ``schema`` is None, it is inferred from the files on read."""

    spark: SparkSession
    root: str
    schema: str | StructType | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, name: str = FULL_SNAPSHOT, partition_by: Sequence[str] = ()
    ) -> Commit:
        """Write ``df`` as a new commit with the next revision number."""
        return self._write(df, self.revision() + 1, name, partition_by)

    def append(self, df: DataFrame, name: str) -> Commit:
        """Append ``df`` as an unordered commit. Commits are deduplicated by name.

        This avoids a directory listing, so it stays cheap however many batches a stream has written.
        """
        return self._write(df, 0, name, ())

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all live commits by default."""
        paths = [
            files.escape_glob(c.path)
            for c in (self.live() if commits is None else commits)
        ]
        df = self.spark.read.load(paths, self.format, self.schema)
        return df if paths else df.limit(0)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full snapshot and read it back."""
        return self.read([self.write(df)])

    def live(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        latest: dict[str, Commit] = {}
        for commit in self._finished():
            if commit.name.startswith(FULL_SNAPSHOT):
                latest.clear()
            elif commit.name == CHANGES:
                latest = {
                    name: c
                    for name, c in latest.items()
                    if name.startswith(FULL_SNAPSHOT)
                }
            latest[commit.name] = commit
        compacted_through = {
            stream: max(ids)
            for stream, ids in _group_by_stream(
                latest.values(), _COMPACTED_NAME_PATTERN
            ).items()
        }
        for stream, batches in _group_by_stream(
            latest.values(), _BATCH_NAME_PATTERN
        ).items():
            for batch_id, commit in batches.items():
                if batch_id <= compacted_through.get(stream, -1):
                    del latest[commit.name]
        return sorted(latest.values())

    def pack_batches(self) -> None:
        """Compact each stream's micro-batches into one commit so that readers open fewer directories.

        The latest batch may still be replayed, so it is excluded. This lets the stream keep running.
        """
        latest_ids = {
            stream: max(batches)
            for stream, batches in _group_by_stream(
                self.live(), _BATCH_NAME_PATTERN
            ).items()
        }
        # A listing can miss a concurrent commit. Listing again finds every batch before those in latest_ids.
        for stream, batches in _group_by_stream(
            self.live(), _BATCH_NAME_PATTERN
        ).items():
            eligible_ids = sorted(
                batch_id for batch_id in batches if batch_id < latest_ids.get(stream, 0)
            )
            if len(eligible_ids) > 1:
                df = self.read([batches[batch_id] for batch_id in eligible_ids])
                self.append(
                    df.hint("rebalance"), f"through-{eligible_ids[-1]}-of-{stream}"
                )

    def changes(self) -> list[Commit]:
        """Return the live commits since the last full snapshot."""
        return [
            commit
            for commit in self.live()
            if not commit.name.startswith(FULL_SNAPSHOT)
        ]

    def is_worth_rewriting(self) -> bool:
        """Return whether the accumulated changes are large enough to justify a full rewrite."""
        sizes = {
            commit.name: files.size(self.spark, commit.path) for commit in self.live()
        }
        snapshot_bytes = sum(
            size for name, size in sizes.items() if name.startswith(FULL_SNAPSHOT)
        )
        return sum(sizes.values()) - snapshot_bytes >= REWRITE_SHARE * snapshot_bytes

    def superseded(self) -> list[Commit]:
        """Return the commits that a retention job may delete once their readers have finished."""
        commits = self._finished()
        live_paths = {commit.path for commit in self.live()}
        return [commit for commit in commits if commit.path not in live_paths]

    def revision(self) -> int:
        """Return the highest commit number, which increases with each ``write``, or 0 if there is none."""
        return max((commit.number for commit in self._finished()), default=0)

    def _write(
        self, df: DataFrame, revision: int, name: str, partition_by: Sequence[str]
    ) -> Commit:
        if not re.fullmatch(r"[\w+-]+", name):
            raise ValueError(f"not a valid name for a write: {name!r}")
        path = f"{self.root}/{revision:08d}-{name}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            path, self.format, partitionBy=list(partition_by) or None, **self.options
        )
        return Commit(revision, name, path)

    def _finished(self) -> list[Commit]:
        matches = map(
            _COMMIT_PATH_PATTERN.fullmatch,
            files.glob(self.spark, self.root, "*/_SUCCESS"),
        )
        return sorted(
            Commit(int(m["number"]), m["name"], m["path"]) for m in matches if m
        )


def _group_by_stream(
    commits: Iterable[Commit], pattern: re.Pattern
) -> dict[str, dict[int, Commit]]:
    commits_by_stream: dict[str, dict[int, Commit]] = {}
    for commit in commits:
        if match := pattern.fullmatch(commit.name):
            commits_by_stream.setdefault(match["stream"], {})[
                int(match["number"])
            ] = commit
    return commits_by_stream
