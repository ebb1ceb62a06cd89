"""Small state records persisted across runs, such as a checkpoint or the version being served."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from samplekin.sources.commits import CommitLog


class Marker:
    """A record of named integer fields that is replaced atomically."""

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str]) -> None:
        self._fields = tuple(fields)
        self._folder = CommitLog(
            spark, path, ", ".join(f"{name} bigint" for name in fields)
        )

    def get(self) -> dict[str, int] | None:
        commits = self._folder.live()
        return self._folder.read(commits).first().asDict() if commits else None

    def set(self, **values: int) -> None:
        columns = (f"{values[name]:d}L AS {name}" for name in self._fields)
        self._folder.write(
            self._folder.spark.range(1, numPartitions=1).selectExpr(*columns)
        )
