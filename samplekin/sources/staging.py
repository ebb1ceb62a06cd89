"""Staging area for decompressed reports and their tags, stored as Parquet partitioned by service."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin.sources.commits import CommitLog

STAGED_REPORTS_SCHEMA = (
    "sha256 string, service_name string, report_text string, source_tags string"
)


class StagingArea:
    """Stores staged reports in commits named after the services they cover."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = CommitLog(spark, path, STAGED_REPORTS_SCHEMA)

    def write(self, reports_df: DataFrame, services: Sequence[str]) -> None:
        """Overwrite the staged reports for ``services``, leaving other services unchanged."""
        commit_name = "+".join(["staged", *sorted(services)])
        self._folder.write(reports_df, commit_name, partition_by=["service_name"])

    def read(self, services: Sequence[str]) -> DataFrame:
        """Read each service's reports from the latest commit that covers it."""
        commit_dfs, remaining_services = [], set(services)
        for commit in reversed(self._folder.live()):
            if matched_services := remaining_services.intersection(
                commit.name.split("+")[1:]
            ):
                commit_dfs.append(
                    self._folder.read([commit]).filter(
                        F.col("service_name").isin(matched_services)
                    )
                )
                remaining_services -= matched_services
        staged_df = reduce(DataFrame.unionByName, commit_dfs or [self._folder.read([])])
        return staged_df.select("sha256", "service_name", "report_text", "source_tags")
