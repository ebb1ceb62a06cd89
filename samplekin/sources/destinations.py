"""Output destinations from which downstream consumers read feature rows by name and format alone.

Databases upsert by key and need only the changed rows. Plain files do not support upserts, so
file-based tables use copy-on-write: new files are written alongside the old ones, and readers are
switched over atomically. Each destination must have a single writer.
"""

import json
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplekin import files
from samplekin.functions.sql import quote
from samplekin.operators.joins import with_join_hint
from samplekin.sources.commits import CommitLog
from samplekin.sources.tables import CATALOG_FORMAT, FILE_FORMATS, scan_table

# Spark readers ignore directories whose names start with an underscore.
SUPERSEDED_DIR = "_superseded"
# The streaming file sink's metadata log. If present, Spark reads only the files in its latest manifest.
SPARK_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class Destination:
    """A path, or a catalog table if ``in_catalog`` is set, backed by any Spark data source."""

    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    in_catalog: bool = False

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the rows currently visible to consumers."""
        if not self.in_catalog:
            return scan_table(spark, self.name, schema, self.format, self.options)
        spark.catalog.refreshTable(self.name)
        return scan_table(spark, self.name, schema, CATALOG_FORMAT)

    def append(self, df: DataFrame) -> None:
        writer = df.write.format(self.format).options(**self.options).mode("append")
        (writer.saveAsTable if self.in_catalog else writer.save)(self.name)


class FileTable(ABC):
    """A file-based destination that never exposes duplicate keys, even if a write is interrupted."""

    def __init__(
        self, spark: SparkSession, destination: Destination, schema: str
    ) -> None:
        if destination.format not in FILE_FORMATS:
            raise ValueError(
                f"a table of files is in one of {sorted(FILE_FORMATS)}: {destination}"
            )
        self._spark = spark
        self._destination = destination
        self._schema = schema
        self._name = destination.name
        self._columns = set(StructType.fromDDL(schema).names)

    @abstractmethod
    def open(self) -> DataFrame:
        """Return the current rows, creating the table if missing. Raise if it is unsafe to rewrite."""

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert materialized ``updates_df`` into an open table by ``keys``. Small updates avoid a shuffle."""
        unchanged_df = self._rows().join(
            with_join_hint(updates_df.select(*keys)), list(keys), "left_anti"
        )
        self._replace(unchanged_df.unionByName(updates_df))

    def _rows(self) -> DataFrame:
        return self._destination.read(self._spark, self._schema)

    @abstractmethod
    def _replace(self, df: DataFrame) -> None:
        """Write ``df`` as the new table contents, then switch readers over to it."""

    def _no_rows(self) -> DataFrame:
        return self._spark.createDataFrame([], self._schema).limit(0)

    def _refuse_columns(self, mismatched: set[str]) -> None:
        if mismatched:
            raise ValueError(
                f"{self._name} holds another table, which differs in the columns {sorted(mismatched)}"
            )


class CatalogTable(FileTable):
    """A catalog table that writes each version under ``versions`` and publishes it with ``SET LOCATION``."""

    def __init__(
        self, spark: SparkSession, destination: Destination, schema: str, versions: str
    ) -> None:
        super().__init__(spark, destination, schema)
        self._versions = CommitLog(
            spark, versions, schema, destination.format, destination.options
        )

    def open(self) -> DataFrame:
        catalog = self._spark.catalog
        destination = self._destination
        if not catalog.tableExists(self._name):
            empty_df = self._no_rows()
            location = self._write(empty_df)
            catalog.createTable(
                self._name,
                location,
                destination.format,
                empty_df.schema,
                **destination.options,
            )
        describe_df = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self._name}
        )
        metadata = {row.col_name: row.data_type for row in describe_df.collect()}
        is_partitioned_or_bucketed = (
            "# Partition Information" in metadata or "Num Buckets" in metadata
        )
        if (
            is_partitioned_or_bucketed
            or metadata.get("Provider", "").lower() != destination.format
        ):
            raise ValueError(
                f"{self._name} is not a table of plain {destination.format} files"
            )
        self._refuse_columns(set(self._spark.table(self._name).columns) ^ self._columns)
        return self._rows()

    def _replace(self, df: DataFrame) -> None:
        location = self._write(df.to(self._spark.table(self._name).schema))
        self._spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {quote(location)}",
            {"name": self._name},
        )

    def _write(self, df: DataFrame) -> str:
        self._versions.write(df)
        # The configured path may be relative, but paths from a listing are absolute.
        return self._versions.live()[-1].path


class DirectoryTable(FileTable):
    """A path-based table that appends new files and publishes them by writing a new manifest.

    Old files are then moved to the ``_superseded`` subdirectory because non-Spark readers ignore
    the manifest. No files are deleted.
    """

    def open(self) -> DataFrame:
        spark = self._spark
        destination = self._destination
        has_manifest = self._lists() > 0
        if files.is_file(spark, self._name) or files.glob(spark, self._name, "*=*"):
            raise ValueError(f"{self._name} is not a folder without partitions")
        if has_manifest and not files.is_file(
            spark, f"{self._name}/{SPARK_METADATA_DIR}/0.compact"
        ):
            raise ValueError(f"{self._name} is the output of a stream")
        if files.glob(spark, self._name, "[^_.]*"):
            location = self._name if has_manifest else files.escape_glob(self._name)
            existing_df = spark.read.load(
                location, destination.format, **destination.options
            )
            self._refuse_columns(set(existing_df.columns) - self._columns)
        else:
            destination.append(self._no_rows())
            has_manifest = False
        if not has_manifest:
            self._list(files.list_files(spark, self._name))
        return self._rows()

    def _replace(self, df: DataFrame) -> None:
        old_uris = {file.uri for file in files.list_files(self._spark, self._name)}
        self._destination.append(df)
        self._list(
            [
                file
                for file in files.list_files(self._spark, self._name)
                if file.uri not in old_uris
            ]
        )
        archive_dir = f"{self._name}/{SUPERSEDED_DIR}/{time.time_ns()}"
        for uri in old_uris:
            files.move_into(self._spark, unquote(uri), archive_dir)
        self._spark.catalog.refreshByPath(self._name)

    def _lists(self) -> int:
        return len(
            files.glob(self._spark, f"{self._name}/{SPARK_METADATA_DIR}", "[0-9]*")
        )

    def _list(self, live_files: Sequence[files.FileInfo]) -> None:
        common_fields = {
            "isDir": False,
            "blockReplication": 1,
            "blockSize": 0,
            "action": "add",
        }
        entries = (
            json.dumps(
                {
                    "path": uri,
                    "size": size,
                    "modificationTime": modified_at,
                    **common_fields,
                }
            )
            for uri, size, modified_at in live_files
        )
        manifest_path = f"{self._name}/{SPARK_METADATA_DIR}/{self._lists()}.compact"
        files.create(self._spark, manifest_path, "\n".join(["v1", *entries]))
