"""Typed access to the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplekin import files
from samplekin.schemas import TABLES
from samplekin.taxonomy import STANDARD_TAXONOMY, Taxonomy

CATALOG_FORMAT = "table"
BUILT_IN = "built-in"
FILE_FORMATS = {"parquet", "orc", "json", "avro"}


def scan_table(
    spark: SparkSession,
    location: str,
    schema: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read only the columns in ``schema``, using the types it declares.

    ``format`` can be any Spark data source. With ``"table"``, ``location`` is a table name in a
    Spark catalog, which allows reading from a database through a connector.
    """
    reader = spark.read.options(**(options or {}))
    if format in FILE_FORMATS:
        return reader.format(format).schema(schema).load(location)
    df = (
        reader.table(location)
        if format == CATALOG_FORMAT
        else reader.load(location, format)
    )
    return df.select([df[f.name].cast(f.dataType) for f in StructType.fromDDL(schema)])


@dataclass(frozen=True)
class Tables:
    """The input tables defined in ``schemas.TABLES``, each stored at ``<root>/<name>.<format>``.

    ``locations`` overrides the location of individual tables. It also accepts ``api_calls`` and
    ``opcodes`` (text files used instead of ``vocab_lines``) and ``label_taxonomy="built-in"``.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    locations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        if self.format == CATALOG_FORMAT:
            return f"{self.root}.{name}"
        return f"{str(self.root).rstrip('/')}/{name}.{self.format}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists. Assume it does if the data source cannot be checked."""
        if self.format == CATALOG_FORMAT:
            return self.spark.catalog.tableExists(self.location(name))
        return self.format not in FILE_FORMATS or files.exists(
            self.spark, self.location(name)
        )

    def read(self, name: str) -> DataFrame:
        return scan_table(
            self.spark, self.location(name), TABLES[name], self.format, self.options
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning if it has far fewer partitions than cores."""
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if 2 * df.rdd.getNumPartitions() > parallelism:
            return df
        partition_keys = [
            column for column in ("sha256", "service_name") if column in df.columns
        ]
        return df.repartition(parallelism, *partition_keys)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. Options such as ``maxBytesPerTrigger`` control the micro-batch size."""
        reader = self.spark.readStream.options(**self.options)
        location = self.location(name).rstrip("/")
        if self.format == CATALOG_FORMAT:
            return reader.table(location).to(StructType.fromDDL(TABLES[name]))
        if self.format not in FILE_FORMATS:
            return reader.load(location, self.format).to(
                StructType.fromDDL(TABLES[name])
            )
        if files.is_file(self.spark, location):
            # The file source rejects a single-file path, but accepts a glob that matches only that file.
            parent, separator, filename = location.rpartition("/")
            location = f"{parent}{separator}{{{filename}}}"
        return reader.load(location, self.format, TABLES[name])

    @cached_property
    def taxonomy(self) -> Taxonomy:
        if self.location("label_taxonomy") == BUILT_IN:
            return STANDARD_TAXONOMY
        return Taxonomy.from_table(self.read("label_taxonomy"))
