"""Reader for graph documents stored one per file."""

from pyspark.sql import DataFrame, SparkSession


def read_graph_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row for ``graphs.read_graph_json``, using the file path as ``graph_id``."""
    documents_df = spark.read.text(path, wholetext=True)
    return documents_df.selectExpr(
        "_metadata.file_path AS graph_id", "value AS graph_json"
    )
