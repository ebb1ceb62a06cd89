"""Helpers for building small test tables and comparing results."""

import hashlib
import math
import random
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplekin.schemas import TABLES


def sample_id(seed: object) -> str:
    """Return a synthetic sample id derived from ``seed``."""
    return hashlib.sha256(str(seed).encode()).hexdigest()


def to_arrow(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(to_arrow(rows, TABLES.get(schema, schema)))


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    pq.write_table(to_arrow(rows, TABLES[name]), data_dir / f"{name}.parquet")


class BatchFeeder:
    """Feeds an input table to a stream in random row order, one file per micro-batch."""

    def __init__(self, workspace, name, num_batches=3):
        table = pq.read_table(workspace.tables.location(name))
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        self._portions = [
            table.take(shuffled_indices[start::num_batches])
            for start in range(num_batches)
        ]
        self._folder = Path(workspace.root).with_name(name)
        self._folder.mkdir()
        locations = {**workspace.tables.locations, name: str(self._folder)}
        tables = replace(
            workspace.tables, locations=locations, options={"maxFilesPerTrigger": "1"}
        )
        self.workspace = replace(workspace, tables=tables)

    def deliver(self, num_batches):
        for _ in range(num_batches):
            staging_path = self._folder / "_arriving"
            pq.write_table(self._portions.pop(), staging_path)
            staging_path.rename(self._folder / f"{len(self._portions)}.parquet")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples in a canonical sort order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
