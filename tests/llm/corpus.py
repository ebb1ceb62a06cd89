"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "hash",
    "pos",
    "words",
    "range",
    "node",
    "candidates",
    "copy",
    "carried:text",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 34 !?",
    "naïve 😀 𝔘nicode text ÀB",
    "a\x00b c",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(4, 7)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    **extra_columns: list
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    table = pa.table(
        columns
        | {
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        }
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with intermediate columns and, case-insensitively, with ``output_columns``."""
    return docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in (*CONFLICTING_COLUMNS, *map(str.upper, output_columns))
        }
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
