"""Helpers for neighbour lists, which are sorted by distance and then by the first ``carry`` field.

Within a task, *matches* are the flattened form: one row per neighbour, keyed by ``_query``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from samplekin.vectors import to_list_array

# Maximum number of lists merged in one step.
MERGE_FAN_IN = 256


def neighbors_field(corpus: DataFrame, carry: Sequence[str]) -> StructField:
    carry_fields = (StructField(name, corpus.schema[name].dataType) for name in carry)
    return StructField(
        "neighbors",
        ArrayType(StructType([StructField("distance", DoubleType()), *carry_fields])),
    )


def with_tie_break(carry: Sequence[str]) -> list[str]:
    """Return ``carry`` with the ID first, as required to break ties when merging lists."""
    return ["sha256", *(name for name in carry if name != "sha256")]


def merge_neighbor_lists(k: int) -> Column:
    """Return an aggregate expression that keeps the k nearest of a group's ``neighbors``."""
    return F.expr(
        f"slice(sort_array(flatten(collect_list(neighbors))), 1, {k}) AS neighbors"
    )


def select_neighbor_fields(df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Project each neighbour to ``distance`` and the ``carry`` fields, undoing ``with_tie_break``."""
    if list(carry) == with_tie_break(carry):
        return df
    fields = ", ".join(f"found.{name}" for name in ("distance", *carry))
    return df.withColumn(
        "neighbors", F.expr(f"transform(neighbors, found -> struct({fields}))")
    )


def to_finds(found: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten ``_query, neighbors`` rows into one row per match."""
    query_ids = found["_query"].take(found["neighbors"].value_parent_indices())
    return pa.RecordBatch.from_struct_array(found["neighbors"].flatten()).append_column(
        "_query", query_ids
    )


def top_k_matches(matches: Sequence[pa.Table], k: int) -> pa.Table:
    """Return each query's k nearest matches, sorted by query and then by ascending distance."""
    sort_keys = [(key, "ascending") for key in ("_query", "distance", "sha256")]
    sorted_matches = pa.concat_tables(matches).combine_chunks().sort_by(sort_keys)
    query_ids = sorted_matches["_query"].to_numpy()
    return sorted_matches.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def with_matches(
    found: Iterable[pa.RecordBatch],
    matches: Sequence[pa.Table],
    k: int,
    column_name: str,
) -> Iterator[pa.RecordBatch]:
    """Append a list column with each query's k nearest ``matches`` to ``_query, neighbors`` batches."""
    query_ids = None
    for batch in found:
        if query_ids is None:
            top_matches = top_k_matches(
                matches or [pa.table(to_finds(batch)).slice(0, 0)], k
            )
            query_ids = top_matches["_query"].to_numpy()
            columns = top_matches.drop_columns("_query")
            entries = pa.StructArray.from_arrays(
                [c.combine_chunks() for c in columns], columns.column_names
            )
        starts, stops = (
            query_ids.searchsorted(batch["_query"].to_numpy(), side)
            for side in ("left", "right")
        )
        counts = stops - starts
        indices = np.arange(counts.sum()) + np.repeat(stops - counts.cumsum(), counts)
        yield batch.append_column(
            column_name, to_list_array(entries.take(indices), counts)
        )
