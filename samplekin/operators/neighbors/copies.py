"""Deduplication of query and corpus embeddings. Duplicates are common, so this avoids redundant work."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samplekin.operators.joins import with_join_hint
from samplekin.session import materialize
from samplekin.vectors import to_list_array, to_matrix


def limit_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the k rows with the smallest IDs for each distinct embedding.

    Ties are broken by ID, so the remaining duplicates can never be in a query's top k. Spark applies
    the limit in each task before the shuffle.
    """
    row_number_expr = "row_number() OVER (PARTITION BY xxhash64(embedding), embedding ORDER BY sha256) AS _copy"
    return corpus.selectExpr("*", row_number_expr).filter(f"_copy <= {k}").drop("_copy")


def drop_excess_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """Return the same rows as ``limit_duplicates``, shuffling only embeddings that occur more than k times."""
    counts = corpus.groupBy(F.xxhash64("embedding").alias("_spot")).count()
    frequent_hashes = materialize(counts.filter(f"count > {k}").drop("count"))
    if frequent_hashes.isEmpty():
        return corpus
    return filter_by_embedding_hash(corpus, frequent_hashes, "left_anti").union(
        limit_duplicates(filter_by_embedding_hash(corpus, frequent_hashes), k)
    )


def find_frequent_embeddings(
    corpus: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the hash (``_spot``) of each embedding in ``candidates`` found in at least k corpus rows."""
    embedding_hash = F.xxhash64("embedding").alias("_spot")
    matched_df = filter_by_embedding_hash(
        corpus, materialize(candidates.select(embedding_hash).distinct())
    )
    return materialize(
        matched_df.groupBy(embedding_hash).count().filter(f"count >= {k}").drop("count")
    )


def filter_by_embedding_hash(
    df: DataFrame, hashes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose embedding hash is in the materialized ``hashes``, or drop them with ``left_anti``."""
    return df.join(
        with_join_hint(hashes), F.xxhash64("embedding") == F.col("_spot"), how
    )


def fold_copies(queries: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch by ``embedding``, collecting the other columns of its rows into ``_askers``."""
    vectors = np.ascontiguousarray(to_matrix(queries["embedding"], dtype=None))
    keys = vectors.view(f"V{vectors[0].nbytes}").ravel()
    distinct = np.unique_all(keys)
    grouped_rows = queries.drop_columns("embedding").take(
        np.argsort(distinct.inverse_indices)
    )
    return pa.record_batch(
        {
            "embedding": queries["embedding"].take(distinct.indices),
            "_askers": to_list_array(grouped_rows.to_struct_array(), distinct.counts),
        }
    )


def collapsed_schema(queries: DataFrame) -> StructType:
    """Return the schema of ``queries`` after ``fold_copies``."""
    collapsed_df = queries.selectExpr(
        "embedding", "array(struct(* EXCEPT (embedding))) AS _askers"
    )
    return collapsed_df.schema.toNullable()


def expand_duplicates(results: DataFrame) -> DataFrame:
    """Explode deduplicated results into one row per original query, each with its ``neighbors``."""
    return results.selectExpr("inline(_askers)", "neighbors")
