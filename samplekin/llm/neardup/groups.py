"""Cluster documents into groups of near duplicates.

1. Compute a signature for each text, and collapse texts with identical shingle sets into one node.
2. Use the multi-index join to group nodes with similar signatures into candidate clusters.
3. Verify the matches within each candidate cluster against the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplekin.llm.batches import iter_slices
from samplekin.llm.neardup.crowds import divide_crowds
from samplekin.llm.neardup.index import find_shared_buckets
from samplekin.llm.neardup.linking import (
    BLOCK_BYTES,
    cluster_members,
    cluster_members_approx,
)
from samplekin.llm.neardup.signatures import Similarity
from samplekin.llm.rows import (
    get_passthrough_columns,
    carry,
    restore_columns,
    row_join_key,
)
from samplekin.operators.joins import with_join_hint, salted_join
from samplekin.session import materialize
from samplekin.vectors import enable_memory_reuse


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter
    than the shingle size yields one shingle; a null or blank text yields none and matches nothing.
    ``component_id`` is the smallest ID in the row's connected component, with null IDs sorted last.
    ``kept`` is true when it equals the row's own ID. Rows are matched on text only, so duplicate
    rows get identical results and sharing an ID does not make two texts match.
    """
    component_id = F.coalesce("leader", "key").doc_id
    return _assign_representatives(docs, similarity, block_bytes).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("key.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one unchanged row per ``find_near_duplicates`` cluster, even if that row is duplicated."""
    kept_keys = (
        _assign_representatives(docs, similarity, block_bytes)
        .filter("leader IS NULL OR leader = key")
        .select("key")
    )
    kept_docs = carry(docs, key=row_join_key()).join(
        kept_keys.distinct().hint("shuffle_hash"), "key", "left_semi"
    )
    # Rows with the same ID and text may differ in other columns, so use those as tie-breakers.
    tie_breakers = [
        column.cast("string")
        for name, column in get_passthrough_columns(kept_docs).items()
        if name != "text"
    ]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*tie_breakers))
    return restore_columns(kept_docs.withColumn("copy", row_number).filter("copy = 1"))


def _assign_representatives(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader``.

    ``leader`` is the key of the cluster representative, or null if the row has no shingles.
    """
    texts = docs.select(row_join_key().alias("key"), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "signature")
        .agg(min_key.alias("key"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    bucketed = materialize(
        find_shared_buckets(nodes, similarity).join(nodes.hint("shuffle_hash"), "node")
    )
    bucket_members = bucketed.select(
        F.explode("buckets").alias("group"),
        "node",
        "centrality",
        F.col("signature").alias("content"),
    )
    candidate_clusters = cluster_members_approx(
        bucket_members, similarity.compare_signatures, block_bytes
    )

    candidates = candidate_clusters.join(bucketed.hint("merge"), "node")
    candidates = materialize(
        candidates.select(
            F.col("root").alias("group"), "node", "centrality", "key", "fingerprint"
        )
    )
    candidate_lookup = with_join_hint(candidates.drop("fingerprint"))
    candidate_texts = texts.join(candidate_lookup, "key").select(
        "group", "node", "centrality", F.col("text").alias("content")
    )
    split_groups = partial(divide_crowds, similarity=similarity)
    roots = cluster_members(
        candidate_texts.dropDuplicates(["node"]),
        similarity.compare_texts,
        split_groups,
        block_bytes,
    )

    matched = materialize(
        roots.join(candidates.hint("merge"), "node").select(
            "root", "fingerprint", "key"
        )
    )
    assignments = salted_join(
        matched,
        matched.groupBy("root").agg(min_key.alias("leader")),
        ["root"],
        "fingerprint",
    )
    representatives = nodes.join(
        assignments.drop("key").hint("merge"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "key").alias("leader"))
    return salted_join(
        sketches.drop("signature"),
        representatives,
        ["fingerprint"],
        spread_by="key",
        how="left",
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``key, n_shingles, fingerprint, signature``; the last two are null for empty shingle sets."""
    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "signature": pa.binary()}
    )

    def compute_sketch(shingles: np.ndarray) -> tuple[int, bytes | None, bytes | None]:
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            similarity.signature(shingles),
        )

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enable_memory_reuse()
        for chunk in (batch[rows] for batch in batches for rows in iter_slices(batch)):
            yield pa.array(
                [
                    compute_sketch(shingles)
                    for shingles in similarity.shingle_sets(chunk)
                ],
                sketch_type,
            )

    sketch_col = F.arrow_udf(
        sketch_batches, "n_shingles long, fingerprint binary, signature binary"
    )("text")
    return texts.select("key", sketch_col.alias("sketch")).select("key", "sketch.*")
