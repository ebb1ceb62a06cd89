"""Multi-index hashing: bucket signatures that agree on a chunk, allowing one mismatched symbol.

By the pigeonhole principle, two signatures within the Hamming radius have a chunk that differs in
at most one symbol, so they share the index key that masks that symbol (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.llm.batches import find_run_starts
from samplekin.llm.neardup.signatures import Similarity
from samplekin.operators.joins import with_join_hint
from samplekin.session import materialize
from samplekin.vectors import from_matrix, rechunk, to_list_array

_ENTRIES_PER_CHUNK = 200_000


def find_shared_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``node, buckets, centrality`` for nodes whose ``signature`` may share a bucket with another.

    Index entries are range-partitioned, sorted and streamed, so a skewed bucket is spread over many
    tasks. Singleton buckets are dropped, and buckets with identical members are deduplicated.
    ``centrality`` is the total size of a node's buckets; it is highest for the most representative
    member of a near-duplicate cluster.
    """

    def compute_keys(signatures: pa.Array) -> pa.Array:
        return from_matrix(similarity.index_keys(signatures))

    entries = nodes.select(
        "node",
        F.explode(F.arrow_udf(compute_keys, "array<long>")("signature")).alias("key"),
    )
    buckets = (
        entries.orderBy("key", "node")
        .mapInArrow(_iter_buckets, "bucket long, members array<long>")
        .distinct()
    )
    memberships = buckets.select(
        "bucket", F.size("members").alias("size"), F.explode("members").alias("node")
    )
    node_aggs = F.collect_set("bucket").alias("buckets"), F.sum("size").alias(
        "centrality"
    )
    return _merge_overlapping_buckets(
        materialize(memberships.groupBy("node").agg(*node_aggs)), similarity
    )


def _merge_overlapping_buckets(
    bucketed: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge a near-duplicate cluster's overlapping buckets into one, keyed by its most central node.

    If each member is in m of k equal-sized buckets, their union is k / m times the size of a bucket.
    The union has fewer pairs to compare than the separate buckets once m exceeds sqrt(k).
    """
    entries = bucketed.select(
        "node",
        "centrality",
        F.size("buckets").alias("overlap"),
        F.explode("buckets").alias("bucket"),
    )
    central_node = F.max_by("node", F.struct("centrality", "node"))
    buckets = entries.groupBy("bucket").agg(
        central_node.alias("family"), F.avg("overlap").alias("overlap")
    )
    bucket_mapping = materialize(
        buckets.filter(F.col("overlap") > math.sqrt(similarity.symbols)).drop("overlap")
    )
    remapped = entries.join(with_join_hint(bucket_mapping), "bucket", "left")
    return remapped.groupBy("node", "centrality").agg(
        F.collect_set(F.coalesce("family", "bucket")).alias("buckets")
    )


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in rechunk(batches, _ENTRIES_PER_CHUNK):
        keys, nodes = entries["key"].combine_chunks(), entries["node"].to_numpy()
        starts = find_run_starts(keys)
        sizes = np.diff(starts, append=len(nodes))
        # The first and last runs may span chunks, so always keep them and use their key as the bucket ID.
        boundary_mask = np.zeros(len(starts), bool)
        boundary_mask[[0, -1]] = True
        keep_mask = boundary_mask | (sizes > 1)
        runs = zip(
            starts[keep_mask].tolist(),
            sizes[keep_mask].tolist(),
            boundary_mask[keep_mask].tolist(),
        )
        bucket_ids = [
            (
                keys[start].as_py()
                if is_boundary
                else ~(xxhash.xxh3_64_intdigest(nodes[start : start + size]) >> 1)
            )
            for start, size, is_boundary in runs
        ]
        members = to_list_array(nodes[np.repeat(keep_mask, sizes)], sizes[keep_mask])
        yield pa.record_batch(
            {"bucket": pa.array(bucket_ids, pa.int64()), "members": members}
        )
