"""Connected components by iterative graph contraction.

Each task contracts its partition of the edges to stars, one per local component. Where stars
from different tasks share a node, their centres are linked, producing a much smaller graph that is
solved in the same way. Centres are chosen by a hash that changes at each level, so that even
a long chain shrinks by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from samplekin.operators.joins import salted_join
from samplekin.session import materialize
from samplekin.vectors import rechunk

EDGES_PER_CHUNK = 100_000
# A task merges its buffered stars once they reach this many chunks' worth of rows.
_MAX_BUFFERED_CHUNKS = 8


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, root`` for each endpoint of the string-valued edges ``a, b``; connected nodes share a root."""
    parents_by_level = []
    for level in count():
        to_stars = partial(
            _contract_chunks, level=level, edges_per_chunk=edges_per_chunk
        )
        # Stars depend on the input order of the edges, so a retried task may produce different ones.
        # Materialize them before the shuffle to avoid mixing output from different attempts.
        stars = materialize(
            edges.mapInArrow(to_stars, "node string, centre string, priority bigint")
        )
        # A high-degree node has at most one row per chunk here, not one per edge.
        parent_expr = (
            "first(centre) OVER (PARTITION BY node ORDER BY priority, centre) AS parent"
        )
        stars = materialize(stars.selectExpr("node", "centre", parent_expr).distinct())
        parents_by_level.append(stars.where("centre = parent").select("node", "parent"))
        edges = stars.where("centre != parent").selectExpr("centre AS a", "parent AS b")
        if edges.isEmpty():
            break
        # Range partitioning co-locates a node's edges in one chunk, but still splits those of a high-degree node.
        edges = edges.distinct().orderBy("b", "a")

    roots = parents_by_level.pop().toDF("node", "root")
    for parents in reversed(parents_by_level):
        parent_roots = roots.toDF("parent", "root")
        joined = salted_join(
            parents, parent_roots, ["parent"], spread_by="node", how="left"
        )
        roots = joined.selectExpr("node", "coalesce(root, parent) AS root")
    return roots


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], level: int, edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Contract chunks to stars, merging them in a bounded buffer since nodes of large components recur often."""
    buffer = []
    max_rows = _MAX_BUFFERED_CHUNKS * edges_per_chunk
    for chunk in rechunk(batches, edges_per_chunk):
        buffer.append(_contract_to_stars(chunk, level))
        if sum(map(len, buffer)) >= max_rows:
            buffer = [_merged(buffer, level)]
            if 2 * len(buffer[0]) > max_rows:
                yield from pa.table(buffer.pop()).to_batches(edges_per_chunk)
    if buffer:
        yield from pa.table(_merged(buffer, level)).to_batches(edges_per_chunk)


def _merged(stars: list[pa.RecordBatch], level: int) -> pa.RecordBatch:
    if len(stars) == 1:
        return stars[0]
    return _contract_to_stars(
        pa.Table.from_batches(stars).rename_columns({"node": "a", "centre": "b"}), level
    )


def _contract_to_stars(chunk: pa.Table, level: int) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the node with the smallest hash in its component."""
    endpoints = (
        pa.chunked_array([*chunk["a"].chunks, *chunk["b"].chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    node_names = endpoints.dictionary.to_numpy(zero_copy_only=False)
    priority = pd.util.hash_array(
        node_names, hash_key=f"{level:016d}", categorize=False
    ).view(np.int64)
    order = np.argsort(priority)
    nodes = endpoints.dictionary.take(order)
    priority = priority[order]
    a, b = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)

    centre = np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(centre, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(centre, next_centre := centre[centre]):
            centre = next_centre
        a, b = centre[a], centre[b]
    return pa.record_batch(
        {"node": nodes, "centre": nodes.take(centre), "priority": priority[centre]}
    )
