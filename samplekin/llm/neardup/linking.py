"""Cluster similar members within groups of any size, without materializing all pairs.

A group that fits in one block is clustered in a single task. A larger group is first compared with its
pivot (most central member), which resolves a tight near-duplicate cluster in one linear pass. Only the
unmatched members are then compared with the others, one tile (pair of blocks) at a time, so no match is
lost. This is quadratic for a group with many unmatched members (a crowd), so the caller chooses how to
handle those groups.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.llm.batches import find_run_starts, iter_slices
from samplekin.llm.neardup.signatures import Closeness
from samplekin.operators.components import EDGES_PER_CHUNK, connected_components
from samplekin.operators.joins import with_join_hint, salted_join
from samplekin.session import materialize

# Approximate block size in bytes. A block holds fewer than a thousand members.
BLOCK_BYTES = 512 << 10
_MEMBER_BYTES = 512
# A group counts as a crowd if the members that do not match its pivot fill more than this many blocks.
MAX_UNMATCHED_BLOCKS = 4

type Comparison = Callable[[pa.Array], Closeness]
type Step = Callable[[DataFrame], DataFrame]


def cluster_members_approx(
    members: DataFrame, compare: Comparison, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like ``cluster_members``, but treat all members of a crowd as matching each other."""
    return resolve_roots(_edges(members, compare, block_bytes, _build_pivot_edges))


def cluster_members(
    members: DataFrame,
    compare: Comparison,
    split_groups: Step,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``node, root`` for nodes that match another in some group; transitive matches share a root.

    ``members`` has columns ``group, node, centrality, content``, and ``compare`` decides which contents
    match. ``split_groups`` splits crowds into smaller groups that preserve all matches. Those groups
    are then compared exhaustively.
    """

    def build_crowd_edges(crowds: DataFrame) -> DataFrame:
        return _edges(
            split_groups(crowds.select(members.columns)), compare, block_bytes
        )

    return resolve_roots(_edges(members, compare, block_bytes, build_crowd_edges))


def _edges(
    members: DataFrame,
    compare: Comparison,
    block_bytes: int,
    build_crowd_edges: Step | None = None,
) -> DataFrame:
    members = materialize(
        members.withColumn(
            "bytes", F.octet_length("content") + F.lit(_MEMBER_BYTES).cast("long")
        )
    )
    group_stats = members.groupBy("group").agg(
        F.sum("bytes").alias("total"),
        F.max_by("node", F.struct("centrality", "node")).alias("pivot"),
    )
    large_groups = materialize(
        group_stats.filter(F.col("total") > block_bytes).select("group", "pivot")
    )
    with_pivots = members.join(with_join_hint(large_groups), "group", "left")
    single_block_id = F.lit(0).cast("long")
    tiles = with_pivots.filter("pivot IS NULL").select(
        "group",
        single_block_id.alias("low"),
        single_block_id.alias("high"),
        "node",
        "content",
    )
    build_tile_edges = partial(_link_tiles, compare=compare)
    if large_groups.isEmpty():
        return _partition_by_tile(tiles).mapInArrow(build_tile_edges, "a long, b long")

    compared = materialize(
        _compare_with_pivots(with_pivots.filter("pivot IS NOT NULL"), compare)
    )
    edges = _build_pivot_edges(compared.filter("settled"))
    block_counts = materialize(_block_counts(compared, block_bytes))
    crowds = block_counts.filter(F.col("n_open") > MAX_UNMATCHED_BLOCKS)
    if build_crowd_edges and not crowds.isEmpty():
        edges = edges.unionByName(
            build_crowd_edges(
                compared.join(with_join_hint(crowds), "group", "left_semi")
            )
        )
        block_counts = block_counts.filter(F.col("n_open") <= MAX_UNMATCHED_BLOCKS)
    tiles = tiles.unionByName(_build_candidate_tiles(compared, block_counts))
    return (
        _partition_by_tile(tiles)
        .mapInArrow(build_tile_edges, "a long, b long")
        .unionByName(edges)
    )


def _build_pivot_edges(members: DataFrame) -> DataFrame:
    return members.filter("node != pivot").select(
        F.col("node").alias("a"), F.col("pivot").alias("b")
    )


def _compare_with_pivots(members: DataFrame, compare: Comparison) -> DataFrame:
    """Add a ``settled`` column indicating whether each member matches its group's pivot."""

    def matches_pivot(contents: pa.Array, pivots: pa.Array) -> pa.Array:
        match_masks = [np.zeros(0, bool)]
        for start, stop in pairwise([*find_run_starts(pivots).tolist(), len(pivots)]):
            for chunk in (
                contents[start:stop][rows]
                for rows in iter_slices(contents[start:stop], BLOCK_BYTES)
            ):
                are_similar = compare(
                    pa.concat_arrays([pivots[start : start + 1], chunk])
                )
                match_masks.append(are_similar(0, np.arange(1, len(chunk) + 1)))
        return pa.array(np.concatenate(match_masks))

    pivots = members.filter("node = pivot").select(
        "group", F.col("content").alias("pivot_content")
    )
    paired = salted_join(
        members, pivots, ["group"], spread_by="node", rows_per_lane=250
    )
    is_matched = F.arrow_udf(matches_pivot, "boolean")("content", "pivot_content")
    return paired.withColumn("settled", is_matched).drop("pivot_content")


def _block_counts(compared: DataFrame, block_bytes: int) -> DataFrame:
    """Count the blocks needed for each group's unmatched and matched members, omitting fully matched groups."""

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / block_bytes),
            F.count_if(condition),
        )

    is_matched = F.col("settled")
    counts = count_blocks(~is_matched).alias("n_open"), count_blocks(is_matched).alias(
        "n_settled"
    )
    return compared.groupBy("group").agg(*counts).filter("n_open > 0")


def _build_candidate_tiles(compared: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate members to each pair of blocks that could still contain a new match.

    Unmatched members fill a group's first blocks and members that match the pivot fill the rest.
    Two matched blocks are never paired.
    """
    is_matched = F.col("settled")
    n_unmatched = F.col("n_open")
    n_matched = F.col("n_settled")
    node_hash = F.xxhash64("node")
    block = F.when(is_matched, n_unmatched + F.pmod(node_hash, n_matched)).otherwise(
        F.pmod(node_hash, n_unmatched)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_matched, n_unmatched).otherwise(n_unmatched + n_matched) - 1
    )
    replicated = compared.join(with_join_hint(block_counts), "group").select(
        "group",
        "node",
        "content",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    # Skip self-pairs: a tile also finds matches within each block, and there is always a matched block
    # to pair with.
    tile_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return replicated.filter("block != partner").select(
        "group", *tile_key, "node", "content"
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("group", "low", "high").sortWithinPartitions(
        "group", "low", "high", "node"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each member to the smallest node of its connected component within the tile."""
    for rows, bounds in _align_batches_to_tiles(batches):
        nodes, contents = rows["node"].to_numpy(), rows["content"]
        root_indices = [
            start + _find_component_roots(stop - start, compare(contents[start:stop]))
            for start, stop in pairwise(bounds)
        ]
        roots = nodes[np.concatenate(root_indices)]
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches aligned to tile boundaries, along with the offsets of those boundaries."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(rows["group"], rows["low"], rows["high"]).tolist()
        if starts[-1]:
            yield rows[: starts[-1]], starts
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _find_component_roots(size: int, are_similar: Closeness) -> np.ndarray:
    """Return the lowest index in each member's component. Visited members are not compared again."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            match_mask = are_similar(frontier.pop(), unvisited)
            if match_mask.any():
                roots[unvisited[match_mask]] = root
                frontier += unvisited[match_mask].tolist()
                unvisited = unvisited[~match_mask]
    return roots


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Compute connected components, returning ``node, root`` for every edge endpoint ``a`` and ``b``."""
    edges = materialize(
        edges.distinct().select(F.col("a").cast("string"), F.col("b").cast("string"))
    )
    # Full chunks contract the graph in fewer rounds than many nearly empty ones.
    roots = connected_components(edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1))
    return roots.select(F.col("node").cast("long"), F.col("root").cast("long"))
