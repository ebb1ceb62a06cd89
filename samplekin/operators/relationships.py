"""Find related samples with k-nearest-neighbour search.

A sample's relatives are those of its k nearest neighbours that have the same label set. The label
filter is applied after the top k are selected, so k bounds how far away a relative can be.

An index has columns ``sha256, embedding, label_codes``; ``ids`` is any table with a ``sha256`` column.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.functions.labels import decode_labels, encode_label_bitmask
from samplekin.functions.logits import predicted_codes
from samplekin.model import Model
from samplekin.operators.components import connected_components
from samplekin.operators.joins import filter_by_ids, salted_join
from samplekin.operators.model_input import is_trainable
from samplekin.operators.neighbors import (
    CellIndex,
    CellSearch,
    Search,
    approximate_search,
    exact_search,
)
from samplekin.operators.scoring import score
from samplekin.schemas import ID_LENGTH
from samplekin.session import materialize
from samplekin.taxonomy import Taxonomy

QUERY_NEIGHBORS = 500
SELF_JOIN_NEIGHBORS = 100
CLOSE_NEIGHBORS = 10
# Gives about 98% recall, even on data with no cluster structure.
APPROXIMATE_REACH = 0.35
# Logits from different batches may differ by floating-point error; rounding restores ties.
FRESH_LOGIT_DECIMALS = 6
# This many ids fit in a Parquet column's 1 MB dictionary; beyond that it falls back to plain encoding.
QUERIES_PER_TASK = 12_000

_CARRIED = ("sha256", "label_key", "label_codes")
_RELATIVES = (
    "filter(neighbors, other -> other.label_key = label_key AND other.sha256 != sha256)"
)


def filter_requested_samples(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the index rows for the given ids, ignoring malformed and unknown ids."""
    valid_ids_df = (
        ids.filter(f"length(sha256) = {ID_LENGTH}").select("sha256").distinct()
    )
    return index.join(valid_ids_df, "sha256", "left_semi")


def with_label_key(index: DataFrame) -> DataFrame:
    """Select ``sha256, embedding, label_codes`` and add a ``label_key`` bitmask for comparing label sets."""
    return index.select(
        "sha256",
        "embedding",
        "label_codes",
        encode_label_bitmask("label_codes").alias("label_key"),
    )


def ranked_neighbors(search: Search, queries_df: DataFrame) -> DataFrame:
    """Return one row per query and neighbour: ``query_sha256``, zero-based ``rank`` and the neighbour's fields."""
    neighbors_df = search.nearest(
        queries_df.selectExpr("sha256 AS query_sha256", "embedding")
    )
    # posexplode_outer prevents Spark from inferring a filter that would evaluate ``neighbors`` twice.
    ranked_df = neighbors_df.selectExpr(
        "query_sha256", "posexplode_outer(neighbors) AS (rank, neighbor)"
    )
    flattened_df = ranked_df.filter("rank IS NOT NULL").selectExpr(
        "query_sha256", "rank", "neighbor.*"
    )
    return flattened_df.selectExpr("* EXCEPT (distance)", "distance")


def knn_query(index: DataFrame, ids: DataFrame, k: int = QUERY_NEIGHBORS) -> DataFrame:
    """Return the exact k nearest neighbours of each requested sample, without excluding self-matches."""
    return ranked_neighbors(
        exact_search(index, k), filter_requested_samples(index, ids)
    )


def knn_self_join(index: DataFrame, k: int = SELF_JOIN_NEIGHBORS) -> DataFrame:
    """Return the exact k nearest neighbours of every sample."""
    return _self_join(exact_search(index, k, queries_per_task=QUERIES_PER_TASK), index)


def approx_knn_self_join(
    index: DataFrame, k: int = SELF_JOIN_NEIGHBORS, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Return the approximate k nearest neighbours of every sample."""
    return _self_join(
        approximate_search(index, k, reach, queries_per_task=QUERIES_PER_TASK), index
    )


def build_related_search(
    index: DataFrame,
    k: int = QUERY_NEIGHBORS,
    decimals: int | None = None,
    saved_cells: Callable[[], CellIndex] | None = None,
) -> Search:
    """Build an exact search for ``related_samples`` that can be reused across batches."""
    return exact_search(with_label_key(index), k, _CARRIED, decimals, saved_cells)


def save_cell_index(index: DataFrame, path: str, k: int = QUERY_NEIGHBORS) -> CellIndex:
    """Build the cell index for ``related_search_from_cells`` and save it to the new directory ``path``."""
    return CellIndex.build(with_label_key(index), k, path)


def related_search_from_cells(
    cells: CellIndex, reach: float = APPROXIMATE_REACH
) -> Search:
    """Build a search for ``related_samples`` from a saved cell index. It is exact if ``reach`` is 1."""
    return CellSearch(cells, cells.max_k, _CARRIED, reach=reach)


def find_related_lists(
    index: DataFrame, ids: DataFrame, search: Search | None = None
) -> DataFrame:
    """Return ``sha256, relatives`` for each requested sample. Each list starts with the sample itself."""
    neighbors_df = (search or build_related_search(index)).nearest(
        with_label_key(filter_requested_samples(index, ids))
    )
    self_match_expr = f"struct(0D AS distance, {', '.join(_CARRIED)})"
    return neighbors_df.selectExpr(
        "sha256", f"array_prepend({_RELATIVES}, {self_match_expr}) AS relatives"
    )


def explode_related_lists(lists: DataFrame) -> DataFrame:
    """Explode ``find_related_lists`` output into ``query_sha256, rank, sha256, label_codes, distance``."""
    passthrough_cols = lists.drop("sha256", "relatives").columns
    ranked_df = lists.selectExpr(
        *passthrough_cols,
        "sha256 AS query_sha256",
        "posexplode_outer(relatives) AS (rank, row)",
    )
    return ranked_df.selectExpr(
        "* EXCEPT (row)", "row.sha256", "row.label_codes", "row.distance"
    )


def related_samples(
    index: DataFrame, ids: DataFrame, search: Search | None = None
) -> DataFrame:
    """Return each requested sample at rank 0, plus one row per relative, ranked nearest first."""
    return explode_related_lists(find_related_lists(index, ids, search))


def name_labels(
    related: DataFrame, taxonomy: Taxonomy, output_col: str = "labels"
) -> DataFrame:
    """Replace ``label_codes`` with the decoded label names in ``output_col``."""
    decoded_df = related.withColumn(
        "label_codes", decode_labels("label_codes", taxonomy)
    )
    return decoded_df.withColumnRenamed("label_codes", output_col)


def related_by_prediction(
    index: DataFrame, ids: DataFrame, k: int = QUERY_NEIGHBORS
) -> DataFrame:
    """Run ``related_samples`` on labels predicted from the embeddings, for samples with unreliable tags."""
    predicted_df = index.withColumn("label_codes", predicted_codes("embedding"))
    return related_samples(predicted_df, ids, build_related_search(predicted_df, k))


def nearest_known_samples(
    samples_df: DataFrame, model: Model, taxonomy: Taxonomy, k: int = CLOSE_NEIGHBORS
) -> DataFrame:
    """Return the k nearest samples of known families for each wide row with unknown or missing labels."""
    embeddings_df = materialize(
        score(samples_df, model).select(
            "sha256",
            "labels",
            F.expr("logits AS embedding"),
            is_trainable(taxonomy).alias("known"),
        )
    )
    search = exact_search(
        embeddings_df.filter("known"), k, ("sha256", "labels"), FRESH_LOGIT_DECIMALS
    )
    return ranked_neighbors(search, embeddings_df.filter("NOT known"))


def relationship_hops(
    index: DataFrame, ids: DataFrame, k: int = CLOSE_NEIGHBORS, max_hops: int = 3
) -> DataFrame:
    """Return ``query_sha256, sha256, hops`` for all samples within ``max_hops`` of each requested sample.

    Traverses the relationship graph breadth-first, searching from the frontier once per hop for all queries.
    """
    keyed_df = with_label_key(index)
    search = exact_search(keyed_df, k, ("sha256", "label_key"))
    sources_df = filter_requested_samples(index, ids).selectExpr(
        "sha256 AS query_sha256", "sha256", "0 AS hops"
    )
    visited_df = frontier_df = materialize(sources_df)
    for hops in range(1, max_hops + 1):
        edges_df = _find_related_links(search, filter_by_ids(keyed_df, frontier_df))
        expanded_df = salted_join(
            frontier_df, edges_df, ["sha256"], spread_by="query_sha256"
        )
        frontier_df = (
            expanded_df.selectExpr(
                "query_sha256", "relative AS sha256", f"{hops} AS hops"
            )
            .distinct()
            .join(visited_df.hint("merge"), ["query_sha256", "sha256"], "left_anti")
        )
        if hops < max_hops:
            frontier_df = materialize(frontier_df)
        visited_df = visited_df.unionByName(frontier_df)
    return visited_df


def relationship_clusters(index: DataFrame, k: int = SELF_JOIN_NEIGHBORS) -> DataFrame:
    """Return the connected components of the relationship graph as ``sha256, cluster_id, cluster_size``."""
    keyed_df = with_label_key(index)
    edges_df = _find_related_links(
        exact_search(keyed_df, k, ("sha256", "label_key")), keyed_df
    )
    roots_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "sha256"
    )
    joined_df = index.join(roots_df.hint("merge"), "sha256", "left")
    members_df = materialize(
        joined_df.selectExpr("sha256", "coalesce(root, sha256) AS root")
    )
    clusters_df = members_df.groupBy("root").agg(
        F.expr("min(sha256) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return salted_join(members_df, clusters_df, ["root"], spread_by="sha256").drop(
        "root"
    )


def _self_join(search: Search, index: DataFrame) -> DataFrame:
    """Rank every sample's neighbours. Partitions hold few queries and are sorted by neighbour to compress well."""
    return ranked_neighbors(search, index).sortWithinPartitions("sha256")


def _find_related_links(search: Search, samples_df: DataFrame) -> DataFrame:
    neighbors_df = search.nearest(samples_df.select("sha256", "embedding", "label_key"))
    return neighbors_df.selectExpr(
        "sha256", f"explode({_RELATIVES}.sha256) AS relative"
    )
