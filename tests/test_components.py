import random

import pyarrow as pa
import pytest

from samplekin.operators.components import _contract_chunks, connected_components
from tests.support import create_df


def _compute_components(spark, edges, **options):
    components = {}
    edges_df = create_df(spark, edges, "a string, b string").repartition(4)
    for node, root in connected_components(edges_df, **options).collect():
        components.setdefault(root, []).append(node)
    return sorted(map(sorted, components.values()))


def _flood_fill_components(edges):
    components = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return sorted(map(sorted, components))


def _edges(shape):
    rng = random.Random(1)
    pairs = {
        "chain": [(n, n + 1) for n in range(600)],
        "hub": [(999, n) for n in range(300)] + [(500, 501), (501, 500), (502, 502)],
        "sparse": [(rng.randrange(800), rng.randrange(800)) for _ in range(500)],
        "none": [],
    }[shape]
    return [(f"{a:03d}", f"{b:03d}") for a, b in pairs]


@pytest.mark.parametrize("shape", ["chain", "hub", "sparse", "none"])
def test_components_match_reference_with_small_chunks(spark, shape):
    assert _compute_components(
        spark, _edges(shape), edges_per_chunk=25
    ) == _flood_fill_components(_edges(shape))


def test_chain_in_single_chunk_matches_reference(spark):
    assert _compute_components(spark, _edges("chain")) == _flood_fill_components(
        _edges("chain")
    )


def test_contraction_deduplicates_nodes_across_chunks():
    rng = random.Random(1)
    edges = pa.table(
        {endpoint: [str(rng.randrange(80)) for _ in range(2_000)] for endpoint in "ab"}
    )
    star_edges = pa.Table.from_batches(
        _contract_chunks(edges.to_batches(), 0, edges_per_chunk=25)
    )
    assert len(star_edges) == 80 and len(star_edges["centre"].unique()) == 1
