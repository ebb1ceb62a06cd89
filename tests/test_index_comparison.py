import numpy as np
import pytest

from samplekin.operators import scoring
from samplekin.plans import search
from samplekin.queries import models
from samplekin.sources.model_store import list_model_versions, read_models
from samplekin.sources.tables import Tables
from tests.support import assert_same_rows, collect_sorted_rows


def _brute_force_comparison(tables, k):
    tensors_df = tables.read("model_tensors")
    neighbors_by_version = []
    for model in read_models(tensors_df, list_model_versions(tensors_df)[-2:]):
        index_df = scoring.build_index(
            tables.read("sample_features"), model, tables.taxonomy
        )
        ids, vectors, codes, *_ = zip(*collect_sorted_rows(index_df))
        distances = (
            np.linalg.norm(np.array(vectors) - vector, axis=1).round(6)
            for vector in vectors
        )
        neighbors_by_version.append(
            [set(np.argsort(row, kind="stable")[:k]) for row in distances]
        )
    for sha256, sample_codes, old, new in zip(ids, codes, *neighbors_by_version):
        label_matches = {
            i
            for i, other_codes in enumerate(codes)
            if set(other_codes) == set(sample_codes)
        }
        yield sha256, sample_codes, len(old & label_matches), len(
            new & label_matches
        ), len(old & new), len(old & new & label_matches)


def test_comparison_matches_brute_force(spark, any_dir):
    expected = _brute_force_comparison(Tables(spark, any_dir), 100)
    assert_same_rows(models.compare_index_versions(spark, any_dir), expected)


def test_comparison_matches_brute_force_without_broadcast(workspace, nothing_is_small):
    assert_same_rows(
        search.compare_index_versions(workspace, k=7),
        _brute_force_comparison(workspace.tables, 7),
    )


def test_comparing_version_to_itself_retains_all_neighbors(workspace):
    version = list_model_versions(workspace.current_tensors())[0]
    rows = search.compare_index_versions(workspace, version, version, k=5).collect()
    assert rows and all(
        row.neighbors_kept == 5 and row.matches_kept == row.matches_old for row in rows
    )
    with pytest.raises(LookupError, match="cannot compare"):
        search.compare_index_versions(workspace, new_version=version)


def test_empty_tables_return_no_rows(spark, empty_dir):
    assert models.compare_index_versions(spark, empty_dir).isEmpty()


def _count_shuffle_bytes(node) -> int:
    children = (node.children().apply(i) for i in range(node.children().size()))
    node_bytes = (
        node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(map(_count_shuffle_bytes, children))
