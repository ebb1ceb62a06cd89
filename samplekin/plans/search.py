"""Jobs that build the embedding index and answer relationship requests from it."""

import time
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from samplekin import files
from samplekin.model import Model
from samplekin.operators import graphs, relationships, requests, retrieval, scoring
from samplekin.operators.graphs import Graphs
from samplekin.operators.neighbors import CellIndex, Search
from samplekin.operators.relationships import (
    FRESH_LOGIT_DECIMALS,
    QUERY_NEIGHBORS,
    SELF_JOIN_NEIGHBORS,
)
from samplekin.plans.preprocessing import report_features
from samplekin.sources.index_store import IndexState
from samplekin.sources.model_store import list_model_versions, read_models
from samplekin.sources.workspace import Release, Workspace

GRAPH_DOCUMENTS = f"graph_id bigint, query_sha256 string, {graphs.DOCUMENT_FIELDS}"


def build_index(workspace: Workspace, model: Model | None = None) -> DataFrame:
    """Embed the current samples with ``model`` (default: the latest), and save them under its version."""
    model = model or workspace.newest_model()
    entries = scoring.build_index(
        workspace.current_features(spread=True), model, workspace.tables.taxonomy
    )
    workspace.indexes.save(entries, model.version)
    return workspace.indexes.load(model.version)


def compare_index_versions(
    workspace: Workspace,
    old_version: int | None = None,
    new_version: int | None = None,
    k: int = SELF_JOIN_NEIGHBORS,
) -> DataFrame:
    """Compare each sample's nearest neighbors under two models, and write the result to ``index_comparison``.

    By default the latest version is compared with the previous one. Each embeds the current samples
    with its own weights and scaler, and no saved index is changed.
    """
    tensors = workspace.current_tensors()
    versions = list_model_versions(tensors)
    if new_version is None:
        new_version = max(versions, default=None)
    if old_version is None:
        old_version = max(
            (version for version in versions if version < new_version), default=None
        )
    if old_version not in versions or new_version not in versions:
        raise LookupError(
            f"cannot compare versions {old_version} and {new_version} among {versions}"
        )
    samples = workspace.current_features(spread=True)
    taxonomy = workspace.tables.taxonomy
    models = read_models(tensors, [old_version, new_version])
    old_index, new_index = (
        scoring.build_index(samples, model, taxonomy) for model in models
    )
    return workspace.save(
        "index_comparison",
        retrieval.compare_indexes(old_index, new_index, k, FRESH_LOGIT_DECIMALS),
    )


def build_cells(workspace: Workspace, k: int = QUERY_NEIGHBORS) -> None:
    """Partition the served index into cells for later searches, and save them in ``cells``."""
    _build_cells(workspace, _index_state(workspace, workspace.release()), k)


def saved_search(
    workspace: Workspace, release: Release | None, k: int = QUERY_NEIGHBORS
) -> Search:
    """Return an approximate search over a release's index, using the cells saved by ``build_cells``."""
    state = _index_state(workspace, release)
    cells = CellIndex.newest(workspace.spark, _cells_folder(workspace, state, k))
    return relationships.related_search_from_cells(_apply_index_changes(cells, state))


def served_search(
    workspace: Workspace, release: Release | None, k: int = QUERY_NEIGHBORS
) -> Search:
    """Return an exact search over a release's index.

    Cells are built once per full index snapshot, and reused by later runs.
    Incremental updates since that snapshot are applied on top.
    """
    state = _index_state(workspace, release)

    def load_or_build_cells() -> CellIndex:
        try:
            cells = CellIndex.newest(
                workspace.spark, _cells_folder(workspace, state, k)
            )
        except LookupError:
            cells = _build_cells(workspace, state, k)
        return _apply_index_changes(cells, state)

    # A connector-backed table can change undetected, so its cells are not cached for exact search.
    is_tracked = release or state.saved.inputFiles()
    return relationships.build_related_search(
        state.rows(), k, saved_cells=load_or_build_cells if is_tracked else None
    )


def related_samples(
    workspace: Workspace,
    ids: DataFrame,
    k: int = QUERY_NEIGHBORS,
    approximate: bool = False,
) -> DataFrame:
    """Find the samples related to ``ids`` in the served index, and return them with label names."""
    release = workspace.release()
    search = (saved_search if approximate else served_search)(workspace, release, k)
    related = relationships.related_samples(
        workspace.served_index(release), ids, search
    )
    return relationships.name_labels(related, workspace.served_taxonomy(release))


def related_to(
    workspace: Workspace,
    sha256: Sequence[str],
    k: int = QUERY_NEIGHBORS,
    approximate: bool = False,
) -> DataFrame:
    """Find the related samples for a short list of sample ids, nearest first."""
    ids = workspace.spark.createDataFrame(
        pa.table({"sha256": pa.array(sha256, pa.string())})
    )
    return related_samples(workspace, ids, k, approximate).orderBy(
        "query_sha256", "rank"
    )


def answer_requests(workspace: Workspace, offline: bool = False) -> DataFrame:
    """Answer ``relationship_requests`` from the served index. With ``offline``, no metadata is read."""
    tables = workspace.tables
    release = workspace.release()
    return requests.answer_requests(
        tables.read("relationship_requests"),
        workspace.served_index(release),
        workspace.served_taxonomy(release),
        None if offline else tables.read("sample_objects"),
        served_search(workspace, release),
    )


def write_answers(workspace: Workspace, offline: bool = False) -> DataFrame:
    """Write the answers to all of ``relationship_requests`` to ``answers``."""
    return workspace.save("answers", answer_requests(workspace, offline))


def relationship_graphs(workspace: Workspace, offline: bool = False) -> Graphs:
    """Write a star graph per answered request to the tables ``graph_nodes`` and ``graph_links``."""
    nodes = workspace.save(
        "graph_nodes", graphs.build_star_nodes(answer_requests(workspace, offline))
    )
    return Graphs(nodes, workspace.save("graph_links", graphs.build_star_links(nodes)))


def export_graphs(
    workspace: Workspace, offline: bool = False, compression: str = "gzip"
) -> DataFrame:
    """Write a graph document per answered request to ``graph_documents``, as JSON lines.

    A document contains four full ids per node, so files are compressed unless ``compression`` is ``"none"``.
    """
    documents = graphs.build_star_documents(
        graphs.build_star_nodes(answer_requests(workspace, offline))
    )
    folder = workspace.folder("graph_documents", GRAPH_DOCUMENTS, "json")
    return replace(folder, options={"compression": compression}).replace(documents)


def reports_to_relationships(
    workspace: Workspace, written_at: int, k: int = QUERY_NEIGHBORS
) -> DataFrame:
    """Extract and store features, index them with the latest model, and find the requested related samples."""
    tables = workspace.tables
    workspace.features.rewrite(report_features(tables, written_at))
    index = build_index(workspace)
    search = relationships.build_related_search(index, k, FRESH_LOGIT_DECIMALS)
    related = relationships.related_samples(
        index, tables.read("relationship_requests"), search
    )
    return relationships.name_labels(related, tables.taxonomy)


def _index_state(workspace: Workspace, release: Release | None) -> IndexState:
    if release:
        return workspace.indexes.state(release.model_version)
    index = workspace.served_index(None)
    return IndexState(
        f"input_{files.fingerprint(workspace.spark, index.inputFiles())}", index
    )


def _build_cells(workspace: Workspace, state: IndexState, k: int) -> CellIndex:
    path = f"{_cells_folder(workspace, state, k)}/{time.time_ns()}"
    return relationships.save_cell_index(state.saved, path, k)


def _apply_index_changes(cells: CellIndex, state: IndexState) -> CellIndex:
    if state.changes is None:
        return cells
    return cells.updated(
        *map(relationships.with_label_key, (state.changes, state.rows()))
    )


def _cells_folder(workspace: Workspace, state: IndexState, k: int) -> str:
    """Return the cells path, keyed by the saved index so that another index's cells are never searched."""
    return f"{workspace.path('cells')}/{state.name}_k{k}"
