"""Jobs that build the feature store from stored reports, and export features for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samplekin.operators import deltas, features, reports, rules, upserts
from samplekin.schemas import FEATURE_SERVICES, TABLES
from samplekin.session import materialize
from samplekin.sources.markers import Marker
from samplekin.sources.tables import CATALOG_FORMAT, Tables
from samplekin.sources.vocabulary import load_vocabularies
from samplekin.sources.workspace import Workspace


def tagged_analyses(
    tables: Tables, services: Sequence[str] = FEATURE_SERVICES
) -> DataFrame:
    """Return the catalogued analyses for the given services, joined with their sample tags."""
    catalog = reports.filter_service(tables.read("service_catalog"), *services)
    return reports.attach_tags(catalog, tables.read("sample_objects"))


def report_features(tables: Tables, written_at: int) -> DataFrame:
    """Extract long-format feature rows from all stored reports."""
    results = tables.read_spread("service_results")
    return features.extract_features(
        tagged_analyses(tables), results, load_vocabularies(tables), written_at
    )


def validate_reports(workspace: Workspace) -> DataFrame:
    """Write unreadable reports to ``quarantine``, and count each service's reports by outcome."""
    fingerprinted = materialize(
        reports.fingerprint_reports(workspace.tables.read("service_results"))
    )
    workspace.save("quarantine", reports.unreadable_reports(fingerprinted))
    return reports.outcome_counts(fingerprinted)


def stage_reports(
    workspace: Workspace, services: Sequence[str] = FEATURE_SERVICES
) -> DataFrame:
    """Write the deduplicated, tagged reports for the given services to ``staging``."""
    results = reports.filter_service(
        workspace.tables.read("service_results"), *services
    )
    analyses = tagged_analyses(workspace.tables, services)
    workspace.staging.write(reports.attach_reports(analyses, results), services)
    return workspace.staging.read(services)


def rate_rules(workspace: Workspace) -> DataFrame:
    """Write each signature rule's precision and recall for the families it matches to ``rule_families``."""
    read = workspace.tables.read
    taxonomy = workspace.tables.taxonomy
    scanned = rules.scanned_samples(
        read("service_catalog"), read("sample_objects"), taxonomy
    )
    rule_matches = rules.extract_sample_rules(read("service_results"))
    return workspace.save(
        "rule_families", rules.rule_family_metrics(rule_matches, scanned)
    )


def preprocess(workspace: Workspace, service: str, written_at: int) -> DataFrame:
    """Stage one service's reports, log their features and upsert them into the wide table.

    The service and ``written_at`` identify the run: a rerun overwrites its rows in the log.
    """
    vocabularies = load_vocabularies(workspace.tables, [service])
    staged = stage_reports(workspace, [service])
    features_df = features.feature_rows(staged, vocabularies, written_at, [service])
    logged = _write_to_log(workspace, features_df, f"{service}-{written_at}")
    workspace.features.upsert(logged)
    return logged


def build_feature_store(
    workspace: Workspace, written_at: int, adopt: bool = True
) -> DataFrame:
    """Log the features of all services in one pass over the reports, and rewrite the wide table.

    With ``adopt``, the input table ``sample_features`` is merged in as well.
    """
    logged = _write_to_log(
        workspace, report_features(workspace.tables, written_at), f"all-{written_at}"
    )
    workspace.features.rewrite(
        logged, workspace.tables.read("sample_features") if adopt else None
    )
    return workspace.features.read()


def merge_updates(workspace: Workspace) -> DataFrame:
    """Rewrite the wide table with ``sample_features`` and the log ``service_features`` merged in."""
    tables = workspace.tables
    workspace.features.rewrite(
        tables.read("service_features"), tables.read("sample_features")
    )
    return workspace.features.read()


def compact_feature_log(workspace: Workspace) -> DataFrame:
    """Write the latest ``service_features`` row per sample and service to ``latest_features``."""
    latest = upserts.latest_service_features(workspace.tables.read("service_features"))
    return workspace.save("latest_features", latest)


def export_features(
    workspace: Workspace,
    destination: str,
    to_format: str = "parquet",
    to_option: Sequence[tuple[str, str]] = (),
    long: bool = False,
    append: bool = False,
) -> None:
    """Export the current, deduplicated features to a path or table that any Spark reader can open.

    Exports wide rows by default, or with ``long`` the latest row per sample and service in ``feature_log``.
    The destination must not exist unless ``append`` is set, e.g. for a database that upserts.
    """
    if long:
        features_df = upserts.latest_service_features(workspace.feature_log.read())
    else:
        features_df = workspace.current_features()
    writer = features_df.write.mode("append" if append else "errorifexists").options(
        **dict(to_option)
    )
    if to_format == CATALOG_FORMAT:
        writer.saveAsTable(destination)
    else:
        writer.save(destination, to_format)


def export_checkpoint(workspace: Workspace) -> Marker:
    """Return the marker storing the latest ``written_at`` exported by ``export_training_delta``."""
    return Marker(workspace.spark, workspace.path("export_checkpoint"), ["written_at"])


def export_training_delta(workspace: Workspace, first_checkpoint: int = 0) -> DataFrame:
    """Snapshot the wide rows written since the last export to a new folder under ``training_snapshots``.

    The stored checkpoint advances only after the snapshot is complete. If none is stored yet,
    ``first_checkpoint`` is used.
    """
    marker = export_checkpoint(workspace)
    checkpoint = (marker.get() or {"written_at": first_checkpoint})["written_at"]
    snapshots = workspace.folder("training_snapshots", TABLES["sample_features"])
    delta_df = deltas.filter_after_checkpoint(workspace.current_features(), checkpoint)
    snapshot = snapshots.read([snapshots.write(delta_df, f"after-{checkpoint}")])
    next_checkpoint = deltas.advance_checkpoint(snapshot, checkpoint)
    if next_checkpoint != checkpoint:
        marker.set(written_at=next_checkpoint)
    return snapshot.selectExpr(
        "* EXCEPT (written_at)", f"{next_checkpoint}L AS next_checkpoint"
    )


def _write_to_log(workspace: Workspace, df: DataFrame, run_id: str) -> DataFrame:
    log = workspace.feature_log
    return log.read([log.write(df, run_id)])
