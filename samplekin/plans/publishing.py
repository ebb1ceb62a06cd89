"""Jobs that sync the long and wide feature tables to destinations read by downstream consumers.

Each destination has a ledger in the workspace that tracks the write time of each value. A delivery is
merged into the ledger, and only inserted or updated rows are sent. Both merges take maxima, so updates
may be split, reordered and replayed freely, and an interrupted delivery is completed by the next one.
"""

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from samplekin.operators.changes import (
    LONG_LAYOUT,
    WIDE_LAYOUT,
    TableLayout,
    find_discrepancies,
)
from samplekin.operators.joins import with_join_hint
from samplekin.session import materialize
from samplekin.sources.destinations import CatalogTable, Destination, DirectoryTable
from samplekin.sources.id_ranges import SampleLookup
from samplekin.sources.ledger import DeliveryLedger
from samplekin.sources.tables import FILE_FORMATS
from samplekin.sources.workspace import Workspace


class Sink(NamedTuple):
    """A destination's ledger, and the callback that writes changed rows to the destination."""

    ledger: DeliveryLedger
    send: Callable[[DataFrame], None]


def publish_features(
    workspace: Workspace, long: Destination, wide: Destination, adopt: bool = True
) -> None:
    """Upsert the log ``service_features`` into a long and a wide table that any Spark reader can open.

    Both are folders or file-based catalog tables, and their existing samples are preserved.
    With ``adopt``, the input table ``sample_features`` is upserted into the wide table first.
    """
    sinks = create_table_sink(workspace, long, LONG_LAYOUT), create_table_sink(
        workspace, wide, WIDE_LAYOUT
    )
    if adopt:
        deliver_rows(workspace.tables.read("sample_features"), sinks[1])
    deliver(workspace.tables.read("service_features"), sinks)


def deliver_changes(
    workspace: Workspace,
    long: Destination,
    wide: Destination,
    adopt: bool = True,
    delivery: str | None = None,
) -> None:
    """Send only the rows that ``service_features`` inserts or updates to destinations that upsert by key.

    Destinations can use any Spark data source, and writes are append-only. With ``adopt``, a wide
    destination with no prior deliveries is assumed to contain the input table ``sample_features``.
    If a ``delivery`` name is given, the ``delivery`` and ``is_new`` columns are sent as well.
    """
    sinks = create_upsert_sinks(
        workspace, long, wide, adopt, traced=delivery is not None
    )
    deliver(workspace.tables.read("service_features"), sinks, delivery or "")


def audit_destinations(
    workspace: Workspace, long: Destination, wide: Destination, repair: bool = False
) -> DataFrame:
    """Reconcile both destinations with their ledgers, and write discrepancies to ``destination_audit``.

    Deliveries rely on the ledger, so they cannot detect a restored backup or another writer's edit. With
    ``repair``, rows for missing, stale and duplicate keys are resent: file-based tables are swapped
    as in ``publish_features``, and other destinations are appended to. Unknown keys are only reported.
    """
    targets = (long, LONG_LAYOUT), (wide, WIDE_LAYOUT)
    discrepancies = [_audit_destination(workspace, *target) for target in targets]
    report = workspace.save(
        "destination_audit",
        discrepancies[0].unionByName(discrepancies[1], allowMissingColumns=True),
    )
    if repair:
        for destination, layout in targets:
            to_repair = report.filter(
                f"destination = '{layout.name}' AND problem != 'unknown'"
            )
            _resend(workspace, destination, layout, to_repair.select(*layout.keys))
    return report


def deliver(updates: DataFrame, sinks: Sequence[Sink], delivery: str = "") -> None:
    """Apply one batch of long-format updates to each sink, ignoring rows from non-feature services.

    A long table keeps the latest row per sample and service. In a wide table, an update sets its own block
    and the labels, skipping any column that has a newer value. Sinks are written concurrently,
    and ``updates`` is read several times, so materialize it first if it may change between reads.
    """

    @inheritable_thread_target(updates.sparkSession)
    def deliver_to_sink(sink: Sink) -> None:
        sink.ledger.deliver(
            sink.ledger.layout.from_updates(updates), sink.send, delivery
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(deliver_to_sink, sinks))


def deliver_rows(df: DataFrame, sink: Sink) -> None:
    """Upsert rows already in the destination's schema. A row's ``written_at`` applies to all its values."""
    sink.ledger.deliver(sink.ledger.layout.from_rows(df), sink.send)


def create_upsert_sinks(
    workspace: Workspace,
    long: Destination,
    wide: Destination,
    adopt: bool = True,
    traced: bool = False,
) -> tuple[Sink, Sink]:
    """Create sinks that append to both destinations, including ``delivery`` and ``is_new`` if ``traced``."""

    def create_sink(destination: Destination, layout: TableLayout) -> Sink:
        def send(df: DataFrame) -> None:
            destination.append(df if traced else df.select(layout.columns))

        return Sink(_open_ledger(workspace, destination, layout), send)

    long_sink = create_sink(long, LONG_LAYOUT)
    wide_sink = create_sink(wide, WIDE_LAYOUT)
    if adopt and not wide_sink.ledger.exists():
        wide_sink.ledger.start(workspace.tables.read("sample_features"))
    return long_sink, wide_sink


def create_table_sink(
    workspace: Workspace, destination: Destination, layout: TableLayout
) -> Sink:
    """Create a sink for a file-based table.

    Existing rows seed the ledger on first use, and an empty table is restored from the ledger.
    """
    spark = workspace.spark
    if destination.in_catalog:
        versions_folder = _destination_state_folder(
            workspace, "published", destination, layout
        )
        table = CatalogTable(spark, destination, layout.schema, versions_folder)
    else:
        table = DirectoryTable(spark, destination, layout.schema)
    ledger = _open_ledger(workspace, destination, layout)
    existing_df = table.open()
    if existing_df.isEmpty():
        if ledger.exists():
            table.upsert(ledger.read(), layout.keys)
    elif not ledger.exists():
        ledger.start(existing_df)
    return Sink(ledger, lambda df: table.upsert(df.select(layout.columns), layout.keys))


def _audit_destination(
    workspace: Workspace, destination: Destination, layout: TableLayout
) -> DataFrame:
    ledger = _open_ledger(workspace, destination, layout)
    if not ledger.exists():
        raise LookupError(
            f"this workspace has delivered no {layout.name} rows to {destination.name}"
        )
    discrepancies = find_discrepancies(
        destination.read(workspace.spark, layout.schema), ledger.read(), layout
    )
    return discrepancies.selectExpr(f"'{layout.name}' AS destination", "*")


def _resend(
    workspace: Workspace, destination: Destination, layout: TableLayout, keys: DataFrame
) -> None:
    if keys.isEmpty():
        return
    ledger_df = _open_ledger(workspace, destination, layout).read(SampleLookup(keys))
    resend_df = materialize(
        ledger_df.join(with_join_hint(keys), list(layout.keys), "left_semi")
    )
    if destination.format in FILE_FORMATS:
        create_table_sink(workspace, destination, layout).send(resend_df)
    else:
        destination.append(resend_df)


def _open_ledger(
    workspace: Workspace, destination: Destination, layout: TableLayout
) -> DeliveryLedger:
    return DeliveryLedger(
        workspace.spark,
        _destination_state_folder(workspace, "ledgers", destination, layout),
        layout,
    )


def _destination_state_folder(
    workspace: Workspace, output: str, destination: Destination, layout: TableLayout
) -> str:
    digest = hashlib.sha256(destination.name.rstrip("/").encode()).hexdigest()[:16]
    return f"{workspace.path(output)}/{layout.name}-{digest}"
