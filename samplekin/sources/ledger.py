"""A delivery ledger that tracks a destination's state and the changes not yet sent to it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin import files
from samplekin.operators.changes import TableLayout, compute_state_changes
from samplekin.sources.id_ranges import SampleLookup
from samplekin.sources.merged_table import MAX_DELTAS, MergedTable

_SENT_MARKER = "_SENT"


class DeliveryLedger:
    """Mirrors the destination's rows and their write timestamps so that it never has to be read.

    The ledger acts as a write-ahead log: changes are recorded first and marked once sent. After a
    failure, pending changes are sent before newer ones. Delivery is therefore at-least-once and
    ordered: a row may arrive twice, but never after a row that supersedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        schema = f"{layout.state}, is_new boolean, is_visible boolean, delivery string"
        self._table = MergedTable(spark, path, schema, layout.merge, max_deltas)
        self.layout = layout

    def exists(self) -> bool:
        return self._table.folder.revision() > 0

    def start(self, existing_df: DataFrame) -> None:
        """Initialize the ledger with the destination's existing rows, without sending them."""
        self._table.write_by_id(self.layout.from_rows(existing_df))

    def read(self, lookup: SampleLookup | None = None) -> DataFrame:
        """Return the destination's expected rows once all changes are sent, optionally filtered by ``lookup``."""
        return self._table.read(lookup).select(self.layout.columns)

    def deliver(
        self,
        incoming_df: DataFrame,
        send: Callable[[DataFrame], None],
        delivery_name: str = "",
    ) -> None:
        """Merge incoming state rows and call ``send`` with the inserted or updated rows, if any.

        ``send`` receives all table columns, followed by ``delivery`` (the delivery name) and ``is_new``.
        """
        self._send_pending(send)
        changes_df = compute_state_changes(
            self._table.read(SampleLookup(incoming_df)), incoming_df, self.layout
        )
        self._table.add(changes_df.withColumn("delivery", F.lit(delivery_name)))
        self._send_pending(send)
        self._table.compact()

    def _send_pending(self, send: Callable[[DataFrame], None]) -> None:
        """Send the latest delta if it is pending. Earlier deltas were marked as sent before it was added."""
        commit_log = self._table.folder
        for delta in self._table.deltas()[-1:]:
            if not files.is_file(commit_log.spark, f"{delta.path}/{_SENT_MARKER}"):
                pending_df = commit_log.read([delta]).filter("is_visible")
                if not pending_df.isEmpty():
                    send(pending_df.select(*self.layout.columns, "delivery", "is_new"))
                files.create(commit_log.spark, f"{delta.path}/{_SENT_MARKER}")
