"""Track the samples that a served model has not yet been trained on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin.operators import deltas
from samplekin.sources.commits import CommitLog
from samplekin.sources.id_ranges import SampleLookup
from samplekin.sources.merged_table import MergedTable


class Backlog:
    """A queue of samples pending training, plus a digest of each sample as it was last indexed.

    The digests distinguish real changes from redelivered updates. Enqueue changed samples
    before recording their digests, so that no changes are lost if the job stops between the two steps.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._queue = CommitLog(spark, f"{path}/queue", "sha256 string")
        self._seen = MergedTable(
            spark,
            f"{path}/seen",
            "sha256 string, digest long, revision long",
            _get_latest_digests,
        )

    def exists(self) -> bool:
        return self._seen.folder.revision() > 0

    def start(self, samples: DataFrame) -> None:
        """Initialize the digest table from the full set of wide-format samples."""
        self._seen.folder.write(self._versions(samples))

    def forget(self, changed_samples: DataFrame) -> None:
        """Invalidate the samples' digests so they count as changed until ``note`` records them again."""
        self._seen.add(
            self._versions(changed_samples).withColumn(
                "digest", F.lit(None).cast("long")
            )
        )

    def note(self, changed_samples: DataFrame) -> None:
        """Upsert the digests of the given wide-format samples."""
        self._seen.add(self._versions(changed_samples))
        self._seen.compact()

    def queue(self) -> DataFrame:
        """Return the ``sha256`` of each queued sample."""
        return self._queue.read()

    def set_queue(self, pending_samples: DataFrame) -> None:
        self._queue.write(pending_samples.select("sha256"))

    def mark(self, samples: DataFrame) -> DataFrame:
        """Add ``is_changed`` and ``is_pending`` (changed or queued) flags to stored wide-format samples."""
        flagged_df = deltas.mark_changed(
            samples, self._seen.read(SampleLookup(samples))
        )
        queued_df = self.queue().selectExpr("sha256", "true AS is_queued")
        return flagged_df.join(queued_df.hint("merge"), "sha256", "left").selectExpr(
            *flagged_df.columns, "is_changed OR is_queued IS NOT NULL AS is_pending"
        )

    def _versions(self, samples: DataFrame) -> DataFrame:
        return deltas.versions(samples).selectExpr(
            "*", f"{self._seen.folder.revision() + 1}L AS revision"
        )


def _get_latest_digests(seen: DataFrame) -> DataFrame:
    return seen.groupBy("sha256").agg(
        F.expr("max_by(digest, revision) AS digest"),
        F.expr("max(revision) AS revision"),
    )
