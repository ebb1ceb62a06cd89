"""Log of served releases, with each release's outcome and holdout metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samplekin.operators.promotion import AccuracyComparison
from samplekin.sources.commits import CommitLog

# Outcomes of the jobs that add a release.
PUBLISHED = "published"
RETRAINED = "retrained"
ONLY_INDEXED = "only indexed"
HELD_BACK = "held back"
ROLLED_BACK = "rolled back"

_FOLD_FIELDS = {
    "fold": "int",
    "test_rows": "bigint",
    "train_rows": "bigint",
    "loss_before": "double",
    "accuracy_before": "double",
    "loss_after": "double",
    "accuracy_after": "double",
}
_FOLDS_TYPE = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in _FOLD_FIELDS.items())}>>"
_ENTRY_SCHEMA = (
    "refresh_no int, model_version bigint, checkpoint bigint, feature_revision bigint, "
    f"delivery string, outcome string, indexed_samples bigint, folds {_FOLDS_TYPE}, "
    + ", ".join(f"{name} double" for name in AccuracyComparison._fields)
)


class Release(NamedTuple):
    """A served model and its index, with the feature table checkpoint and revision they reflect."""

    model_version: int
    checkpoint: int
    feature_revision: int
    delivery: str | None = None
    outcome: str = PUBLISHED


class ReleaseLog:
    """Stores each release and its metrics in a single row, so they are published atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = CommitLog(spark, path, _ENTRY_SCHEMA)

    def latest(self) -> Release | None:
        commits = self._folder.live()
        return (
            Release(*self._folder.read(commits[-1:]).select(*Release._fields).first())
            if commits
            else None
        )

    def latest_of(self, model_version: int) -> Release | None:
        """Return the latest release that served ``model_version``, if any."""
        version_df = self._folder.read().filter(f"model_version = {model_version:d}")
        latest_row = (
            version_df.orderBy(F.desc("refresh_no")).select(*Release._fields).first()
        )
        return latest_row and Release(*latest_row)

    def add(
        self,
        release: Release,
        indexed_samples: int,
        holdout_metrics_df: DataFrame | None = None,
        comparison: AccuracyComparison = AccuracyComparison(),
    ) -> None:
        """Append ``release`` as the latest release. ``holdout_metrics_df`` has one row per fold."""
        refresh_no = self._folder.revision() + 1
        if holdout_metrics_df is None:
            folds_df = self._folder.spark.range(1, numPartitions=1).selectExpr(
                f"CAST(NULL AS {_FOLDS_TYPE}) folds"
            )
        else:
            folds_df = holdout_metrics_df.selectExpr(
                f"sort_array(collect_list(struct({', '.join(_FOLD_FIELDS)}))) AS folds"
            )
        metadata = {
            "refresh_no": refresh_no,
            **release._asdict(),
            "indexed_samples": indexed_samples,
        }
        metadata |= comparison._asdict()
        entry_df = folds_df.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        typed_columns = [
            entry_df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(_ENTRY_SCHEMA)
        ]
        self._folder.write(entry_df.select(typed_columns), f"no_{refresh_no}")

    def decisions(self) -> DataFrame:
        """Return one row per ``refresh_no`` with its ``outcome`` and the accuracies compared, if any."""
        metadata_columns = (
            "refresh_no",
            "delivery",
            "outcome",
            "model_version",
            "indexed_samples",
        )
        return self._folder.read().select(
            *metadata_columns, *AccuracyComparison._fields
        )

    def history(self) -> DataFrame:
        """Return one row per ``refresh_no`` and ``fold``. An unevaluated release has one row with a null fold."""
        return (
            self._folder.read()
            .selectExpr("*", "inline_outer(folds)")
            .selectExpr(
                "refresh_no",
                "fold",
                "model_version",
                "checkpoint AS next_checkpoint",
                "indexed_samples",
                *list(_FOLD_FIELDS)[1:],
            )
        )
