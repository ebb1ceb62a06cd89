"""Incremental detection of undelivered feature rows, by timestamp checkpoint or content hash."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.operators.joins import with_join_hint
from samplekin.schemas import BLOCK_COLUMNS
from samplekin.session import collect_bounded, materialize, scratch_folder

MAX_DAYS = 100_000

_MICROSECONDS_PER_DAY = 86_400_000_000
_DIGEST_EXPR = f"xxhash64({', '.join(f'array_size({c}), {c}' for c in (*BLOCK_COLUMNS, 'labels'))}) AS digest"


def filter_after_checkpoint(df: DataFrame, checkpoint: int) -> DataFrame:
    """Return the rows written strictly after the checkpoint."""
    return df.filter(f"written_at > {checkpoint:d}")


def versions(samples: DataFrame) -> DataFrame:
    """Return ``sha256, digest`` for each wide row. The digest covers all feature blocks and labels."""
    return samples.selectExpr("sha256", _DIGEST_EXPR)


def mark_changed(samples: DataFrame, seen_versions: DataFrame) -> DataFrame:
    """Add ``is_changed``, true for wide rows with no match in ``seen_versions`` (the output of ``versions``)."""
    seen_digests = seen_versions.selectExpr("sha256", "digest", "true AS is_seen").hint(
        "merge"
    )
    joined = samples.selectExpr("*", _DIGEST_EXPR).join(
        seen_digests, ["sha256", "digest"], "left"
    )
    return joined.selectExpr(*samples.columns, "is_seen IS NULL AS is_changed")


def advance_checkpoint(delivered: DataFrame, checkpoint: int) -> int:
    """Return the latest write timestamp of the delivered rows, or ``checkpoint`` if none is later."""
    return delivered.selectExpr(f"greatest(max(written_at), {checkpoint:d}L)").first()[
        0
    ]


def arrival_day() -> Column:
    """Return the UTC date of ``arrived_at``, regardless of the session time zone."""
    micros_expr = "unix_micros(arrived_at)"
    epoch_day_expr = f"({micros_expr} - pmod({micros_expr}, {_MICROSECONDS_PER_DAY})) div {_MICROSECONDS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({epoch_day_expr}))")


def iter_daily_batches(log: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each arrival day with its rows, oldest first. The log is read only once."""
    spark = log.sparkSession
    log_with_day = log.withColumn("day", arrival_day())
    path = f"{scratch_folder(spark)}/days"
    log_with_day.write.partitionBy("day").parquet(path)
    partitioned = spark.read.schema(log_with_day.schema).parquet(path)
    for (day,) in collect_bounded(
        partitioned.select("day").distinct().orderBy("day"),
        MAX_DAYS,
        "the list of days",
    ):
        yield day, partitioned.filter(F.col("day").eqNullSafe(day)).drop("day")


def summarize_daily_fetches(log: DataFrame, checkpoint: int = 0) -> DataFrame:
    """Count the rows delivered, and the late rows permanently skipped, by a fetch at the end of each UTC day.

    Each fetch advances the checkpoint to the latest write timestamp seen so far, so the checkpoints are a
    running maximum over a table with one row per calendar day.
    """
    arrivals = log.select(arrival_day().alias("fetch_day"), "written_at")
    running_max_expr = "max(newest) OVER (ORDER BY fetch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_checkpoints = (
        arrivals.groupBy("fetch_day")
        .agg(F.expr("max(written_at) AS newest"))
        .selectExpr(
            "fetch_day",
            f"greatest({running_max_expr}, {checkpoint:d}L) AS checkpoint_before",
        )
    )
    return (
        arrivals.join(with_join_hint(materialize(daily_checkpoints)), "fetch_day")
        .groupBy("fetch_day", "checkpoint_before")
        .agg(
            F.expr("greatest(max(written_at), checkpoint_before) AS checkpoint_after"),
            F.expr("count_if(written_at > checkpoint_before) AS delivered_rows"),
            F.expr("count_if(written_at <= checkpoint_before) AS skipped_rows"),
        )
    )
