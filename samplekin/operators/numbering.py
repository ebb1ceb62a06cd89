"""Scalable row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.operators.joins import with_join_hint
from samplekin.session import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos``, the zero-based row number within each group, and ``group_size``.

    ``order_by`` must be unique within a group, and the ``within`` columns must not be null.

    A ``row_number`` window would sort each group in a single task. Instead, a range-partitioned sort
    splits each group into sorted runs, one per partition it spans, and the window only processes run
    lengths. The sort is materialized because Spark may pick different range boundaries on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).selectExpr(
            "*", "spark_partition_id() _run", "monotonically_increasing_id() _row"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    offsets_df = (
        sorted_df.groupBy(*within, "_run")
        .agg(F.expr("count(*) length"), F.expr("min(_row) first_row"))
        .selectExpr(
            *within,
            "_run",
            f"sum(length) OVER ({partition_clause} ORDER BY _run) - length - first_row AS _shift",
            f"sum(length) OVER ({partition_clause}) AS group_size",
        )
    )
    joined_df = sorted_df.join(
        with_join_hint(materialize(offsets_df)), [*within, "_run"]
    )
    return joined_df.selectExpr(*df.columns, "_row + _shift AS pos", "group_size")
