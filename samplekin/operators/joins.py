"""Equi-joins that handle data skew and inaccurate size estimates.

Hot keys are salted: their left rows are distributed across several salt buckets (the ``LANE``
column), and their right rows are replicated to each bucket. Other keys use a single bucket, so the
right side barely grows. Unlike adaptive skew handling, this also works when the join multiplies
rows, or when a later step reuses the join's partitioning.

Spark estimates a table's size from its files. After decompressing, exploding or a neighbour search
it can be hundreds of times larger, so such tables use a sort-merge join unless a count confirms
that they are small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.session import materialize

LANE = "_lane"

# Broadcast threshold for narrow rows, such as ids or counts: a few dozen megabytes.
MAX_BROADCAST_ROWS = 200_000
# Broadcast threshold for rows of any width, measured by casting them to strings.
MAX_BROADCAST_BYTES = 32 << 20
# A key outside the most frequent MAX_HOT_KEYS holds less than 1 / MAX_HOT_KEYS of the rows and is
# joined unsalted, which bounds the size of the broadcast hot key list.
MAX_HOT_KEYS = 10_000
MAX_LANES = 10_000

_BYTES = "sum(octet_length(string(struct(*))))"


def with_join_hint(narrow_df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within the threshold, otherwise a sort-merge hint."""
    return narrow_df.hint(
        "broadcast" if narrow_df.count() <= MAX_BROADCAST_ROWS else "merge"
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``sha256`` is in ``ids``. Small id sets are broadcast to avoid shuffling ``df``."""
    return df.join(
        with_join_hint(ids.select("sha256").distinct()), "sha256", "left_semi"
    )


def prefilter_for_join(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``ids`` on ``sha256`` if the ids can be broadcast, otherwise return it unchanged.

    This avoids shuffling a large table to join it to a small batch.
    """
    filtered_df = _try_broadcast_semi_join(df, ids)
    return df if filtered_df is None else filtered_df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, ids: DataFrame, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table unique on ``sha256``. ``ids`` must contain every id in ``df``."""
    filtered_df = _try_broadcast_semi_join(lookup_df, ids)
    if filtered_df is not None:
        lookup_df = materialize(filtered_df)
        if (lookup_df.selectExpr(_BYTES).first()[0] or 0) <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(lookup_df), "sha256", "left")
    return salted_join(df, lookup_df, ["sha256"], spread_by, "left")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_lane: int
) -> DataFrame:
    """Return the keys that need salting, with their bucket count in ``_lanes``. Reads only the key columns."""
    counts = df.groupBy(*keys).count().filter(f"count > {rows_per_lane}")
    top_keys = counts.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS)
    return top_keys.selectExpr(
        *keys, f"int(least(ceil(count / {rows_per_lane}), {MAX_LANES})) AS _lanes"
    )


def join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join, keeping ``LANE`` so a later grouping can reuse the partitioning.

    A left row's salt is a hash of its ``spread_by`` column, so it is deterministic across task retries.
    """
    keys, hot = list(keys), F.broadcast(hot)
    # Rows with a null join key never match, so they can be spread across all salt buckets.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    num_buckets = f"if({has_null_key}, {MAX_LANES}, _lanes)"
    salt_expr = (
        f"if({num_buckets} IS NULL, 0, int(pmod(xxhash64({spread_by}), {num_buckets})))"
    )
    all_salts_expr = "explode(sequence(0, coalesce(_lanes, 1) - 1))"
    left = left.join(hot, keys, "left").selectExpr(
        "* EXCEPT (_lanes)", f"{salt_expr} AS {LANE}"
    )
    right = right.join(hot, keys, "left").selectExpr(
        "* EXCEPT (_lanes)", f"{all_salts_expr} AS {LANE}"
    )
    return left.hint("merge").join(right, [*keys, LANE], how)


def salted_join_wide(
    left: DataFrame,
    wide: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Run a salted inner join. If ``left`` is small, ``wide`` rows are shuffled only for hot keys."""
    row_count, size_bytes = left.selectExpr("count(*)", _BYTES).first()
    if row_count > MAX_BROADCAST_ROWS or (size_bytes or 0) > MAX_BROADCAST_BYTES:
        return join_with_salt(left, wide, keys, hot, spread_by).drop(LANE)
    keys, hot = list(keys), materialize(hot)
    unsalted_df = wide.join(
        F.broadcast(left.join(F.broadcast(hot), keys, "left_anti")), keys
    )
    if hot.isEmpty():
        return unsalted_df
    salted_df = join_with_salt(
        left, wide.join(F.broadcast(hot), keys, "left_semi"), keys, hot, spread_by
    )
    return salted_df.drop(LANE).unionByName(unsalted_df)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_lane: int = 20_000,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` with salting. ``left`` is read twice, so materialize it first."""
    hot = find_skewed_keys(left, keys, rows_per_lane)
    return join_with_salt(left, right, keys, hot, spread_by, how).drop(LANE)


def _try_broadcast_semi_join(df: DataFrame, ids: DataFrame) -> DataFrame | None:
    distinct_ids = ids.select("sha256").distinct()
    if distinct_ids.count() > MAX_BROADCAST_ROWS:
        return None
    return df.join(F.broadcast(distinct_ids), "sha256", "left_semi")
