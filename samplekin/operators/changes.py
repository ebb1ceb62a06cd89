"""Change detection and reconciliation for the long and wide feature tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samplekin.operators import upserts
from samplekin.operators.reports import filter_service
from samplekin.schemas import FEATURE_SERVICES, TABLES

_LONG_SCHEMA = "sha256 string, service_name string, features array<double>, labels array<string>, written_at bigint"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """A feature table's public ``schema`` and the internal ``state`` schema needed to apply updates."""

    name: str
    keys: tuple[str, ...]
    schema: str
    state: str
    from_rows: Transform
    from_updates: Transform
    merge: Transform

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def _select_long_rows(rows: DataFrame) -> DataFrame:
    return rows.select(LONG_LAYOUT.columns)


def _select_long_updates(updates: DataFrame) -> DataFrame:
    return _select_long_rows(filter_service(updates, *FEATURE_SERVICES))


LONG_LAYOUT = TableLayout(
    name="long",
    keys=("sha256", "service_name"),
    schema=_LONG_SCHEMA,
    state=_LONG_SCHEMA,
    from_rows=_select_long_rows,
    from_updates=_select_long_updates,
    merge=upserts.latest_service_features,
)
# A wide row exposes a single write timestamp, but resolving late updates requires one per column.
WIDE_LAYOUT = TableLayout(
    name="wide",
    keys=("sha256",),
    schema=TABLES["sample_features"],
    state=upserts.TIMESTAMPED_SCHEMA,
    from_rows=upserts.stamp_samples,
    from_updates=upserts.stamp_updates,
    merge=upserts.merge,
)


def compute_state_changes(
    current: DataFrame, incoming: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return the state rows inserted or updated by merging ``incoming`` into ``current`` (one row per key).

    ``is_new`` flags inserted keys, and ``is_visible`` flags changes to the table's public
    columns. Rewriting an unchanged value only advances its write timestamp.
    """
    state_columns = StructType.fromDDL(layout.state).names
    visible_expr, state_expr = (
        f"struct({', '.join(names)})" for names in (layout.columns, state_columns)
    )
    before = current.selectExpr(
        *layout.keys,
        f"{visible_expr} AS visible_before",
        f"{state_expr} AS state_before",
    )
    after = layout.merge(current.select(state_columns).unionByName(incoming))
    return (
        after.join(before.hint("merge"), list(layout.keys), "left")
        .filter(f"NOT {state_expr} <=> state_before")
        .selectExpr(
            *state_columns,
            "state_before IS NULL AS is_new",
            f"NOT {visible_expr} <=> visible_before is_visible",
        )
    )


def find_discrepancies(
    actual: DataFrame, expected: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return the keys where ``actual`` differs from ``expected``, which must have one row per key.

    ``problem`` is ``missing``, ``unknown`` (not in ``expected``), ``doubled`` or ``stale``. ``copies`` counts
    the key's rows in ``actual``, and ``columns`` lists the mismatches in any of them; null differs from empty.
    Only a 64-bit digest of each value is shuffled, and duplicate keys are pre-aggregated before the shuffle.
    """
    value_columns = [name for name in layout.columns if name not in layout.keys]
    digest_exprs = [
        *layout.keys,
        *(f"xxhash64({name} IS NULL, {name}) AS {name}" for name in value_columns),
    ]
    combined = actual.selectExpr(*digest_exprs, "true AS is_found").union(
        expected.selectExpr(*digest_exprs, "false")
    )
    mismatch_exprs = ", ".join(
        f"if(min({name}) != max({name}), '{name}', NULL)" for name in value_columns
    )
    by_key = combined.groupBy(*layout.keys).agg(
        F.expr("count_if(is_found) AS copies"),
        F.expr("bool_and(is_found) AS is_unknown"),
        F.expr(f"array_compact(array({mismatch_exprs})) AS columns"),
    )
    problem_expr = """CASE WHEN is_unknown THEN 'unknown' WHEN copies = 0 THEN 'missing'
        WHEN copies > 1 THEN 'doubled' WHEN size(columns) > 0 THEN 'stale' END AS problem"""
    classified = by_key.selectExpr(
        *layout.keys,
        problem_expr,
        "copies",
        "if(is_unknown, array(), columns) AS columns",
    )
    return classified.filter("problem IS NOT NULL")
