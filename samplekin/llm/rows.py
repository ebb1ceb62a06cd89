"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PASSTHROUGH_PREFIX = "carried:"


def row_join_key() -> Column:
    """Return the key for joining results to input rows. Handles null ids and duplicate ids with different texts."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def carry(input_df: DataFrame, *fields: Column, **columns: Column) -> DataFrame:
    """Add working columns, prefixing the input columns to avoid name collisions."""
    passthrough = (
        _quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in input_df.columns
    )
    return input_df.select(*passthrough, *fields, *alias_columns(**columns))


def get_passthrough_columns(working_df: DataFrame) -> dict[str, Column]:
    """Return the passthrough columns, keyed by their original names."""
    return {
        name.removeprefix(_PASSTHROUGH_PREFIX): _quoted_col(name)
        for name in working_df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    }


def restore_columns(working_df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the input columns and add results: the working columns in ``names``, plus ``columns``."""
    results = {name: F.col(name) for name in names} | columns
    passthrough = {
        name.lower() if name.lower() in results else name: column
        for name, column in get_passthrough_columns(working_df).items()
    }
    return working_df.select(*alias_columns(**passthrough | results))


def expand_struct(working_df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The generator acts as an optimization barrier. Catalyst would inline a plain projection into
    each filter and lambda that references it, re-evaluating it every time.
    """
    return working_df.select("*", F.inline(F.array(struct)))


def add_result_columns(input_df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``input_df`` as result columns."""
    working_df = carry(input_df, F.inline(F.array(struct)))
    return restore_columns(working_df, *working_df.columns[len(input_df.columns) :])


def build_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(**fields))


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
