"""Convert stored or string-encoded feature blocks to the model's fixed input shape."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplekin.functions.sql import constant, resize_array_sql, pad_array_sql, quote
from samplekin.model import Scaler
from samplekin.schemas import DENSE_BLOCKS, MAX_CALL_ID, Block

_INTEGER_PATTERN = quote(r"\A *+[0-9]++ *+\z")
_DECIMAL_PATTERN = quote(
    r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
)


def pad_array(values: str, width: int) -> Column:
    """Right-pad an array with zeros to ``width``. Longer arrays are not truncated."""
    return F.expr(pad_array_sql(values, width))


def resize_block(block: Block) -> Column:
    """Truncate or zero-pad a block's column to its width. A null block becomes all zeros."""
    return F.expr(_resize_block_sql(block))


def assemble_dense_features() -> Column:
    """Resize the static-analysis blocks and concatenate them into one feature vector."""
    return F.expr(f"concat({', '.join(map(_resize_block_sql, DENSE_BLOCKS))})")


def min_max_scale(values: str, scaler: Scaler) -> Column:
    """Min-max scale a vector element-wise. Values outside the fitted range are not clipped."""
    mins = constant(scaler.low.tolist(), "array<double>")
    ranges = constant(scaler.span.tolist(), "array<double>")
    return F.expr(f"transform({values}, (x, at) -> (x - {mins}[at]) / {ranges}[at])")


def parse_block(block: Block) -> Column:
    """Truncate a string-encoded block to its width and cast it to numbers. Invalid values become null.

    Call ids must be integers within the vocabulary; other values must be finite decimals.
    """
    if block.element == "int":
        is_valid = (
            f"text RLIKE {_INTEGER_PATTERN} AND try_cast(text AS int) <= {MAX_CALL_ID}"
        )
    else:
        is_valid = f"text RLIKE {_DECIMAL_PATTERN} AND abs(try_cast(text AS double)) < double('inf')"
    parsed_value = f"if({is_valid}, try_cast(text AS {block.element}), NULL)"
    return F.expr(
        f"transform(slice({block.column}, 1, {block.width}), text -> {parsed_value})"
    )


def _resize_block_sql(block: Block) -> str:
    return resize_array_sql(block.column, block.width, f"{block.element}(0)")
