"""Array expressions that run in near-linear time in the document length."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant(value: list | dict, schema: str) -> Column:
    """Build a nested literal that is sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or max, in log n passes of doubling stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)

        def combine_at_stride(value: Column, i: Column) -> Column:
            return F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value)

        return F.transform(acc, combine_at_stride)

    def scan(array: Column) -> Column:
        last_level = F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_step)

    return let(values, scan)


def zip_shifted(
    values: Column, shift: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return ``combine(values[i], values[i + shift])`` for every ``i`` where both indices are in bounds."""

    def zip_slices(array: Column) -> Column:
        num_pairs = F.greatest(F.size(array) - shift, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, num_pairs), F.slice(array, 1 + shift, num_pairs), combine
        )

    return let(values, zip_slices)


def count_at_most(sorted_values: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of size ``length``, using binary search."""
    strides = F.lit(
        [1 << level for level in reversed(range(max(length, 1).bit_length()))]
    )

    def search_step(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), search_step)
