"""Serialize many rows into one compressed binary payload, for data passed only between Python tasks.

Spark stores and shuffles a payload without converting its rows, and the columnar layout compresses well.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def serialize(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC, dictionary-encoding repeated strings such as neighbor ids."""
    for i, field in enumerate(table.schema):
        encoded = _dictionary_encode(table[i].combine_chunks())
        table = table.set_column(i, field.with_type(encoded.type), encoded)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize(payload: pa.BinaryScalar) -> pa.Table:
    table = pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    for i, field in enumerate(table.schema):
        if (decoded_field := _decoded_field(field)) != field:
            table = table.set_column(
                i, decoded_field, table[i].cast(decoded_field.type)
            )
    return table


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def to_payload_batch(table: pa.Table, **int_columns: int) -> pa.RecordBatch:
    """Build a single-row batch of ``int_columns`` followed by the serialized ``table`` in ``parcel``."""
    columns = {
        name: pa.array([value], pa.int32()) for name, value in int_columns.items()
    }
    return pa.record_batch(
        columns | {"parcel": pa.array([serialize(table)], pa.binary())}
    )


def _dictionary_encode(values: pa.Array) -> pa.Array:
    """Dictionary-encode low-cardinality strings, recursing into list and struct arrays that have no nulls."""
    data_type = values.type
    if data_type in (pa.string(), pa.large_string()):
        encoded = values.dictionary_encode()
        return encoded if 2 * len(encoded.dictionary) < len(encoded) else values
    if pa.types.is_list(data_type) and not values.null_count:
        elements = _dictionary_encode(values.values)
        list_type = pa.list_(data_type.value_field.with_type(elements.type))
        return pa.ListArray.from_arrays(values.offsets, elements, list_type)
    if pa.types.is_struct(data_type) and data_type.num_fields and not values.null_count:
        columns = list(map(_dictionary_encode, values.flatten()))
        fields = [
            field.with_type(column.type) for field, column in zip(data_type, columns)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)
    return values


def _decoded_field(field: pa.Field) -> pa.Field:
    """Return the field with the type it had before ``_dictionary_encode``."""
    data_type = field.type
    if pa.types.is_list(data_type):
        return field.with_type(pa.list_(_decoded_field(data_type.value_field)))
    if pa.types.is_struct(data_type):
        return field.with_type(pa.struct(map(_decoded_field, data_type)))
    return (
        field.with_type(data_type.value_type)
        if pa.types.is_dictionary(data_type)
        else field
    )
