import numpy as np
import pyarrow as pa
import pytest

from samplekin import parcels
from samplekin.vectors import to_list_array
from tests.support import sample_id


@pytest.mark.parametrize(
    "texts", [[], ["a", "b"], [None] * 5, ["ü", None, "", "ü"] * 9]
)
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_round_trip_preserves_rows_and_schema(texts, kind):
    table = pa.table({"text": pa.array(texts, kind), "number": np.arange(len(texts))})
    table = pa.concat_tables([table, table])[1:]
    assert parcels.deserialize(pa.scalar(parcels.serialize(table))) == table


def test_repeated_ids_are_dictionary_encoded():
    ids = pa.array(map(sample_id, range(1_000)))
    table = pa.table(
        {"sha256": ids.take(np.random.default_rng(0).integers(len(ids), size=100_000))}
    )
    assert len(parcels.serialize(table)) < 3 * len(table)


def test_repeated_ids_in_lists_are_dictionary_encoded():
    ids = pa.array(map(sample_id, range(1_000)))
    sampled_ids = ids.take(np.random.default_rng(0).integers(len(ids), size=100_000))
    table = pa.table(
        {
            "neighbors": to_list_array(
                pa.StructArray.from_arrays([sampled_ids], ["sha256"]), [100] * 1_000
            )
        }
    )
    assert len(parcels.serialize(table)) < 3 * len(sampled_ids)
    assert parcels.deserialize(pa.scalar(parcels.serialize(table[3:]))) == table[3:]


@pytest.mark.parametrize(
    "lists", [[], [[]], [None, [{"id": "a"}] * 5], [[None, {"id": None}] * 5]]
)
def test_round_trip_preserves_nested_nulls_and_empty_lists(lists):
    table = pa.table(
        {"lists": pa.array(lists, pa.list_(pa.struct({"id": pa.string()})))}
    )
    assert parcels.deserialize(pa.scalar(parcels.serialize(table))) == table
