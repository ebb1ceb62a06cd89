import zlib
from collections import Counter, defaultdict

import pytest

from samplekin.llm import queries, sharding
from samplekin.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    mean_size = sizes.total() / num_shards
    tolerance = max(0.05 * mean_size, *(row.size for row in rows))
    assert set(slots) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )


@pytest.mark.parametrize(
    "hot_ids", [range(5_000, 6_000), [None] * 1_000], ids=["copies", "repeated rows"]
)
def test_only_hot_text_is_split_across_shards(spark, hot_ids):
    hot_text = generate_text(-1, 20)
    rows = [(i, generate_text(i // 2, 1 + i // 2 % 40)) for i in range(2_000)] + [
        (doc_id, hot_text) for doc_id in hot_ids
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    sharded_df = sharding.shard_documents(
        add_conflicting_columns(documents(spark, rows), "shard", "size"), 7
    )
    actual = sharded_df.collect()
    assert_balanced_and_contiguous(actual, 7)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in actual)
    shard_counts = Counter(
        text for text, _ in {(row.text, row.shard) for row in actual}
    )
    assert [text for text, num_shards in shard_counts.items() if num_shards > 1] == [
        hot_text
    ]
    assert conflicting_columns_preserved(actual) and not uses_python_udf(sharded_df)


def test_sharding_corrects_undersampling_and_ignores_input_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    docs_df = documents(spark, [(i, generate_text(i, 5)) for i in range(3_000)])
    actual = sharding.shard_documents(docs_df, 3).collect()
    assert_balanced_and_contiguous(actual, 3)
    assert sharding.shard_documents(docs_df.repartition(5), 3).collect() == actual


def test_shards_are_globally_sorted_with_boundaries_near_exact_quantiles(spark):
    docs_df = documents(
        spark, [(i, generate_text(i // 3, 1 + i // 3 % 9)) for i in range(3_000)]
    )
    hashed_df = sharding.shard_documents(docs_df, 4).selectExpr(
        "xxhash64(text)", "xxhash64(doc_id)", "*"
    )
    actual = sorted(hashed_df.collect())
    assert [(row.shard, row.slot) for row in actual] == sorted(
        (row.shard, row.slot) for row in actual
    )
    cumulative_bytes = 0
    shard_bytes = sum(row.size for row in actual) / 4
    for row in actual:
        assert row.shard - 0.05 <= cumulative_bytes / shard_bytes < row.shard + 1.05
        cumulative_bytes += row.size


def test_write_shards_handles_oversized_document(spark, tmp_path):
    rows = [(0, "x" * 2_000_000), (1, "a"), (2, "b")]
    sharding.write_shards(documents(spark, rows), str(tmp_path / "shards"), 16)
    actual = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert sorted((row.doc_id, row.text) for row in actual) == rows
    assert_balanced_and_contiguous(actual, 16)


def test_empty_table(spark):
    assert sharding.shard_documents(documents(spark, []), 4).collect() == []


def test_document_shards_query_on_sample_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.document_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(actual, 16)
    assert {row.doc_id: row.text_crc32 for row in actual} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
