from samplekin.sources.commits import CommitLog, format_batch_name
from tests.support import collect_sorted_rows


def test_replaying_compacted_batches_is_idempotent(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path), "id bigint")

    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            commit_log.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                format_batch_name("a-b", batch_id),
            )

    append_batches(0, 1, 2)
    commit_log.append(spark.range(9, 10), format_batch_name("another", 0))
    commit_log.pack_batches()
    append_batches(1, 2, 3, 4)
    for _ in range(2):
        commit_log.pack_batches()
    expected_names = [
        "batch-0-of-another",
        "batch-4-of-a-b",
        "through-1-of-a-b",
        "through-3-of-a-b",
    ]
    assert [commit.name for commit in commit_log.live()] == expected_names
    assert collect_sorted_rows(commit_log.read()) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]
    assert len(commit_log.superseded()) == 6
