import gzip

from samplekin.operators import reports
from tests.support import create_df, get_executed_plan, collect_sorted_rows


def test_reports_are_joined_compressed_and_deduplicated_by_text(spark):
    # Synthetic reports, some of them deliberately corrupt.
    payloads = [gzip.compress(b"one", level) for level in (0, 9)]
    payloads += [
        gzip.compress(b"two"),
        gzip.compress(b""),
        gzip.compress(b"\xff"),
        b"not zipped",
        None,
    ]
    key_schema = "sha256 string, service_name string"
    results_df = create_df(
        spark,
        [("a", "peinfo", payload) for payload in payloads],
        f"{key_schema}, results binary",
    )
    catalog_df = create_df(
        spark, [("a", "peinfo", "tag")], f"{key_schema}, source_tags string"
    )
    staged_df = reports.attach_reports(catalog_df, results_df.repartition(3))
    assert (
        "report_text" not in get_executed_plan(staged_df).split("SortMergeJoin", 1)[1]
    )
    texts_df = staged_df.select("report_text", "source_tags")
    assert collect_sorted_rows(texts_df) == [
        (None, "tag"),
        ("", "tag"),
        ("one", "tag"),
        ("two", "tag"),
    ]
