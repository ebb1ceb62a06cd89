import duckdb
import pytest

from samplekin.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "near_duplicate_groups", "phrase_collocations"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as db:
        db.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = db.sql(getattr(queries_sql, name.upper()))
        actual_df = getattr(queries, name)(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
