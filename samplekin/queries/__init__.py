"""Predefined queries: functions of ``(spark, data_dir)`` over a folder of Parquet input tables.

They run the operators and jobs with standard settings, and write any output to a temporary
workspace. Where a query can be expressed in plain SQL, the sibling module ``<area>_sql`` holds the
equivalent DuckDB statement, which the tests use as a reference implementation.
"""

# Fixed timestamps, in epoch seconds, so that query results are deterministic.
RUN_TIME = 1_711_929_600  # 2024-04-01, write time of newly extracted features
LAST_TRAINED = 1_707_955_200  # 2024-02-15, after which feature rows count as new
FIRST_REFRESH = (
    1_709_856_000  # 2024-03-08, when the first of two successive refreshes runs
)
