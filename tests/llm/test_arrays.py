import operator
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import functions as F

from samplekin.llm import arrays


def test_array_expressions_match_python(spark):
    inputs = [
        sorted(i * i % 11 for i in range(n))
        for n in (0, 1, 2, 3, 4, 5, 8, 9, 31, 32, 33)
    ]
    values_col = F.col("values")
    result_df = spark.createDataFrame(
        [(input_values,) for input_values in inputs], "values array<int>"
    ).select(
        values_col,
        arrays.prefix_scan(values_col, operator.add),
        arrays.zip_shifted(values_col, 3, lambda a, b: b - a),
        arrays.count_at_most(values_col, 33, F.lit(4)),
        arrays.total(values_col),
    )
    for input_values, prefix_sums, differences, rank, total in result_df.collect():
        assert prefix_sums == list(accumulate(input_values))
        assert differences == [b - a for a, b in zip(input_values, input_values[3:])]
        assert (rank, total) == (bisect_right(input_values, 4), sum(input_values))
