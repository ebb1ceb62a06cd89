"""Split crowds (large groups of moderately similar texts, such as templated pages) without losing matches.

Uses prefix filtering. Each text's shingles are sorted by ascending frequency within its group. Two texts
have no overlap before their first common shingle, so its position in each bounds their similarity (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). Each text gets an edge to
every shingle that could be the first common shingle of a match, and only texts in the same connected
component need to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplekin.llm.batches import iter_slices
from samplekin.llm.neardup.linking import resolve_roots
from samplekin.llm.neardup.signatures import Similarity
from samplekin.operators.joins import salted_join
from samplekin.session import materialize
from samplekin.vectors import to_list_array


def divide_crowds(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members that may have a match, each with a new ``group`` containing all its matches.

    ``members`` must already be materialized.
    """

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (batch[rows] for batch in batches for rows in iter_slices(batch)):
            sets = list(similarity.shingle_sets(chunk))
            yield to_list_array(
                np.concatenate(sets).view(np.int64),
                [len(shingles) for shingles in sets],
            )

    shingled = members.select(
        "group",
        "node",
        F.arrow_udf(compute_shingles, "array<long>")("content").alias("own"),
    )
    # XOR with the group hash to keep groups separate. A hash collision can only add extra candidates.
    entries = materialize(
        shingled.selectExpr(
            "group", "node", "size(own) AS size", "explode_outer(own) AS shingle"
        ).selectExpr("node", "size", "shingle ^ xxhash64(group) AS shingle")
    )
    counts = entries.groupBy("shingle").count()
    shared_shingles = salted_join(
        entries, counts.filter("count > 1"), ["shingle"], spread_by="node"
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    ranked = shared_shingles.withColumn("rest", F.row_number().over(suffix_window))

    # From this shingle onward, a text can share at most ``rest`` shingles, and any matching text has
    # at least ``lead`` other shingles before it.
    percent = similarity.min_percent
    prefixes = materialize(ranked.filter(f"100L * rest >= {percent}L * size"))
    stats = prefixes.groupBy("shingle").agg(
        F.expr("min(size - rest) AS lead"), F.expr("count(*) AS holders")
    )
    edges = salted_join(
        prefixes, stats.filter("holders > 1"), ["shingle"], "node"
    ).filter(f"100L * rest >= {percent}L * (size + lead)")
    # Node IDs are non-negative, so map shingles to negative IDs to avoid collisions.
    roots = resolve_roots(
        edges.selectExpr("node AS a", "~shiftrightunsigned(shingle, 1) AS b")
    )
    return members.drop("group").join(
        roots.withColumnRenamed("root", "group").hint("merge"), "node"
    )
