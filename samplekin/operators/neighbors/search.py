"""Selects an exact search strategy from the measured sizes of the corpus and the queries.

If either side is small, it is broadcast so that the large side is searched in place. If both are
large, they are co-partitioned by cell.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplekin.operators.neighbors import copies, geometry, lists
from samplekin.operators.neighbors.block import Block
from samplekin.operators.neighbors.cells import CellIndex, CellSearch
from samplekin.session import scratch_folder
from samplekin.vectors import rechunk, to_matrix

# Maximum size in bytes for broadcasting either side. Set to 0 to always use the cell search.
BROADCAST_SETTING = "spark.samplekin.neighbors.broadcastBytes"
BROADCAST_THRESHOLD_BYTES = 64 << 20
# Number of corpus points searched per chunk when the queries are broadcast.
POINTS_PER_PART = 65_536


class Search(Protocol):
    """A nearest-neighbour search over a prepared corpus, reusable across query DataFrames."""

    def nearest(self, queries: DataFrame) -> DataFrame: ...


def exact_search(
    corpus: DataFrame,
    k: int,
    carry: Sequence[str] = ("sha256",),
    decimals: int | None = None,
    load_index: Callable[[], CellIndex] | None = None,
    queries_per_task: int | None = None,
) -> Search:
    """Create an exact search. ``corpus`` is read several times, so materialize it first if it is expensive.

    With ``decimals``, distances are rounded before the nearest are selected. If a cell index is needed,
    ``load_index`` is called to get it; by default, a temporary one is built for this search.
    ``queries_per_task`` limits the partition size of a large result.
    """
    return _AdaptiveSearch(
        _prepare_corpus(corpus, k, carry),
        k,
        tuple(carry),
        decimals,
        load_index,
        queries_per_task,
    )


def approximate_search(
    corpus: DataFrame,
    k: int,
    reach: float,
    carry: Sequence[str] = ("sha256",),
    queries_per_task: int | None = None,
) -> Search:
    """Create a search that prunes cells beyond ``reach`` times a query's radius; see ``CellSearch``.

    Results depend on the cell partitioning, so a cell index is used regardless of input sizes.
    """
    index = CellIndex.build(
        _prepare_corpus(corpus, k, carry), k, scratch_folder(corpus.sparkSession)
    )
    return CellSearch(index, k, carry, reach=reach, queries_per_task=queries_per_task)


def _prepare_corpus(corpus: DataFrame, k: int, carry: Sequence[str]) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    return corpus.select("embedding", *lists.with_tie_break(carry))


@dataclass(frozen=True)
class _AdaptiveSearch:
    corpus: DataFrame
    k: int
    carry: tuple[str, ...]
    decimals: int | None
    saved_cells: Callable[[], CellIndex] | None
    queries_per_task: int | None

    def nearest(self, queries: DataFrame) -> DataFrame:
        if self._small_corpus:
            return self._at_the_queries(queries)
        # Each corpus chunk emits k matches per query, so cap the queries to keep output within the chunk size.
        if (
            query_table := _collect_if_small(queries, POINTS_PER_PART // self.k)
        ) is not None:
            return self._at_the_corpus(query_table, queries.drop("embedding").schema)
        return self._cells.nearest(queries)

    @cached_property
    def _small_corpus(self) -> Broadcast | None:
        row_bytes = (
            "8 * size(embedding) + octet_length(string(struct(* EXCEPT (embedding))))"
        )
        if (
            self.corpus.selectExpr(f"sum({row_bytes})").first()[0] or 0
        ) > _broadcast_limit(self.corpus):
            return None
        points = (
            copies.limit_duplicates(self.corpus, self.k).toArrow().sort_by("sha256")
        )
        return self.corpus.sparkSession.sparkContext.broadcast(
            (points, _fit_local_pivots(points, self.k))
        )

    @cached_property
    def _cells(self) -> CellSearch:
        if self.saved_cells:
            index = self.saved_cells()
        else:
            index = CellIndex.build(
                self.corpus, self.k, scratch_folder(self.corpus.sparkSession)
            )
        return CellSearch(
            index,
            self.k,
            self.carry,
            self.decimals,
            queries_per_task=self.queries_per_task,
        )

    def _at_the_queries(self, queries: DataFrame) -> DataFrame:
        broadcast_corpus = self._small_corpus
        block_args = (self.k, self.carry, self.decimals)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            points, pivots = broadcast_corpus.value
            return Block(points, *block_args, pivots).search(
                map(copies.fold_copies, batches)
            )

        # Queries are small but expensive to process, so partitions sized by bytes would leave cores idle.
        num_partitions = queries.sparkSession.sparkContext.defaultParallelism
        if self.queries_per_task:
            num_partitions = max(
                num_partitions, math.ceil(queries.count() / self.queries_per_task)
            )
        repartitioned_df = queries.repartition(
            num_partitions, *queries.drop("embedding").columns
        )
        output_schema = copies.collapsed_schema(queries).add(
            lists.neighbors_field(self.corpus, self.carry)
        )
        return copies.expand_duplicates(
            repartitioned_df.mapInArrow(search_partition, output_schema)
        )

    def _at_the_corpus(self, queries: pa.Table, key_schema: StructType) -> DataFrame:
        fields = lists.with_tie_break(self.carry)
        block_args = (self.k, fields, self.decimals)
        broadcast_queries = self.corpus.sparkSession.sparkContext.broadcast(queries)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk(batches, POINTS_PER_PART):
                for results in Block(chunk.sort_by("sha256"), *block_args).search(
                    broadcast_queries.value.to_batches()
                ):
                    yield results.drop_columns("embedding")

        output_schema = StructType(
            [*key_schema, lists.neighbors_field(self.corpus, fields)]
        )
        partial_df = self.corpus.mapInArrow(search_partition, output_schema)
        # A task's lists for a query share one merge branch, so a retry can safely chunk its input differently.
        partial_df = partial_df.selectExpr(
            "*", f"spark_partition_id() % {lists.MERGE_FAN_IN} AS _branch"
        )
        top_k_expr = lists.merge_neighbor_lists(self.k)
        merged_df = (
            partial_df.groupBy(*key_schema.names, "_branch")
            .agg(top_k_expr)
            .groupBy(*key_schema.names)
            .agg(top_k_expr)
        )
        return lists.select_neighbor_fields(merged_df, self.carry)


def _fit_local_pivots(points: pa.Table, k: int) -> np.ndarray | None:
    num_cells = geometry.cell_count(len(points), k)
    if num_cells == 1:
        return None
    sample_indices = np.random.default_rng(0).permutation(len(points))[
        : geometry.sample_size(num_cells)
    ]
    return geometry.fit_pivots(
        to_matrix(points["embedding"].take(sample_indices)), num_cells
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_THRESHOLD_BYTES))
    )


def _collect_if_small(queries: DataFrame, max_rows: int) -> pa.Table | None:
    head = [row.asDict(recursive=True) for row in queries.take(max_rows + 1)]
    table = pa.Table.from_pylist(head, to_arrow_schema(queries.schema.toNullable()))
    return (
        table
        if len(table) <= max_rows and table.nbytes <= _broadcast_limit(queries)
        else None
    )
