"""Distributed k-nearest-neighbour search for a corpus of any size.

The corpus is partitioned into Voronoi cells around pivots, following Lu et al., "Efficient Processing
of k Nearest Neighbor Joins using MapReduce" (VLDB 2012). The search has three stages:

1. Assign each query to a nearby *home cell*. The distance to its k-th nearest point there is the
   query's search radius.
2. Search only the other (*remote*) cells within that radius for closer matches.
3. Merge the remote matches with the home cell's top k. Most neighbours are in the home cell, so
   recomputing them is much cheaper than shuffling them. Stage 1 results are reused in only two cases:
   when there are few queries relative to points, which avoids shuffling the points again, and when
   small output partitions are requested, since each would need all of its home cell's points.

To handle skew, large cells are split into parts, with only the first used for the home search, and
queries to hot cells are spread across salt buckets. A task loads one part, subdivides it into finer
cells, and prunes those with the same bound. Queries are streamed through the task; in the last stage
they arrive in bundles, each with its remote matches.

Points, queries and matches are shuffled as compressed payloads, directly to the task that needs them.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplekin import files, parcels
from samplekin.functions.sql import constant
from samplekin.operators.joins import with_join_hint
from samplekin.operators.neighbors import copies, geometry, lists
from samplekin.operators.neighbors.block import Block, rounding_margin
from samplekin.session import collect_bounded, materialize
from samplekin.vectors import from_matrix, rechunk, to_list_array, to_matrix

POINTS_PER_PART = 2 * geometry.MAX_MEAN_CELL_SIZE
# Points are replicated to every salt bucket, so a bucket should have about as many queries as points.
QUERIES_PER_SALT_BUCKET = POINTS_PER_PART
# Each query can have up to k remote matches, so bundles are sized by match count.
FINDS_PER_BUNDLE = 400_000
# A point with its embedding takes at least as much space as this many matches.
MATCHES_PER_POINT = 3
MAX_TASKS = 50_000

_ROWS_PER_BATCH = 65_536
# Query ID = home group ID * _GROUP_SPAN + the query's offset within that group.
_GROUP_SPAN = 1 << 32
# Payloads within a group are sorted by _turn, with points first.
_SHUFFLE_SCHEMA = "_group int, _turn int, parcel binary"
_POINTS_SORT_ORDER = -1

Batches = Iterable[pa.RecordBatch]
Tables = Iterable[pa.Table]


@dataclass(frozen=True, eq=False)
class CellIndex:
    """A corpus indexed by cell, supporting searches for up to ``max_k`` neighbours."""

    points: DataFrame
    pivots: np.ndarray
    sizes: np.ndarray
    max_k: int

    @classmethod
    def build(
        cls, corpus: DataFrame, max_k: int, path: str, cells: int | None = None
    ) -> "CellIndex":
        """Build an index in the new directory ``path``. ``cells`` defaults to a count suited to the corpus."""
        num_points = corpus.count()
        cells = cells or geometry.cell_count(num_points, max_k)
        sample = to_matrix(
            sample_points(corpus, num_points, geometry.sample_size(cells)).toArrow()[
                "embedding"
            ]
        )
        pivots = geometry.fit_pivots(sample, cells) if len(sample) else np.zeros((1, 1))
        assigned_df = _assign_cells(
            copies.drop_excess_duplicates(corpus, max_k), pivots
        )
        assigned_df.sortWithinPartitions("_cell").write.parquet(
            f"{path}/points", compression="zstd"
        )
        spark = corpus.sparkSession
        points_df = spark.read.schema(assigned_df.schema).parquet(f"{path}/points")
        sizes = _cell_counts(points_df, len(pivots))
        metadata = pa.table(
            {
                "cell": np.arange(len(pivots)),
                "pivot": from_matrix(pivots),
                "size": sizes,
            }
        )
        metadata_df = spark.createDataFrame(metadata).selectExpr(
            "*", f"{max_k} AS max_k"
        )
        metadata_df.coalesce(1).write.parquet(f"{path}/cells")
        return cls(points_df, pivots, sizes, max_k)

    @classmethod
    def newest(cls, spark: SparkSession, base_dir: str) -> "CellIndex":
        """Load the fully written index under ``base_dir`` whose subdirectory name sorts last."""
        marker = "/cells/_SUCCESS"
        marker_paths = files.glob(spark, base_dir, f"*{marker}")
        if not marker_paths:
            raise LookupError(f"no cells have been built in {base_dir}")
        return cls.load(spark, max(marker_paths).removesuffix(marker))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CellIndex":
        """Load the index that ``build`` wrote to ``path``."""
        metadata = collect_bounded(
            spark.read.parquet(f"{path}/cells"), geometry.MAX_CELLS, "the cell list"
        )
        _, pivots, sizes, max_ks = zip(*sorted(metadata))
        return cls(
            spark.read.parquet(f"{path}/points"),
            np.array(pivots),
            np.array(sizes),
            max_ks[0],
        )

    def updated(self, changes: DataFrame, corpus: DataFrame) -> "CellIndex":
        """Return the index with ``changes`` applied. ``corpus`` must already reflect those changes.

        Each change is an upsert, or a delete if its embedding is null. Pivots and stored points are
        not rewritten: changed points are filtered out, and only new rows are assigned to cells. If a
        removed point had duplicates that were dropped as excess, the next is backfilled from ``corpus``.
        """
        changes = materialize(changes)
        changed_ids = with_join_hint(changes.select("sha256"))
        upserts = changes.where("embedding IS NOT NULL")
        unchanged = self.points.join(changed_ids, "sha256", "left_anti")
        backfill_hashes = copies.find_frequent_embeddings(
            self.points,
            self.points.join(changed_ids, "sha256", "left_semi"),
            self.max_k,
        )
        if not backfill_hashes.isEmpty():
            unchanged = copies.filter_by_embedding_hash(
                unchanged, backfill_hashes, "left_anti"
            )
            backfill = copies.filter_by_embedding_hash(corpus, backfill_hashes)
            upserts = copies.filter_by_embedding_hash(
                upserts, backfill_hashes, "left_anti"
            ).unionByName(backfill)
        pivots = self.pivots
        if not self.sizes.any() and (head := upserts.select("embedding").take(1)):
            pivots = np.zeros((1, len(head[0].embedding)))
        points = unchanged.unionByName(
            materialize(
                _assign_cells(copies.limit_duplicates(upserts, self.max_k), pivots)
            )
        )
        return replace(
            self, points=points, pivots=pivots, sizes=_cell_counts(points, len(pivots))
        )


@dataclass(frozen=True, eq=False)
class _ShuffleGroups:
    """Maps each (cell, part, salt bucket) to a shuffle group ID.

    All arrays are indexed by cell: ``visits`` is the query count, ``lanes`` the salt bucket count,
    ``parts`` the part count, and ``first`` the cell's first group ID.
    """

    visits: np.ndarray
    lanes: np.ndarray
    parts: np.ndarray
    first: np.ndarray

    def number(
        self, cell: np.ndarray | int, part: np.ndarray | int, salt: np.ndarray | int
    ) -> np.ndarray:
        """Return the group ID. Consecutive salts map round-robin to a part's salt buckets."""
        return self.first[cell] + part * self.lanes[cell] + salt % self.lanes[cell]


@dataclass(frozen=True)
class CellSearch:
    """Searches a ``CellIndex``. The search is exact when ``reach`` is 1 and approximate below that.

    An approximate search probes only the cells within ``reach`` times a query's radius. It still
    returns k neighbours with exact distances, including every one closer than ``reach`` times the true
    k-th distance. Recall stays high in high dimensions, since little of a ball's volume lies far out
    in any one direction.

    ``queries_per_task`` sets an approximate limit on the distinct queries per output partition.
    """

    index: CellIndex
    k: int
    carry: Sequence[str] = ("sha256",)
    decimals: int | None = None
    reach: float = 1.0
    points_per_part: int = POINTS_PER_PART
    visitors_per_lane: int = QUERIES_PER_SALT_BUCKET
    merge_fan_in: int = lists.MERGE_FAN_IN
    max_tasks: int = MAX_TASKS
    queries_per_task: int | None = None

    def __post_init__(self) -> None:
        if self.k > self.index.max_k:
            raise ValueError(
                f"the cell index was built for at most {self.index.max_k} neighbours"
            )
        if self.reach <= 0:
            raise ValueError("the reach must be positive")

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Replace each query's ``embedding`` with its ``neighbors``."""
        if not self.index.sizes.any():
            empty_neighbors = F.array().cast(
                lists.neighbors_field(self.index.points, self.carry).dataType
            )
            return queries.drop("embedding").withColumn("neighbors", empty_neighbors)
        assigned_df = materialize(self._send_home(queries))
        home_groups = self._groups(assigned_df, np.ones_like(self._parts))
        bundles = materialize(self._route(assigned_df, home_groups))
        results = self._finish(
            bundles, self._search_abroad(bundles), home_groups, queries
        )
        return copies.expand_duplicates(
            lists.select_neighbor_fields(results, self.carry)
        )

    @property
    def _parts(self) -> np.ndarray:
        """The number of parts in each cell."""
        return np.maximum(1, np.ceil(self.index.sizes / self.points_per_part)).astype(
            int
        )

    @property
    def _bundle_size(self) -> int:
        return min(
            math.ceil(FINDS_PER_BUNDLE / self.k),
            _ROWS_PER_BATCH,
            self.queries_per_task or math.inf,
        )

    @cached_property
    def _point_ids(self) -> Column:
        """The point ID column, truncated if IDs only break ties and unique prefixes preserve their order."""
        # Use enough hex digits that random IDs collide in fewer than 1 in 500 corpora.
        prefix_length = math.ceil(2 * math.log(self.index.sizes.sum(), 16)) + 2
        prefix = F.substring("sha256", 1, prefix_length)
        collisions = (
            self.index.points.groupBy(F.xxhash64(prefix)).count().where("count > 1")
        )
        return (
            prefix
            if "sha256" not in self.carry and collisions.isEmpty()
            else F.col("sha256")
        )

    def _keeps_neighbors(self, home_groups: _ShuffleGroups) -> bool:
        """Return whether to reuse the home cell neighbours from stage 1 instead of recomputing them.

        They are reused if the output is split across many tasks, or if they are exact and take less
        space than the home cells' points.
        """
        if self.queries_per_task:
            return True
        num_points = (self.index.sizes / self._parts)[home_groups.visits > 0].sum()
        return self.reach >= 1 and bool(
            self.k * home_groups.visits.sum() < MATCHES_PER_POINT * num_points
        )

    def _send_home(self, queries: DataFrame) -> DataFrame:
        """Deduplicate queries per batch and group them by home cell, as ``_cell, _visits, parcel`` rows."""
        eligible_cells = geometry.eligible_home_cells(self.index.sizes, self.k)
        pivots = self.index.pivots[eligible_cells]

        def assign_home_cells(batches: Batches) -> Batches:
            for batch in _coalesce_batches(batches):
                deduplicated = pa.table(
                    _with_cell(copies.fold_copies(batch), pivots, eligible_cells)
                )
                for cell, indices in parcels.group_indices_by_key(
                    deduplicated["_cell"].to_numpy()
                ):
                    rows = deduplicated.take(indices)
                    num_queries = len(rows["_askers"].combine_chunks().flatten())
                    yield parcels.to_payload_batch(
                        rows, _cell=cell, _visits=num_queries
                    )

        return queries.mapInArrow(
            assign_home_cells, "_cell int, _visits int, parcel binary"
        )

    def _route(self, assigned_df: DataFrame, home_groups: _ShuffleGroups) -> DataFrame:
        """Search the home cells and return bundles of nearby queries, with per-cell counts in ``_visits``.

        Adds each query's ID (``_query``), search radius (``_radius``) and cells to probe (``_cells``).
        """
        k = self.k
        reach = self.reach
        pivots = self.index.pivots
        parts = self._parts
        bundle_size = self._bundle_size
        margin = rounding_margin(self.decimals)
        reuse_neighbors = self._keeps_neighbors(home_groups)
        fields, decimals = (
            (lists.with_tie_break(self.carry), self.decimals)
            if reuse_neighbors
            else ([], None)
        )

        def salt_queries(batches: Batches) -> Batches:
            for payload_index, rows in enumerate(_deserialize_payloads(batches)):
                group_ids = home_groups.number(
                    rows["_cell"].to_numpy(), 0, payload_index + np.arange(len(rows))
                )
                for group_id, indices in parcels.group_indices_by_key(group_ids):
                    yield parcels.to_payload_batch(
                        rows.take(indices), _group=group_id, _turn=0
                    )

        def add_search_radius(points: pa.Table, query_tables: Tables) -> Batches:
            for results in Block.subdivided(points, k, fields, decimals, reach).search(
                _tables_to_batches(query_tables)
            ):
                distances = results["neighbors"].flatten().field("distance").to_numpy()
                radius = (
                    distances[k - 1 :: k]
                    if len(points) >= k
                    else np.full(len(results), np.inf)
                )
                results = (
                    results if reuse_neighbors else results.drop_columns("neighbors")
                )
                yield results.append_column("_radius", pa.array(radius))

        def route_queries(
            group_id: int, points: pa.Table, query_tables: Tables
        ) -> Batches:
            for bundle_index, rows in enumerate(
                rechunk(add_search_radius(points, query_tables), bundle_size)
            ):
                probe_radius = reach * rows["_radius"].to_numpy() + margin
                cells, counts = geometry.cells_within_radius(
                    to_matrix(rows["embedding"]), probe_radius, pivots
                )
                needs_probe = (cells != rows["_cell"][0].as_py()) | (parts[cells] > 1)
                counts = np.bincount(
                    np.repeat(np.arange(len(rows)), counts)[needs_probe],
                    minlength=len(rows),
                )
                cells = cells[needs_probe].astype(np.int32)
                query_ids = (
                    group_id * _GROUP_SPAN
                    + bundle_index * bundle_size
                    + np.arange(len(rows))
                )
                rows = rows.append_column("_query", pa.array(query_ids))
                rows = rows.append_column("_cells", to_list_array(cells, counts))
                probe_counts = pa.StructArray.from_arrays(
                    np.unique_counts(cells), ["_cell", "_visits"]
                )
                # Bundles use odd sort keys, so each comes directly after its matches on the even key before.
                payload_batch = parcels.to_payload_batch(
                    rows, _group=group_id, _turn=2 * bundle_index + 1
                )
                yield payload_batch.append_column(
                    "_visits", to_list_array(probe_counts, [len(probe_counts)])
                )

        output_schema = StructType.fromDDL(
            f"{_SHUFFLE_SCHEMA}, _visits array<struct<_cell: int, _visits: bigint>>"
        )
        return self._meet(
            assigned_df.mapInArrow(salt_queries, _SHUFFLE_SCHEMA),
            home_groups,
            lists.with_tie_break(fields),
            route_queries,
            output_schema,
        )

    def _search_abroad(self, bundles: DataFrame) -> DataFrame:
        """Find the remote matches within each query's radius and return them as payloads keyed by bundle."""
        fields = lists.with_tie_break(self.carry)
        bundle_size = self._bundle_size
        block_args = (self.k, fields, self.decimals, self.reach)
        remote_groups = self._groups(bundles.selectExpr("inline(_visits)"), self._parts)

        def replicate_queries(batches: Batches) -> Batches:
            routing_columns = ["_query", "embedding", "_radius", "_cell", "_cells"]
            for batch in _tables_to_batches(
                bundle.select(routing_columns)
                for bundle in _deserialize_payloads(batches)
            ):
                queries = pa.table(batch.select(["_query", "embedding", "_radius"]))
                parent_indices = batch["_cells"].value_parent_indices().to_numpy()
                home_cells = batch["_cell"].to_numpy()
                query_ids = batch["_query"].to_numpy()
                for cell, probe_indices in parcels.group_indices_by_key(
                    batch["_cells"].flatten().to_numpy()
                ):
                    for part in range(remote_groups.parts[cell]):
                        query_indices = parent_indices[probe_indices]
                        query_indices = (
                            query_indices
                            if part
                            else query_indices[home_cells[query_indices] != cell]
                        )
                        for group_id, indices in parcels.group_indices_by_key(
                            remote_groups.number(cell, part, query_ids[query_indices])
                        ):
                            yield parcels.to_payload_batch(
                                queries.take(query_indices[indices]),
                                _group=group_id,
                                _turn=0,
                            )

        def find_matches(_: int, points: pa.Table, query_tables: Tables) -> Batches:
            results = Block.subdivided(points, *block_args).search(
                _tables_to_batches(query_tables)
            )
            for matches in rechunk(map(lists.to_finds, results), FINDS_PER_BUNDLE):
                matches, query_ids = (
                    matches.combine_chunks(),
                    matches["_query"].to_numpy(),
                )
                for bundle_start, indices in parcels.group_indices_by_key(
                    query_ids - query_ids % _GROUP_SPAN % bundle_size
                ):
                    group_id, offset = divmod(bundle_start, _GROUP_SPAN)
                    yield parcels.to_payload_batch(
                        matches.take(indices),
                        _group=group_id,
                        _turn=2 * (offset // bundle_size),
                    )

        query_payloads = bundles.select("parcel").mapInArrow(
            replicate_queries, _SHUFFLE_SCHEMA
        )
        return self._meet(
            query_payloads,
            remote_groups,
            fields,
            find_matches,
            StructType.fromDDL(_SHUFFLE_SCHEMA),
        )

    def _finish(
        self,
        bundles: DataFrame,
        matches: DataFrame,
        home_groups: _ShuffleGroups,
        queries: DataFrame,
    ) -> DataFrame:
        """Merge home cell neighbours (reused or recomputed) and remote matches into ``_askers, neighbors``."""
        k = self.k
        fields = lists.with_tie_break(self.carry)
        fan_in = self.merge_fan_in
        block_args = (k, fields, self.decimals, self.reach)
        reuse_neighbors = self._keeps_neighbors(home_groups)
        # Starting an approximate search from its final radius would miss some neighbours found in stage 1.
        query_columns = [
            "_query",
            "_askers",
            "embedding",
            *(["_radius"] if self.reach >= 1 else []),
        ]

        def search_home_cell(_: int, points: pa.Table, tables: Tables) -> Batches:
            home_block = Block.subdivided(points, *block_args)
            match_buffer = []
            for table in tables:
                if "_askers" in table.column_names:
                    if reuse_neighbors:
                        home_results = table.to_batches(math.ceil(_ROWS_PER_BATCH / k))
                    else:
                        home_results = home_block.search(
                            table.select(query_columns).to_batches()
                        )
                    for batch in lists.with_matches(
                        home_results, match_buffer, k, "_abroad"
                    ):
                        yield batch.select(["_askers", "_abroad", "neighbors"])
                    match_buffer = []
                else:
                    match_buffer.append(table)
                    if (
                        len(match_buffer) >= fan_in
                        or sum(map(len, match_buffer)) > 2 * FINDS_PER_BUNDLE
                    ):
                        match_buffer = [lists.top_k_matches(match_buffer, k)]

        neighbors_field = lists.neighbors_field(self.index.points, fields)
        output_schema = StructType([copies.collapsed_schema(queries)["_askers"]])
        output_schema = output_schema.add("_abroad", neighbors_field.dataType).add(
            neighbors_field
        )
        top_k_expr = f"if(size(_abroad) = 0, neighbors, slice(sort_array(concat(neighbors, _abroad)), 1, {k}))"
        payloads = bundles.drop("_visits").unionByName(matches)
        if self.queries_per_task:
            payloads, home_groups = self._in_shorter_lanes(payloads, home_groups)
        combined_df = self._meet(
            payloads,
            home_groups,
            fields,
            search_home_cell,
            output_schema,
            with_points=not reuse_neighbors,
        )
        return combined_df.selectExpr("_askers", f"{top_k_expr} AS neighbors")

    def _in_shorter_lanes(
        self, payloads: DataFrame, home_groups: _ShuffleGroups
    ) -> tuple[DataFrame, _ShuffleGroups]:
        """Split salt buckets on bundle boundaries to fit ``queries_per_task``, and re-key the payloads."""
        bundles_per_task = self.queries_per_task // self._bundle_size
        max_bucket_size = (home_groups.visits / np.maximum(home_groups.lanes, 1)).max()
        num_splits = max(
            1, math.ceil(max_bucket_size / (bundles_per_task * self._bundle_size))
        )
        group_id = F.expr(
            f"int(_group * {num_splits} + _turn div {2 * bundles_per_task} % {num_splits})"
        )
        split_groups = replace(
            home_groups,
            lanes=home_groups.lanes * num_splits,
            first=home_groups.first * num_splits,
        )
        return payloads.withColumn("_group", group_id), split_groups

    def _groups(self, query_counts_df: DataFrame, parts: np.ndarray) -> _ShuffleGroups:
        """Plan the shuffle groups, numbering them so that the most expensive start first.

        Each cell gets enough salt buckets to keep every bucket within both the size limit and one
        core's share of the queries.
        """
        counts = _cell_counts(query_counts_df, len(parts), "_visits")
        queries_per_core = max(
            256,
            counts.sum()
            // query_counts_df.sparkSession.sparkContext.defaultParallelism,
        )
        bucket_counts = np.ceil(
            counts / min(self.visitors_per_lane, queries_per_core)
        ).astype(int)
        cost_order = np.argsort(
            -counts / np.maximum(bucket_counts, 1) * self.index.sizes / self._parts,
            kind="stable",
        )
        group_counts = (bucket_counts * parts)[cost_order]
        return _ShuffleGroups(
            counts,
            bucket_counts,
            parts,
            (group_counts.cumsum() - group_counts)[np.argsort(cost_order)],
        )

    def _meet(
        self,
        payloads: DataFrame,
        groups: _ShuffleGroups,
        fields: Sequence[str],
        process_group: Callable[[int, pa.Table, Tables], Batches],
        output_schema: StructType,
        with_points: bool = True,
    ) -> DataFrame:
        """Cogroup the points with ``payloads`` and apply ``process_group`` to each shuffle group.

        It receives the group ID, the group's points with their ``fields``, and the deserialized
        payloads in ``_turn`` order.
        """

        def serialize_points(batches: Batches) -> Batches:
            for batch in _coalesce_batches(batches):
                cells = batch["_cell"].to_numpy()
                points = pa.table(batch.drop_columns(["_cell", "_part"]))
                for first_group_id, indices in parcels.group_indices_by_key(
                    groups.number(cells, batch["_part"].to_numpy(), 0)
                ):
                    yield parcels.to_payload_batch(
                        points.take(indices),
                        _first=first_group_id,
                        _lanes=groups.lanes[cells[indices[0]]],
                    )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group_id, group_entries in groupby(
                _iter_group_payloads(batches), itemgetter(0)
            ):
                points = empty_points
                for are_points, entries in groupby(group_entries, itemgetter(1)):
                    tables = (parcels.deserialize(payload) for _, _, payload in entries)
                    if are_points:
                        points = pa.concat_tables(tables).sort_by("sha256")
                    else:
                        yield from process_group(group_id, points, tables)

        empty_points = to_arrow_schema(
            self.index.points.select("embedding", *fields).schema
        ).empty_table()
        probed_cells_sql = ", ".join(map(str, np.flatnonzero(groups.lanes))) or "NULL"
        point_payloads = (
            self.index.points.where(f"_cell IN ({probed_cells_sql})")
            .withColumn(
                "_part", F.expr(f"pmod(hash(sha256), {_cell_lookup_expr(self._parts)})")
            )
            .where(f"_part < {_cell_lookup_expr(groups.parts)}")
            .withColumn("sha256", self._point_ids)
            .select("_cell", "_part", "embedding", *fields)
            .mapInArrow(serialize_points, "_first int, _lanes int, parcel binary")
            .selectExpr(
                "explode(sequence(_first, _first + _lanes - 1)) AS _group", "parcel"
            )
            .withColumn("_turn", F.lit(_POINTS_SORT_ORDER))
        )
        # Hash partitioning a small number of groups would cause skew, so partition directly by group ID.
        num_partitions = max(1, min(int(groups.lanes @ groups.parts), self.max_tasks))
        shuffled_df = (
            point_payloads.unionByName(payloads) if with_points else payloads
        ).repartitionById(num_partitions, "_group")
        return shuffled_df.sortWithinPartitions("_group", "_turn").mapInArrow(
            process_partition, output_schema
        )


def sample_points(corpus: DataFrame, corpus_size: int, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` embeddings with the lowest ID hashes, in hash order.

    Prefilters on a hash threshold so that little more than the sample reaches the final sort.
    """
    fraction = (sample_size + 6 * math.sqrt(sample_size)) / max(corpus_size, 1)
    id_hash = F.xxhash64("sha256")
    candidates = corpus.where(id_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(id_hash, "sha256").select("embedding").limit(sample_size)


def _assign_cells(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_cell_ids(batches: Batches) -> Batches:
        return (_with_cell(batch, pivots, np.arange(len(pivots))) for batch in batches)

    return points.mapInArrow(
        add_cell_ids, StructType([*points.schema]).add("_cell", "integer")
    )


def _iter_group_payloads(
    batches: Batches,
) -> Iterator[tuple[int, bool, pa.BinaryScalar]]:
    """Yield a ``(group_id, are_points, payload)`` tuple for each row."""
    for batch in batches:
        yield from zip(
            batch["_group"].to_pylist(),
            batch["_turn"].to_numpy() == _POINTS_SORT_ORDER,
            batch["parcel"],
        )


def _deserialize_payloads(batches: Batches) -> Tables:
    return (
        parcels.deserialize(payload) for batch in batches for payload in batch["parcel"]
    )


def _coalesce_batches(batches: Batches) -> Batches:
    return (
        batch
        for table in rechunk(batches, _ROWS_PER_BATCH)
        for batch in table.combine_chunks().to_batches()
    )


def _tables_to_batches(tables: Tables) -> Batches:
    return _coalesce_batches(batch for table in tables for batch in table.to_batches())


def _with_cell(
    batch: pa.RecordBatch, pivots: np.ndarray, cell_ids: np.ndarray
) -> pa.RecordBatch:
    """Add a ``_cell`` column with the cell ID of the pivot nearest to each row's embedding."""
    pivot_indices = geometry.nearest_pivot(to_matrix(batch["embedding"]), pivots)
    return batch.append_column("_cell", pa.array(cell_ids[pivot_indices], pa.int32()))


def _cell_counts(df: DataFrame, cells: int, weight: str = "1") -> np.ndarray:
    counts = np.zeros(cells, np.int64)
    totals_df = df.groupBy("_cell").agg(F.expr(f"sum({weight})"))
    for cell, count in collect_bounded(totals_df, cells, "the cell list"):
        counts[cell] = count
    return counts


def _cell_lookup_expr(values: np.ndarray) -> str:
    return f"{constant(values.tolist(), 'array<int>')}[_cell]"
