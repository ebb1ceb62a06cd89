"""Build and verify Merkle manifests: a root digest for a corpus and an inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines the sources. A tree's leaves are
split into partitions that each form a subtree. The partitions then run a butterfly exchange: in round r,
those whose indices differ only in digit r exchange nodes, and each computes the parent hash locally.
After the last round every partition has the root and all siblings on its path to it, so proofs need no
top-down pass and no group is larger than one partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplekin.functions.sql import constant, let
from samplekin.llm.rows import add_result_columns, build_struct
from samplekin.operators.joins import salted_join
from samplekin.operators.numbering import number_rows
from samplekin.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The left and right siblings at each level, from leaf to root.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree settings. A node has up to ``fanout`` children; ``partition_levels`` only affects performance."""

    fanout: int = 3
    partition_levels: int = 5

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.partition_levels < 0:
            raise ValueError(
                "need a fanout of at least 2, and no negative number of levels"
            )

    @property
    def partition_leaves(self) -> int:
        return self.fanout**self.partition_levels

    @property
    def widths(self) -> str:
        """The leaf count of a full tree of each height, as a SQL array."""
        return constant(
            [width for n in range(63) if (width := self.fanout**n) < 1 << 63],
            "array<bigint>",
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return ``doc_id, source, leaf, subroot, root, proof`` for each row of ``docs``.

    Leaves are sorted by ``doc_id`` within each source, and subroots by source name, both with nulls first.
    Each group of up to ``fanout`` consecutive nodes is replaced by the SHA-256 of their concatenated hex
    digests until one node remains. Ties on id are broken by leaf digest, and each duplicate row gets its
    own leaf. Texts are hashed in full, and null is distinct from an empty string in every field.
    """
    return _build_manifest_from_digests(
        docs, build_struct(leaf=leaf_digest(fields)), config
    )


def verify_proofs(
    docs_with_proofs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Recompute each document's root from its ``proof``, and add ``folded_root`` and ``verified``.

    ``verified`` is true if ``folded_root`` equals ``root``, and false if they differ or either is null.
    """
    return _fold_proof(docs_with_proofs, leaf_digest(fields))


def check_copy(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Reconcile a copy with its manifest and return ``doc_id, state``: intact, changed, added or removed.

    Only ``root`` must come from a trusted source. Entries whose proofs do not verify against it are ignored,
    so a forged entry cannot hide an added document. Rows with the same id, including null, are compared
    as a group, and each duplicate row needs its own entry. Only digests are shuffled.

    Proofs establish membership, not multiplicity or completeness. If entries may have been dropped or
    duplicated along with their documents, build a manifest from the copy and compare the roots.
    """
    checked = _fold_proof(
        manifest.select("doc_id", "leaf", "proof", F.lit(root).alias("root")),
        F.col("leaf"),
    )
    expected = checked.filter("verified").select(
        "doc_id", "leaf", F.lit(-1).alias("surplus")
    )
    actual = docs.select("doc_id", leaf_digest(fields), F.lit(1))
    count_diffs = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
    )
    state_sql = """CASE WHEN min(surplus) < 0 AND max(surplus) > 0 THEN 'changed' WHEN max(surplus) > 0
        THEN 'added' WHEN min(surplus) < 0 THEN 'removed' ELSE 'intact' END AS state"""
    return count_diffs.groupBy("doc_id").agg(F.expr(state_sql))


def audit(
    docs: DataFrame,
    received_fields: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Build the manifest of ``docs`` and check the copy in ``received_fields`` as ``verify_proofs`` would.

    Only the copy's digests are passed through, to avoid shuffling texts or full proofs.
    """
    manifest = _build_manifest_from_digests(
        docs,
        build_struct(leaf=leaf_digest(fields), received=leaf_digest(received_fields)),
        config,
    )
    return _fold_proof(manifest, F.col("received")).drop("received")


def proof_digest() -> Column:
    """Return the SHA-256 of all siblings in ``proof``, level by level and from left to right."""
    siblings = F.flatten(
        F.transform("proof", lambda level: F.concat(level.before, level.after))
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def _fold_proof(df: DataFrame, leaf: Column) -> DataFrame:
    def hash_parent(node: Column, level: Column) -> Column:
        return F.sha2(F.concat_ws("", level.before, node, level.after), 256)

    folded = add_result_columns(
        df, build_struct(folded_root=F.aggregate("proof", leaf, hash_parent))
    )
    return folded.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def _build_manifest_from_digests(
    docs: DataFrame, digests: Column, config: MerkleTreeConfig
) -> DataFrame:
    # The tree key is a null-safe join key for the source. The row id lets the sort spread duplicates across tasks.
    tree_key = F.expr("coalesce(concat('+', source), '') AS tree")
    rows = materialize(
        docs.select(
            tree_key,
            "doc_id",
            digests.alias("digests"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    leaves = number_rows(
        rows, ["doc_id", "digests", "row"], within=["tree"]
    ).selectExpr(
        "tree",
        "pos",
        "group_size",
        "digests.leaf AS node",
        "struct(doc_id, digests) AS item",
    )
    partitions = materialize(_build_partition_subtrees(leaves, config))
    partition_proofs = materialize(_exchange_subtree_roots(partitions, config))

    subroots = partition_proofs.filter("part = 0").selectExpr("tree AS item", "node")
    top_tree = materialize(
        _build_partition_subtrees(
            number_rows(subroots, ["item"]).withColumn("tree", F.lit("")), config
        )
    )
    source_proofs = _build_proofs(
        top_tree,
        _exchange_subtree_roots(top_tree, config).withColumnRenamed("node", "roots"),
        config,
    )
    source_proofs = source_proofs.selectExpr(
        "item AS tree", "roots AS root", "proof AS beyond"
    )
    upper_proofs = salted_join(
        partition_proofs, source_proofs, ["tree"], spread_by="part"
    ).selectExpr(
        "tree",
        "part",
        "struct(node AS subroot, root) AS roots",
        "concat(proof, beyond) AS proof",
    )
    return _build_proofs(partitions, upper_proofs, config).selectExpr(
        "item.doc_id",
        "if(tree = '', NULL, substr(tree, 2)) AS source",
        "item.digests.*",
        "roots.*",
        "proof",
    )


def _build_partition_subtrees(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Return ``tree, part, items``, the bottom-up node ``levels`` and the remaining exchange ``rounds``."""
    fanout = config.fanout
    max_levels = config.partition_levels
    grouped = leaves.groupBy(
        "tree", "group_size", F.expr(f"pos div {config.partition_leaves} AS part")
    ).agg(F.expr("sort_array(collect_list(struct(pos, node, item))) AS leaves"))
    group_starts = f"sequence(1, size(nodes), {fanout})"
    parents = f"transform({group_starts}, start -> sha2(array_join(slice(nodes, start, {fanout}), ''), 256))"
    extended_levels = (
        f"array_append(so_far, {let('nodes', 'element_at(so_far, -1)', parents)})"
    )
    levels = f"aggregate(array_repeat(0, least(height, {max_levels})), array(leaves.node), (so_far, _) -> {extended_levels})"
    return grouped.selectExpr(
        "*", f"size(filter({config.widths}, n -> n < group_size)) AS height"
    ).selectExpr(
        "tree",
        "part",
        "leaves.item AS items",
        f"{levels} AS levels",
        f"greatest(height - {max_levels}, 0) rounds",
    )


def _exchange_subtree_roots(
    partitions: DataFrame, config: MerkleTreeConfig
) -> DataFrame:
    """Return ``tree, part``, the tree's root as ``node``, and the ``proof`` from the partition to that root.

    Placeholders pad each tree's partition count to a power of the fanout, so no exchange peer is missing.
    A placeholder's node is null until it exchanges with a peer that has one; it then represents their subtree.
    """
    stride = f"{config.widths}[greatest(rounds - 1, 0)]"
    padded_ids = f"if(part < {stride}, sequence(part, {config.widths}[rounds] - 1, {stride}), array(part))"
    state = materialize(
        partitions.selectExpr(
            "tree", "rounds", "part", "element_at(levels, -1)[0] AS node"
        )
        .selectExpr("*", f"explode({padded_ids}) AS seat")
        .groupBy("tree", F.expr("seat AS part"), "rounds")
        .agg(F.expr("max(if(seat = part, node, NULL)) AS node"))
        .selectExpr(
            "*",
            "node IS NOT NULL AS is_real",
            f"CAST(array() AS {PROOF_SCHEMA}) AS proof",
        )
    )
    for round_index in range(state.agg(F.max("rounds")).first()[0] or 0):
        state = _run_exchange_round(state, round_index, config.fanout)
    return state.filter("is_real").select("tree", "part", "node", "proof")


def _run_exchange_round(state: DataFrame, round_index: int, fanout: int) -> DataFrame:
    """Run one butterfly exchange round. Trees whose root is already computed are unchanged."""
    digit = f"int(part div {fanout**round_index} % {fanout})"
    window = Window.partitionBy(
        "tree", F.expr(f"part - {digit} * {fanout**round_index}L")
    ).orderBy("part")
    peer_nodes = F.collect_list("node").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_active = f"rounds > {round_index} AND size(run) > 0"
    return state.withColumn("run", peer_nodes).selectExpr(
        "* EXCEPT (run, node, proof)",
        f"if({is_active}, sha2(array_join(run, ''), 256), node) AS node",
        f"if({is_active}, array_append(proof, {_siblings_sql('run', digit, fanout)}), proof) AS proof",
    )


def _build_proofs(
    partitions: DataFrame, upper_proofs: DataFrame, config: MerkleTreeConfig
) -> DataFrame:
    """Return ``tree, roots, item, proof`` per leaf, appending the upper proof to the partition-local one."""
    siblings = let(
        "spot",
        f"int(place div {config.widths}[level])",
        _siblings_sql("nodes", "spot", config.fanout),
    )
    local_proof = (
        f"transform(slice(levels, 1, size(levels) - 1), (nodes, level) -> {siblings})"
    )
    exploded_leaves = f"inline_outer(transform(items, (item, place) -> named_struct('item', item, 'own', {local_proof})))"
    return (
        partitions.join(upper_proofs.hint("merge"), ["tree", "part"])
        .selectExpr("tree", "roots", "proof", exploded_leaves)
        .selectExpr("tree", "roots", "item", "concat(own, proof) AS proof")
    )


def _siblings_sql(nodes: str, index: str, fanout: int) -> str:
    """Build the SQL for one proof level: the left and right siblings of ``nodes[index]``."""
    offset = f"({index} % {fanout})"
    before = f"slice({nodes}, {index} - {offset} + 1, {offset})"
    return f"named_struct('before', {before}, 'after', slice({nodes}, {index} + 2, {fanout - 1} - {offset}))"
