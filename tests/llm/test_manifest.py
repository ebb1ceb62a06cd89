import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from samplekin.llm import manifest
from samplekin.llm.manifest import MerkleTreeConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append((nodes[start:position], nodes[position + 1 : start + fanout]))
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def brute_force_manifest(rows, fanout=3):
    leaves_by_source = defaultdict(list)
    for source, doc_id, leaf in collect_sorted_rows(
        (row[1], row[0], compute_leaf_hash(row)) for row in rows
    ):
        leaves_by_source[source].append((doc_id, leaf))
    trees = [
        build_merkle_tree([leaf for _, leaf in leaves], fanout)
        for leaves in leaves_by_source.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    for (source, leaves), (subroot, proofs), subroot_proof in zip(
        leaves_by_source.items(), trees, subroot_proofs
    ):
        for (doc_id, leaf), proof in zip(leaves, proofs):
            yield doc_id, source, leaf, subroot, root, proof + subroot_proof


@pytest.mark.parametrize(
    "tree",
    [MerkleTreeConfig(), MerkleTreeConfig(3, 1), MerkleTreeConfig(2, 0)],
    ids=str,
)
def test_unbalanced_trees_and_edge_cases_match_brute_force(spark, tree):
    source_sizes = {
        None: 4,
        "": 1,
        "a": 2,
        "B": 3,
        "é": 9,
        "😀": 10,
        "￮": 28,
        "hot": 250,
    }
    source_sizes |= {f"small{n}": 1 for n in range(5)}
    rows = [
        (7 * n % 251 - 9, source, "en", n, f"t{n}")
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [
        (doc_id, "odd", None, None, text)
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, 5, 5)
    ]
    rows += [(1, "long", "-", 0, generate_text(1, 40_000))]
    docs = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "leaf", "tree"
    ).repartition(5)
    manifest_df = manifest.build_manifest(docs, tree)
    assert not uses_python_udf(manifest_df)
    assert collect_sorted_rows(manifest_df.collect()) == collect_sorted_rows(
        brute_force_manifest(rows, tree.fanout)
    )


def test_single_document_root_equals_leaf_hash(spark):
    row = (1, "web", "en", 2, "hi")
    leaf = digest("1:1", "3:web", "2:en", "1:2", "2:hi")
    assert collect_sorted_rows(
        manifest.build_manifest(create_df(spark, [row], SCHEMA))
    ) == [(1, "web", leaf, leaf, leaf, [])]


def test_stored_manifest_detects_changed_and_added_documents(spark, tmp_path):
    rows = [(n, f"source{n % 2}", "en", 0, "") for n in range(12)]
    manifest.build_manifest(create_df(spark, rows, SCHEMA)).write.parquet(
        str(tmp_path / "manifest")
    )
    rows[3], rows[4] = (*rows[3][:4], None), (4, "source0", "de", 0, "")
    tampered_df = add_conflicting_columns(
        create_df(spark, [*rows, (99, *rows[0][1:])], SCHEMA), "verified"
    )
    proofs_df = spark.read.parquet(str(tmp_path / "manifest")).select(
        "doc_id", "root", "proof"
    )
    results = manifest.verify_proofs(
        tampered_df.join(proofs_df, "doc_id", "left")
    ).collect()
    assert {row.doc_id for row in results if row.verified is False} == {3, 4, 99}
    assert len(results) == 13 and conflicting_columns_preserved(results)


def test_check_copy_relies_only_on_trusted_root(spark):
    rows = [(n, "web", "en", 0, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None,) * 5
    ] * 2
    manifest_df = manifest.build_manifest(create_df(spark, rows, SCHEMA))
    root = next(brute_force_manifest(rows))[4]
    injected_row = (99, "web", "en", 0, generate_text(1, 40_000))
    # Forge a manifest entry that is internally consistent but belongs to a different tree.
    forged_df = create_df(
        spark, brute_force_manifest([injected_row]), manifest_df.schema.toDDL()
    )
    copy_df = create_df(
        spark, [(0, "web", "en", 0, ""), rows[2], *rows[2:], injected_row], SCHEMA
    )
    result_df = manifest.check_copy(
        add_conflicting_columns(copy_df, "leaf", "state"),
        manifest_df.union(forged_df),
        root,
    )
    expected_changes = {0: "changed", 1: "removed", 2: "added", 99: "added"}
    assert (
        dict(result_df.collect())
        == {row[0]: "intact" for row in rows} | expected_changes
    )
    assert (
        manifest.check_copy(copy_df.limit(0), forged_df.limit(0), root).collect() == []
    )


def test_audit_verifies_copy_against_original(spark):
    docs = create_df(
        spark, [(n, "web", "en", 1, "xX"[n % 2]) for n in range(5)], SCHEMA
    )
    audit_df = manifest.audit(
        docs.withColumn("copy", F.lower("text")), [*manifest.FIELDS[:-1], "copy"]
    )
    assert collect_sorted_rows(audit_df.select("doc_id", "verified")) == [
        (n, n % 2 == 0) for n in range(5)
    ]


def test_empty_table(spark):
    assert manifest.build_manifest(create_df(spark, [], SCHEMA)).collect() == []
