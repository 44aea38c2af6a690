import functools
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytolake.llm import manifest, queries
from cytolake.llm.frames import read_table
from cytolake.llm.postorder import TreeLayout, TreeShape
from tests.llm.brute_force import merkle_leaf, merkle_proofs, merkle_tree, sha256
from tests.llm.made_up import prose

DOCS_SCHEMA = "source string, doc_id long, text string"


def compute_leaves(df):
    return df.select(
        "source",
        "doc_id",
        manifest.leaf_digest("source", "doc_id", "text").alias("leaf"),
    )


def collect_in_tree_order(proofs):
    rows = proofs.orderBy("source", "leaf_index").select(
        "source", "doc_id", "leaf", "subroot", "root", "proof"
    )
    return [(*row[:-1], list(map(tuple, row.proof))) for row in rows.collect()]


def traverse_postorder(tree, level, index):
    """Recursively yield (level, index) for each node of a subtree in postorder."""
    first_child = index * tree.shape.arity
    for child in (
        range(first_child, min(first_child + tree.shape.arity, tree.width(level - 1)))
        if level
        else ()
    ):
        yield from traverse_postorder(tree, level - 1, child)
    yield level, index


@settings(deadline=None, database=None)
@given(st.integers(2, 5), st.integers(1, 64))
def test_nodes_are_appended_in_postorder_and_sibling_positions_yield_proofs(
    arity, n_leaves
):
    tree = TreeLayout(TreeShape(arity, 6), n_leaves)
    leaves = [sha256(str(i)) for i in range(n_leaves)]
    log = list(tree.append(0, 0, leaves))
    assert [(node.level, node.index) for node in log] == list(
        traverse_postorder(tree, tree.height, 0)
    )
    assert [node.position for node in log] == list(range(len(log)))
    root, proofs = merkle_tree(leaves, arity)
    assert log[-1].digest == root
    for leaf_index, proof in enumerate(proofs):
        sibling_digests = {
            position: log[position].digest
            for position in tree.sibling_positions([leaf_index])
        }
        assert list(tree.proofs([leaf_index], sibling_digests)) == [proof]


def test_root_position_with_trillion_leaves():
    tree = TreeLayout(TreeShape(), 10**12 + 1)
    assert (
        tree.position(tree.height, 0)
        == sum(map(tree.width, range(tree.height + 1))) - 1
    )


def test_leaf_digest_distinguishes_null_from_empty_and_uses_byte_lengths(table):
    df = table("a string, b string, c string, d int", (None, "", "é:", -7))
    assert df.select(manifest.leaf_digest(*"abcd")).first()[0] == sha256("-0:3:é:2:-7")


@pytest.mark.parametrize(
    "shape", [TreeShape(2, 2), TreeShape(3, 1), TreeShape()], ids=str
)
def test_multi_tier_build_matches_brute_force_on_edge_cases(table, uncoalesced, shape):
    sizes = {
        None: 3,
        "": 1,
        "hot": 82,
        "Z": 4,
        "é": 16,
        "￿": 17,
        "😀": 9,
        **{f"s{i}": i + 1 for i in range(5)},
    }
    rows = [
        (source, 40 - i, prose(i, 2))
        for source, size in sizes.items()
        for i in range(size)
    ]
    rows += [
        ("hot", None, None),
        ("hot", None, ""),
        ("Z", 40, prose(1, 50_000)),
        rows[5],
        rows[5],
    ]
    conflicting_columns = {
        name: F.lit("own")
        for name in ("tree", "row", "order", "digest", "leaf_index", "root", "proof")
    }
    built = manifest.build_manifest(
        compute_leaves(table(DOCS_SCHEMA, *rows))
        .withColumns(conflicting_columns)
        .repartition(3),
        shape,
    )
    proofs = manifest.inclusion_proofs(built)
    assert proofs.columns[3:] == [
        "tree",
        "row",
        "order",
        "digest",
        "leaf_index",
        "subroot",
        "root",
        "proof",
    ]
    assert collect_in_tree_order(proofs) == merkle_proofs(
        [(*row[:2], merkle_leaf(*row)) for row in rows], shape.arity
    )
    for _, positions in (
        built.groups.log.groupBy("tree")
        .agg(F.sort_array(F.collect_list("position")))
        .collect()
    ):
        assert positions == list(range(len(positions)))


def test_stored_manifest_verifies_selected_rows_and_detects_tampering(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("cytolake.runtime.MAX_BROADCAST_BYTES", 0)
    rows = [(f"s{doc_id % 3}", doc_id, prose(doc_id, 5)) for doc_id in range(100)]
    manifest.write_manifest(
        manifest.build_manifest(
            compute_leaves(table(DOCS_SCHEMA, *rows)), TreeShape(4, 2)
        ),
        str(tmp_path),
    )
    stored = manifest.read_manifest(spark, str(tmp_path))
    delivered = compute_leaves(
        table(DOCS_SCHEMA, rows[7], (*rows[8][:2], "changed"))
    ).selectExpr("doc_id", "leaf AS delivered")
    proofs = manifest.inclusion_proofs(stored, stored.entries.join(delivered, "doc_id"))
    is_verified = (
        manifest.compute_root_from_proof(F.col("delivered"), F.col("proof"))
        == stored.root
    )
    assert dict(proofs.select("doc_id", is_verified).collect()) == {7: True, 8: False}


def test_empty_input_single_row_and_invalid_shapes(table):
    empty = manifest.build_manifest(compute_leaves(table(DOCS_SCHEMA)))
    assert (empty.root, manifest.inclusion_proofs(empty).collect()) == (None, [])
    single_leaf = manifest.build_manifest(
        table("source string, doc_id long, leaf string", (None, None, None))
    )
    assert collect_in_tree_order(manifest.inclusion_proofs(single_leaf)) == [
        (None, None, None, sha256("-"), sha256("-"), [])
    ]
    for arguments in [(1, 1), (2, 0), (16, 5)]:
        with pytest.raises(ValueError):
            TreeShape(*arguments)


def test_query_matches_brute_force(spark, medium_study):
    docs = (
        read_table(spark, medium_study, "documents")
        .select("doc_id", "source", "lang", "n_chars", "text")
        .collect()
    )
    audited_leaves, expected = {}, []
    for doc in docs:
        tampered = zlib.crc32(str(doc.doc_id).encode()) % 5 == 0
        audited_leaves[doc.doc_id] = merkle_leaf(
            *doc[:-1], doc.text.encode().lower().decode() if tampered else doc.text
        )
    leaves = [(doc.source, doc.doc_id, merkle_leaf(*doc)) for doc in docs]
    for _, doc_id, leaf, subroot, root, proof in merkle_proofs(leaves, 16):
        computed_root = functools.reduce(
            lambda acc, step: sha256(step[0], acc, step[1]),
            proof,
            audited_leaves[doc_id],
        )
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                sha256(*map("".join, proof)),
                computed_root,
                computed_root == root,
            )
        )
    result = queries.tamper_audit(spark, medium_study)
    assert result.columns == [
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        "verified",
    ]
    assert sorted(result.collect()) == sorted(expected)
    assert 0.1 < sum(not row[-1] for row in expected) / len(expected) < 0.3
