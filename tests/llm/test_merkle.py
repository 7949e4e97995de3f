from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.merkle import (
    FIELDS,
    TreeConfig,
    IncrementalMerkleTree,
    leaf_digest,
    build_merkle_manifest,
    verify_leaves,
)
from tests.llm.corpus import make_document_row, make_documents_df, make_edge_case_rows
from tests.llm.plain_merkle import digest, build_manifest, build_tree
from tests.support import assert_same_rows


def steps(witness):
    return [(step["left"], step["right"]) for step in witness]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_incremental_tree_matches_reference_root_and_proofs(arity):
    for n in range(1, 80):
        leaves = [digest(str(i)) for i in range(n)]
        tree = IncrementalMerkleTree(
            arity, TreeConfig(arity, block_levels=9).block_height(n)
        )
        witnesses = [tree.append(leaf) for leaf in leaves]
        assert (tree.finish(), list(map(steps, witnesses))) == build_tree(leaves, arity)


def test_witness_updates_when_sibling_subtree_completes():
    tree = IncrementalMerkleTree(arity=2, height=2)
    witness = tree.append("a")
    assert steps(witness) == [("", "")]
    tree.append("b")
    tree.append("c")
    assert steps(witness) == [("", "b"), ("", "")]
    tree.append("d")
    assert steps(witness) == [("", "b"), ("", digest("cd"))]


def assert_manifest(docs, rows, config):
    actual = [
        (*row[:-1], steps(row.proof))
        for row in build_merkle_manifest(docs, shape=config).collect()
    ]
    expected = build_manifest([make_document_row(*row) for row in rows], config.arity)
    assert_same_rows(actual, [(row[0], row[2], *digests) for row, *digests in expected])


@pytest.mark.parametrize(
    "shape",
    [TreeConfig(), TreeConfig(8, block_levels=1), TreeConfig(2, block_levels=2)],
)
def test_manifest_matches_reference_for_any_block_size(
    spark, many_slices, no_broadcasts, shape
):
    sizes = {
        None: 9,
        "": 1,
        "Z": 8,
        "aa": 65,
        "é": 64,
        "\uffff": 2,
        "😀": 1,
        "b": 17,
        "c": 4,
    }
    rows = [
        (7 * i - 50, f"text {i}", lang)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    assert_manifest(make_documents_df(spark, rows[::-1], 3), rows, shape)


def test_manifest_handles_edge_case_rows_single_row_and_empty_table(
    spark, odd_docs, no_docs
):
    assert_manifest(odd_docs, make_edge_case_rows(), TreeConfig())
    assert_manifest(no_docs, [], TreeConfig())
    (row,) = build_merkle_manifest(make_documents_df(spark, [(1, "é")])).collect()
    assert (
        row.leaf == row.subroot == row.root == digest("1:13:web2:aa1:12:é")
        and row.proof == []
    )


def test_verification_rejects_modified_documents_and_invalid_proofs(spark):
    docs = make_documents_df(spark, [(i, f"text {i}", "ab"[i % 2]) for i in range(30)])
    docs_with_proofs = docs.join(build_merkle_manifest(docs).drop("lang"), "doc_id")
    # Simulate corruption: one modified text, one null source, one null proof and one reversed proof.
    corrupted_docs = docs_with_proofs.withColumns(
        {
            "text": F.expr("if(doc_id = 3, 'text 4', text)"),
            "source": F.expr("if(doc_id = 5, NULL, source)"),
            "proof": F.expr(
                "CASE doc_id WHEN 7 THEN NULL WHEN 9 THEN reverse(proof) ELSE proof END"
            ),
        }
    )
    actual = verify_leaves(corrupted_docs, leaf_digest(*FIELDS)).collect()
    assert {row.doc_id: row.verified for row in actual} == {
        i: i not in (3, 5, 7, 9) for i in range(30)
    }


def test_tree_config_rejects_arity_of_one():
    with pytest.raises(SettingsError):
        TreeConfig(arity=1)
