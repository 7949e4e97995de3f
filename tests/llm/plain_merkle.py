"""Reference Merkle manifest implementation, built level by level, for validating the distributed version."""

from __future__ import annotations

import hashlib


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_tree(nodes, arity):
    """Return the root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_manifest(rows, arity=8):
    """Return (row, leaf, subroot, root, proof) for each document row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(*row))
    )
    partitions = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        build_tree([hash_leaf(*row) for row in partition], arity)
        for partition in partitions
    ]
    root, subroot_proofs = (
        build_tree([subroot for subroot, _ in trees], arity) if rows else (None, [])
    )
    return [
        (row, hash_leaf(*row), subroot, root, proof + subroot_proof)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(partition, proofs, strict=True)
    ]


def compute_root_from_proof(leaf, proof):
    for left, right in proof:
        leaf = digest(left + leaf + right)
    return leaf
