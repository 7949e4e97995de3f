"""Build a Merkle manifest of a dataset: a single root hash plus an inclusion proof for every row.

The rows of each partition form a tree, and the partition subroots form a top-level tree. Proofs are built as
incremental witnesses. Each task appends one aligned block of leaves to an `IncrementalMerkleTree`. The block roots are
appended in the same way, tier by tier, and the proof of each block root then extends the proofs of its descendants.

Texts are hashed before any shuffle, so only digests are shuffled, and no task holds more than one block of them.
All digests are SHA-256 in lower-case hex and are concatenated as strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import SettingsError
from holdfast.llm.frames import join_lookup_table
from holdfast.operators.ordering import compute_running_totals
from holdfast.runtime import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level: the concatenated digests of the left and right siblings of the node on the path.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"

MerkleProof = list[dict[str, str]]

_RESULT_COLUMNS = ("leaf", "subroot", "root", "proof")


@dataclass(frozen=True)
class TreeConfig:
    """Tree shape: up to `arity` children per node. `block_levels`, the levels built per task, does not affect digests."""

    arity: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise SettingsError(
                "a node needs room for two children, and a block needs a level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def n_blocks(self, n_nodes: int) -> int:
        return -(-n_nodes // self.block_size)

    def block_height(self, n_nodes: int) -> int:
        """Return the height of every block in a tier of `n_nodes` nodes, including a partial last block."""
        return next(
            (
                height
                for height in range(self.block_levels)
                if self.arity**height >= n_nodes
            ),
            self.block_levels,
        )


class _Subtree(NamedTuple):
    """A complete subtree in an open sibling group. `step` is the last step shared by all its leaves' `witnesses`."""

    digest: str
    step: dict[str, str]
    witnesses: list[MerkleProof]


class IncrementalMerkleTree:
    """A fixed-height Merkle tree filled from left to right. Only the open sibling group at each level is stored."""

    def __init__(self, arity: int, height: int) -> None:
        self._arity = arity
        self._open_runs: list[list[_Subtree]] = [[] for _ in range(height)]
        self._root = ""

    def append(self, digest: str) -> MerkleProof:
        """Append a leaf and return its partial proof, which later appends and `finish` update in place."""
        proof: MerkleProof = []
        self._attach(0, digest, [proof])
        return proof

    def finish(self) -> str:
        """Close any partial sibling groups, completing all proofs, and return the root digest."""
        for level in range(len(self._open_runs)):
            if self._open_runs[level]:
                self._close(level)
        return self._root

    def _attach(self, level: int, digest: str, proofs: list[MerkleProof]) -> None:
        if level == len(self._open_runs):
            self._root = digest
            return
        siblings = self._open_runs[level]
        for sibling in siblings:
            sibling.step["right"] += digest
        step = {"left": "".join(sibling.digest for sibling in siblings), "right": ""}
        for proof in proofs:
            proof.append(step)
        siblings.append(_Subtree(digest, step, proofs))
        if len(siblings) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        children, self._open_runs[level] = self._open_runs[level], []
        parent_digest = hashlib.sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self._attach(
            level + 1,
            parent_digest,
            [proof for child in children for proof in child.witnesses],
        )


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row's fields, encoding each as `-` if null and as `<byte length>:<text>` otherwise."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    partition_col: str = "lang",
    keep_cols: Sequence[str] = (),
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `partition_col`, `keep_cols`, `leaf` hash of `fields`, `subroot`, `root` and `proof`.

    Leaves are sorted by `doc_id` within a partition, and subroots by partition value in byte order, both ascending with
    nulls first. Each group of `arity` nodes, including a partial last group, is hashed into a parent until one node
    remains. A partition with a single leaf therefore has that leaf as its subroot.

    Ties on `doc_id` are broken by leaf digest, and duplicate rows become adjacent leaves with separate proofs. Null and
    empty fields hash differently, and texts are hashed in full. Other columns are dropped, as are `keep_cols` whose
    names collide with a result column. Empty input returns no rows.
    """
    passthrough_cols = [
        name
        for name in dict.fromkeys(["doc_id", partition_col, *keep_cols])
        if name not in _RESULT_COLUMNS
    ]
    leaves = materialize(
        docs.select(
            F.struct(*passthrough_cols).alias("row"),
            F.col(partition_col).alias("part"),
            leaf_digest(*fields).alias("node"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    ranked = compute_running_totals(
        leaves, ["part", "row.doc_id", "node", "copy"], {"row_no": F.lit(1)}
    ).rows
    partition_sizes = leaves.groupBy("part").agg(F.count("*").alias("n_nodes"))
    running_totals = compute_running_totals(
        partition_sizes,
        ["part"],
        {"part_no": F.lit(1), "last_row_no": F.col("n_nodes")},
    )
    partitions = materialize(running_totals.rows)
    n_partitions = running_totals.total("part_no")
    indexed_leaves = join_lookup_table(
        ranked, partitions, "part", salt_by=["row_no"]
    ).selectExpr(
        "part_no - 1 AS tree",
        "n_nodes - 1 - (last_row_no - row_no) AS position",
        "n_nodes",
        "node",
        "row",
    )

    def add_root_proof(root_df: DataFrame) -> DataFrame:
        return root_df.withColumns(
            {"root": F.col("node"), "proof": F.array().cast(PROOF_SCHEMA)}
        )

    def add_subroot_proofs(subroots: DataFrame) -> DataFrame:
        top_tree_leaves = subroots.selectExpr(
            "0L AS tree", "tree AS position", f"{n_partitions}L AS n_nodes", "node"
        )
        subroot_proofs = _with_proofs(
            top_tree_leaves, n_partitions, shape, add_root_proof
        )
        return subroot_proofs.selectExpr(
            "position AS tree", "0L AS position", "node AS subroot", "root", "proof"
        )

    max_tree_size = partitions.agg(F.max("n_nodes")).first()[0] or 0
    manifest = _with_proofs(
        materialize(indexed_leaves), max_tree_size, shape, add_subroot_proofs
    )
    return manifest.withColumnRenamed("node", "leaf").select("row.*", *_RESULT_COLUMNS)


def verify_leaves(manifest: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
    """Add `folded_root`, recomputed from each row's `leaf` and `proof`, and `verified`, true if it equals `root`.

    To verify documents distributed with their proofs, pass their `leaf_digest`. Rows are verified independently.
    A row with a null leaf, proof or root fails verification.
    """
    leaf_col = F.col(leaf) if isinstance(leaf, str) else leaf
    computed_root = F.aggregate(
        "proof",
        leaf_col,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )
    is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", is_verified
    )


def _with_proofs(
    nodes: DataFrame,
    max_tree_size: int,
    shape: TreeConfig,
    prove_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a `proof` to each `node`, given its `tree`, its `position` in that tree and the tree's `n_nodes`.

    `max_tree_size` determines the number of tiers. `prove_roots` adds proofs to the tree roots, along with any extra
    columns, which are propagated to all their descendants.
    """
    block_id = F.expr(f"position DIV {shape.block_size}").alias("block")
    blocks = nodes.select("tree", "position", "n_nodes", "node").groupBy(
        "tree", block_id
    )
    roots = materialize(
        blocks.applyInArrow(
            lambda block: _block_root(block, shape),
            "tree long, position long, n_nodes long, node string",
        )
    )
    n_blocks = shape.n_blocks(max_tree_size)
    root_proofs = (
        _with_proofs(roots, n_blocks, shape, prove_roots)
        if n_blocks > 1
        else prove_roots(roots)
    )

    inherited_schema = root_proofs.drop(*roots.columns).schema
    cogrouped = nodes.groupBy("tree", block_id).cogroup(
        root_proofs.groupBy("tree", "position")
    )
    schema = StructType([*nodes.schema, *inherited_schema])
    return cogrouped.applyInArrow(
        lambda block, root: _block_proofs(
            block, root.select(inherited_schema.names), shape
        ),
        schema,
    )


def _build_block_tree(
    block: pa.Table, shape: TreeConfig
) -> tuple[str, list[MerkleProof]]:
    tree = IncrementalMerkleTree(
        shape.arity, shape.block_height(block["n_nodes"][0].as_py())
    )
    proofs = [tree.append(node) for node in block["node"].to_pylist()]
    return tree.finish(), proofs


def _block_root(block: pa.Table, shape: TreeConfig) -> pa.Table:
    (first_row,) = block.slice(0, 1).to_pylist()
    root, _ = _build_block_tree(block.sort_by("position"), shape)
    root_location = {
        "position": first_row["position"] // shape.block_size,
        "n_nodes": shape.n_blocks(first_row["n_nodes"]),
    }
    return pa.Table.from_pylist(
        [{"tree": first_row["tree"], **root_location, "node": root}]
    )


def _block_proofs(block: pa.Table, root: pa.Table, shape: TreeConfig) -> pa.Table:
    block = block.sort_by("position")
    _, proofs = _build_block_tree(block, shape)
    for field in root.schema:
        value = root[field.name][0].as_py()
        values = (
            [proof + value for proof in proofs]
            if field.name == "proof"
            else [value] * len(block)
        )
        block = block.append_column(field.name, pa.array(values, field.type))
    return block
