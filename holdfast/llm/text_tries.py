"""Exact deduplication of whole texts using radix tries.

Texts are range-partitioned by prefix. The range bounds are fitted to a sample, so they are denser and longer where many
texts share a prefix. Each range inserts its texts into a compressed trie whose terminal nodes track the minimum id, and
a traversal of those nodes flags the duplicates. Texts are compared byte by byte, so hash collisions cannot affect the
result.

The same deduplication runs map-side first. Duplicates found there are shuffled without their text, so even a text that
makes up a third of the table is sent to its range only once per input block.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.frames import broadcast_object, get_shuffle_partitions
from holdfast.llm.text import group_batches

# Limits on the number and byte length of sampled prefixes. These also cap the size of the list of range bounds.
_MAX_SAMPLED, _MAX_PREFIX_BYTES = 60_000, 1024

_SAMPLES_PER_RANGE = 20

# Per-row memory overhead in a trie, excluding the text.
_ROW_BYTES = 256


class _TrieNode:
    """A node with its incoming `edge` label. Terminals also store `rows` as (id, row index) and the `smallest` id."""

    __slots__ = ("children", "edge", "rows", "smallest")

    def __init__(self, edge: bytes) -> None:
        self.edge = edge
        self.children: dict[int, _TrieNode] = {}
        self.rows: list[tuple[int, int]] = []
        self.smallest = math.inf


class RadixTrie:
    """A trie of byte strings in which each chain of single-child nodes is compressed into one edge."""

    def __init__(self) -> None:
        self._root = _TrieNode(b"")

    def insert(self, text: bytes, doc_id: int, row_idx: int) -> None:
        node, pos = self._root, 0
        while pos < len(text):
            child = node.children.get(text[pos])
            if child is None:
                child = _TrieNode(text[pos:])
            elif not text.startswith(child.edge, pos):
                prefix_len = _common_prefix_length(
                    child.edge, text[pos : pos + len(child.edge)]
                )
                suffix_node = child
                child = _TrieNode(child.edge[:prefix_len])
                suffix_node.edge = suffix_node.edge[prefix_len:]
                child.children[suffix_node.edge[0]] = suffix_node
            node.children[text[pos]] = child
            node, pos = child, pos + len(child.edge)
        node.rows.append((doc_id, row_idx))
        node.smallest = min(node.smallest, doc_id)

    def terminals(self) -> Iterator[tuple[list[int], list[int]]]:
        """For each distinct text, yield the indices of the rows with the minimum id and those of their duplicates."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.rows:
                originals = [
                    row_idx for doc_id, row_idx in node.rows if doc_id == node.smallest
                ]
                yield originals, [
                    row_idx for doc_id, row_idx in node.rows if doc_id > node.smallest
                ]


@dataclass(frozen=True)
class PrefixRanges:
    """A range partitioner that assigns texts to tries by prefix.

    Range i covers the texts from `bounds[i - 1]` up to `bounds[i]` and uses the tries from `first_tries[i]` up to
    `first_tries[i + 1]`. A range has multiple tries only if no bound can split it, in which case its texts are
    hash-partitioned on the full text.
    """

    bounds: list[bytes]
    first_tries: list[int]

    @classmethod
    def fitted(cls, sample: list[bytes], per_trie: float) -> PrefixRanges:
        """Fit ranges of about `per_trie` sampled prefixes, using the shortest bound that separates adjacent ranges."""
        bounds, counts, previous = [], [0], b""
        for prefix in sorted(sample):
            if counts[-1] >= per_trie and prefix != previous:
                bounds.append(prefix[: _common_prefix_length(previous, prefix) + 1])
                counts.append(0)
            counts[-1] += 1
            previous = prefix
        return cls(
            bounds,
            [0, *accumulate(max(1, round(count / per_trie)) for count in counts)],
        )

    @property
    def n_tries(self) -> int:
        return self.first_tries[-1]

    def trie_of(self, text: bytes) -> int:
        range_idx = bisect_right(self.bounds, text)
        start, end = self.first_tries[range_idx : range_idx + 2]
        return (
            start
            if end == start + 1
            else start + xxhash.xxh3_64_intdigest(text) % (end - start)
        )


def flag_exact_duplicates(docs: DataFrame, trie_bytes: int = 16 << 20) -> DataFrame:
    """Drop `text` and add `is_copy`, which is true if a row with a smaller `doc_id` has identical text.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows that tie for a text's
    minimum id are not duplicates of each other. A row with a null id is never flagged and never causes another row to
    be flagged. An existing `is_copy` column is replaced, and empty input gives empty output. `trie_bytes` only controls
    task size.
    """
    if trie_bytes < 1:
        raise SettingsError("a trie must have room for at least one byte")
    payload_df = docs.drop("text", "is_copy")
    rows_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.struct(*(payload_df[name] for name in payload_df.columns)).alias("row"),
    )
    ranges_bc = broadcast_object(docs.sparkSession, _fit_ranges(rows_df, trie_bytes))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in group_batches(batches, trie_bytes):
            yield _pre_aggregate_block(pa.concat_batches(block), ranges_bc.value)

    template_df = rows_df.selectExpr(
        "0L AS trie", "doc_id", "text", "false AS is_copy", "array(row) AS rows"
    )
    groups_df = rows_df.mapInArrow(pre_aggregate, template_df.schema.toNullable())
    flagged_df = groups_df.groupBy("trie").applyInArrow(
        _flag_duplicate_groups, groups_df.select("is_copy", "rows").schema
    )
    return flagged_df.select(F.inline("rows"), "is_copy")


def _fit_ranges(df: DataFrame, trie_bytes: int) -> PrefixRanges:
    """Fit prefix ranges to a size-weighted sample of distinct texts, so that the ranges are balanced by bytes."""
    row_size = F.octet_length("text") + _ROW_BYTES
    n_bytes = df.agg(F.sum(row_size)).first()[0] or 1
    n_tries = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_bytes / trie_bytes)
    )
    n_sampled = min(_SAMPLES_PER_RANGE * n_tries, _MAX_SAMPLED * 0.9)
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    sampled_df = df.where(sample_key < row_size * (n_sampled / n_bytes))
    sample = (
        sampled_df.select(F.substring("text", 1, _MAX_PREFIX_BYTES), sample_key)
        .distinct()
        .limit(_MAX_SAMPLED)
        .collect()
    )
    return PrefixRanges.fitted(
        [bytes(prefix) for prefix, _ in sample], n_sampled / n_tries
    )


def _pre_aggregate_block(block: pa.RecordBatch, ranges: PrefixRanges) -> pa.RecordBatch:
    """Group rows that will get the same duplicate flag. Only unresolved groups keep their text and go to its range."""
    trie = RadixTrie()
    ids = block["doc_id"].to_pylist()
    texts = block["text"].to_pylist()
    groups = []
    for row_idx, (doc_id, text) in enumerate(zip(ids, texts, strict=True)):
        if doc_id is None:
            groups.append(([row_idx], row_idx % ranges.n_tries, None, False))
        else:
            trie.insert(text, doc_id, row_idx)
    for originals, duplicates in trie.terminals():
        groups.append(
            (originals, ranges.trie_of(texts[originals[0]]), texts[originals[0]], False)
        )
        if duplicates:
            groups.append(
                (
                    duplicates,
                    (ids[duplicates[0]] + duplicates[-1]) % ranges.n_tries,
                    None,
                    True,
                )
            )

    group_indices, trie_ids, unresolved_texts, duplicate_flags = zip(
        *groups, strict=True
    )
    grouped_rows = block["row"].take(np.concatenate(group_indices))
    return pa.record_batch(
        {
            "trie": pa.array(trie_ids, pa.int64()),
            "doc_id": block["doc_id"].take([indices[0] for indices in group_indices]),
            "text": pa.array(unresolved_texts, block["text"].type),
            "is_copy": pa.array(duplicate_flags),
            "rows": pa.ListArray.from_arrays(
                [0, *accumulate(map(len, group_indices))], grouped_rows
            ),
        }
    )


def _flag_duplicate_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag one trie's duplicate groups. Batches are streamed, so each distinct text is held in memory only once."""
    trie, buffered, n_buffered = RadixTrie(), [], 0
    for batch in batches:
        groups = zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
        )
        for row_idx, (doc_id, text) in enumerate(groups, n_buffered):
            if text is not None:
                trie.insert(text, doc_id, row_idx)
        # `take` copies the rows out of the buffer they share with the texts.
        buffered.append(batch.select(["is_copy", "rows"]).take(np.arange(len(batch))))
        n_buffered += len(batch)

    combined = pa.concat_batches(buffered)
    is_duplicate = np.array(combined["is_copy"])
    for _, duplicates in trie.terminals():
        is_duplicate[duplicates] = True
    yield pa.record_batch({"is_copy": is_duplicate, "rows": combined["rows"]})


def _common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix."""
    n = min(len(first), len(second))
    differs = np.frombuffer(first, np.uint8, n) != np.frombuffer(second, np.uint8, n)
    return int(differs.argmax()) if differs.any() else n
