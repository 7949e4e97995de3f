"""Find the shingles that each document shares with other documents across the corpus.

Nearly all shingles occur once, so one row per shingle would make the shuffle many times larger than the text. Instead,
shingles are shuffled as arrays of 32-bit keys into buckets of bounded size, and only shared ones are emitted as rows.
Shingles whose keys collide within a bucket are treated as equal, which can only overestimate document overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import RaggedArray, lookup_indices, run_start_mask, mix64
from holdfast.llm.frames import broadcast_object, get_shuffle_partitions
from holdfast.llm.text import shingle_sets, make_text_udf, slice_text_batches

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class BucketConfig:
    """Partitioning settings for shingle counting. None of them affects which documents are found to be similar.

    A shingle found in at least `min_sampled` documents of a `sample_share` sample is a hot key that would skew its
    bucket. The `max_common` most frequent are salted across all buckets, with counts estimated from the sample.
    """

    shingles_per_bucket: int = 1_000_000
    sample_share: float = 1 / 256
    min_sampled: int = 4
    max_common: int = 1 << 20


def find_shared_shingles(
    docs: DataFrame, width: int, n_shingles: int, config: BucketConfig = BucketConfig()
) -> DataFrame:
    """Count each document's shingles that also occur in other documents.

    `docs` needs a `text` column and a numeric id column `holder`; `n_shingles` is its total shingle count. Shingles are
    grouped by document `frequency` and by `pivot`, the smallest id of a document containing them. The result has one
    row per document and group, with the document's shingle count `n` for that group.
    """
    spark = docs.sparkSession
    n_buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(n_shingles / config.shingles_per_bucket),
    )
    broadcast_common = broadcast_object(
        spark, _estimate_common_shingles(docs, width, config)
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], width)
            yield _pack_by_bucket(
                sets.values,
                np.repeat(batch["holder"].to_numpy(), sets.sizes),
                broadcast_common.value[0],
                n_buckets,
            )

    bucketed_df = docs.select("holder", "text").mapInArrow(
        bucket_shingles, "bucket int, keys array<int>, steps array<bigint>"
    )
    shared_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda bucket: _count_bucket(bucket, *broadcast_common.value[1:]),
        "holder bigint, frequency bigint, pivot bigint",
    )
    return shared_df.groupBy("holder", "frequency", "pivot").agg(
        F.count("*").alias("n")
    )


def _estimate_common_shingles(
    docs: DataFrame, width: int, config: BucketConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted common shingles, with their frequencies and pivots estimated from a sample."""

    def compute_signed_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return sets.holding(sets.values.view(np.int64)).to_arrow()

    shingles_col = make_text_udf(compute_signed_shingles, "array<bigint>")(
        "text"
    ).alias("shingles")
    sample_df = docs.sample(config.sample_share, seed=0).select("holder", shingles_col)
    exploded_df = sample_df.select("holder", F.explode("shingles").alias("shingle"))
    counts_df = exploded_df.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("holder").alias("pivot")
    )
    frequent_df = counts_df.where(F.col("n") >= config.min_sampled)
    top_shingles = (
        frequent_df.orderBy(F.desc("n"), "shingle")
        .limit(config.max_common)
        .toArrow()
        .sort_by("shingle")
    )
    frequencies = (top_shingles["n"].to_numpy() / config.sample_share).astype(np.int64)
    return (
        top_shingles["shingle"].to_numpy(),
        frequencies,
        top_shingles["pivot"].to_numpy(),
    )


def _pack_by_bucket(
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    common_shingles: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Build one row per bucket. Common shingles get negative keys, and document ids are delta-encoded to compress well."""
    common_idx = lookup_indices(common_shingles, shingles.view(np.int64))
    is_common = common_idx >= 0
    keys = np.where(is_common, ~common_idx, (shingles >> 33).astype(np.int64)).astype(
        np.int32
    )
    partition_keys = np.where(
        is_common, mix64(shingles ^ doc_ids.view(np.uint64)), shingles
    )
    bucket_ids = (partition_keys.astype(np.uint32) % np.uint32(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    doc_ids = doc_ids[order]
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[bucket_starts] = doc_ids[bucket_starts]
    keys_by_bucket = RaggedArray(keys[order], np.append(bucket_starts, len(order)))
    columns = (
        bucket_ids[bucket_starts].astype(np.int32),
        keys_by_bucket.to_arrow(),
        keys_by_bucket.holding(deltas).to_arrow(),
    )
    return pa.record_batch(list(columns), names=["bucket", "keys", "steps"])


def _count_bucket(
    bucket: pa.Table, common_frequencies: np.ndarray, common_pivots: np.ndarray
) -> pa.Table:
    keys = RaggedArray.from_arrow(bucket["keys"]).values
    deltas = RaggedArray.from_arrow(bucket["steps"])
    doc_ids = np.cumsum(deltas.values)
    doc_ids -= np.repeat(
        doc_ids[deltas.offsets[:-1]] - deltas.values[deltas.offsets[:-1]], deltas.sizes
    )

    packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    is_run_start = run_start_mask(packed_keys >> 32)
    packed_keys = packed_keys[
        ~(is_run_start & np.append(is_run_start[1:], True)) | (packed_keys < 0)
    ]
    keys = packed_keys >> 32
    doc_ids = doc_ids[packed_keys & 0xFFFFFFFF]

    run_starts = np.flatnonzero(run_start_mask(keys))
    postings = RaggedArray(doc_ids, np.append(run_starts, len(keys)))
    frequencies = postings.sizes.copy()
    pivots = postings.reduce(np.minimum)
    common_idx = ~keys[run_starts][keys[run_starts] < 0]
    frequencies[: len(common_idx)], pivots[: len(common_idx)] = (
        common_frequencies[common_idx],
        common_pivots[common_idx],
    )
    group_columns = {"frequency": frequencies, "pivot": pivots}
    return pa.table(
        {
            "holder": doc_ids,
            **{
                name: np.repeat(values, postings.sizes)
                for name, values in group_columns.items()
            },
        }
    )
