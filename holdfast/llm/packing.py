"""Pack examples into training sequences using vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Each sequence has simultaneous limits on tokens, segments and loss tokens. The dot-product heuristic fills one sequence
at a time, always adding the piece whose demand vector aligns best with the remaining capacity.

An example is a row with `doc_id`, `ids` (see `tokenizing`) and `loss_mask`: one byte per token, set to 1 if the token
contributes to the loss. A null mask means that every token contributes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.frames import join_lookup_table, temp_column_name
from holdfast.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    ids_to_bytes,
    encode_text_column,
)
from holdfast.operators.ordering import compute_running_totals
from holdfast.runtime import materialize

_LOSS, _NO_LOSS = "\x01", "\x00"


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits per sequence. Pieces are packed in shards of about `pieces_per_shard`, one task per shard."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    pieces_per_shard: int = 8192

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens, self.pieces_per_shard) < 1:
            raise SettingsError("every limit of a sequence must be at least 1")


def build_document_examples(
    docs: DataFrame, encoder: Encoder, end_id: int
) -> DataFrame:
    """Build one example per row: the token ids of `text` (none if null) plus `end_id`, with loss on every token."""
    ids = F.concat(
        encode_text_column(docs.sparkSession, encoder, "text"),
        F.lit(ids_to_bytes(end_id)),
    )
    return docs.select("doc_id", ids.alias("ids")).withColumn(
        "loss_mask", F.lit(None).cast("binary")
    )


def split_examples(
    examples: DataFrame, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Return one row per piece: `doc_id`, `start`, `length`, `n_loss`, the example's `doc_tokens`, `ids` and `loss_mask`.

    An example that fits in one sequence stays whole. Others are split into pieces that fit, without dropping tokens.
    Examples with no tokens produce no pieces.
    """
    size_cols = {"doc_tokens": _n_tokens(), "stride": _stride(_n_loss_tokens(), limits)}
    non_empty = examples.withColumns(size_cols).where("doc_tokens > 0")
    start, stride = F.col("start"), F.col("stride")
    pieces = non_empty.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, stride))
    ).withColumns(
        {
            "ids": F.substring(
                "ids",
                start * TOKEN_ID_DTYPE.itemsize + 1,
                stride * TOKEN_ID_DTYPE.itemsize,
            ),
            "loss_mask": F.substring("loss_mask", start + 1, stride),
        }
    )
    numeric_cols = {
        "start": start,
        "length": _n_tokens(),
        "n_loss": _n_loss_tokens(),
        "doc_tokens": F.col("doc_tokens"),
    }
    mask = F.coalesce("loss_mask", _constant_mask(F.lit(_LOSS))).alias("loss_mask")
    return pieces.select(
        "doc_id",
        *(col.cast("bigint").alias(name) for name, col in numeric_cols.items()),
        "ids",
        mask,
    )


def build_conversation_pieces(
    turns: DataFrame,
    encoder: Encoder,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build pieces like `split_examples` from rows of `conv_id`, `turn`, `role` and `text`, with loss only on `loss_roles`.

    Each conversation is one example, with `conv_id` as its `doc_id` and `end_id` appended to every turn. It is split
    only at the limits. Turn offsets come from a running total and turns are aggregated per piece, so a conversation can
    be arbitrarily long.

    Null ids form one conversation, a null turn sorts first, null text is treated as empty, and a null role is excluded
    from the loss. Rows for the same turn are deduplicated, keeping the last by role and text. Extra columns are ignored.
    Empty input returns no rows.
    """
    deduplicated = turns.groupBy("conv_id", "turn").agg(
        F.max(F.struct("role", "text")).alias("said")
    )
    ids = F.concat(
        encode_text_column(turns.sparkSession, encoder, "said.text"),
        F.lit(ids_to_bytes(end_id)),
    )
    mask_value = F.when(F.col("said.role").isin(*loss_roles), _LOSS).otherwise(_NO_LOSS)
    encoded = deduplicated.select(
        "conv_id", "turn", ids.alias("ids"), mask_value.alias("mark")
    )
    encoded = materialize(
        encoded.withColumns(
            {"n": _n_tokens(), "turn_key": F.monotonically_increasing_id()}
        )
    )

    turn_sizes = encoded.drop("ids")
    turn_ends = materialize(
        compute_running_totals(
            turn_sizes, ["conv_id", "turn"], {"end": F.col("n")}
        ).rows
    )
    conv_totals = turn_ends.groupBy("conv_id").agg(
        F.expr("min(end - n) AS first"),
        F.sum("n").alias("doc_tokens"),
        _stride(F.sum(F.when(F.col("mark") == _LOSS, F.col("n"))), limits).alias(
            "stride"
        ),
    )
    turns_with_totals = join_lookup_table(
        turn_ends, materialize(conv_totals), "conv_id", salt_by=["turn_key"]
    )
    turn_offsets = turns_with_totals.selectExpr(
        "turn_key", "end - n - first AS at", "doc_tokens", "stride"
    )

    piece_starts = F.expr(
        "explode(sequence(at - at % stride, at + n - 1, bigint(stride)))"
    )
    slice_start = F.expr("int(greatest(start - at, 0))")
    slice_end = F.expr("int(least(start + stride - at, n))")
    parts = (
        encoded.join(turn_offsets.hint("shuffle_hash"), "turn_key")
        .withColumn("start", piece_starts)
        .withColumn(
            "ids",
            F.substring(
                "ids",
                slice_start * TOKEN_ID_DTYPE.itemsize + 1,
                (slice_end - slice_start) * TOKEN_ID_DTYPE.itemsize,
            ),
        )
        .withColumn("loss_mask", _constant_mask(F.col("mark")))
        .groupBy("conv_id", "start", "doc_tokens")
        .agg(_collect_sorted("at", "ids", "loss_mask"))
    )
    pieces = parts.select(
        "conv_id",
        "start",
        "doc_tokens",
        _concat_parts("ids"),
        _concat_parts("loss_mask"),
    )
    count_cols = _n_tokens().cast("bigint").alias("length"), _n_loss_tokens().cast(
        "bigint"
    ).alias("n_loss")
    return pieces.select(
        F.col("conv_id").alias("doc_id"),
        "start",
        *count_cols,
        "doc_tokens",
        "ids",
        "loss_mask",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `length` and `n_loss`. Offsets are contiguous from 0.

    The heuristic uses only those two columns, and its assignments are joined back to the pieces. Pieces are sharded by
    input position, so duplicate rows are all packed and are distributed like any other rows. Sequence ids are unique
    but not consecutive. A piece that exceeds the limits raises an error. Existing `sequence_id` and `offset` columns
    are overwritten. Empty input returns no rows.
    """
    key_col = temp_column_name("piece")
    # xxhash64 of a single 64-bit value is one-to-one, so the keys are both unique and randomly ordered.
    piece_key = F.xxhash64(F.monotonically_increasing_id())
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(key_col, piece_key)
    )
    n_shards = max(1, math.ceil(keyed_pieces.count() / limits.pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(key_col)
        local_sequence_ids, offsets = dot_product_packing(
            shard["length"].to_numpy(), shard["n_loss"].to_numpy(), limits
        )
        sequence_ids = local_sequence_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {key_col: shard[key_col], "sequence_id": sequence_ids, "offset": offsets}
        )

    demands = keyed_pieces.select(
        key_col, "length", "n_loss", F.pmod(key_col, F.lit(n_shards)).alias("shard")
    )
    assignments = demands.groupBy("shard").applyInArrow(
        pack_shard, f"{key_col} bigint, sequence_id bigint, offset bigint"
    )
    return keyed_pieces.join(assignments.hint("shuffle_hash"), key_col).drop(key_col)


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and `loss_mask`, and its segments' `doc_ids` and `lengths`.

    A sequence is padded to `limits.tokens` unless its length is a power of two. Null ids are preserved in `doc_ids`,
    and extra columns are ignored. Empty input returns no rows.
    """
    parts = assigned_pieces.groupBy("sequence_id").agg(
        _collect_sorted("offset", "doc_id", "length", "ids", "loss_mask")
    )
    segment_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias(
        "lengths"
    )
    n_pads = F.when(F.bit_count(_n_tokens()) == 1, 0).otherwise(
        limits.tokens - _n_tokens()
    )
    return parts.select(
        "sequence_id", _concat_parts("ids"), _concat_parts("loss_mask"), *segment_cols
    ).withColumns(
        {
            "ids": F.concat(
                "ids",
                F.substring(
                    F.lit(ids_to_bytes(pad_id) * limits.tokens),
                    1,
                    n_pads * TOKEN_ID_DTYPE.itemsize,
                ),
            ),
            "loss_mask": F.concat(
                "loss_mask", F.repeat(F.lit(_NO_LOSS), n_pads).cast("binary")
            ),
        }
    )


def dot_product_packing(
    lengths: np.ndarray, n_loss: np.ndarray, limits: PackingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's 0-based sequence id and offset. Ties go to the shorter piece, then to the earlier one."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.column_stack([lengths, np.ones_like(lengths), n_loss])
    if not (demands <= capacity).all():
        raise ValueError(
            "a piece exceeds the limits of a sequence; cut the examples first"
        )
    group_demands, piece_groups, n_unplaced = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    pieces_by_group = np.argsort(piece_groups, kind="stable")
    group_ends = np.cumsum(n_unplaced)
    group_lengths, _, group_loss_tokens = group_demands.T.copy()
    scaled_demands = group_demands / capacity**2

    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    sequence_id = 0
    free_capacity = capacity.copy()
    n_placed = 0
    while n_placed < len(lengths):
        fits = (
            (n_unplaced > 0)
            & (group_lengths <= free_capacity[0])
            & (group_loss_tokens <= free_capacity[2])
        )
        best_group = np.argmax(fits * (scaled_demands @ free_capacity))
        if free_capacity[1] and fits[best_group]:
            piece_idx = pieces_by_group[group_ends[best_group] - n_unplaced[best_group]]
            sequence_ids[piece_idx], offsets[piece_idx] = (
                sequence_id,
                limits.tokens - free_capacity[0],
            )
            free_capacity -= group_demands[best_group]
            n_unplaced[best_group] -= 1
            n_placed += 1
        else:
            sequence_id = sequence_id + 1
            free_capacity = capacity.copy()
    return sequence_ids, offsets


def _stride(n_loss: Column, limits: PackingLimits) -> Column:
    """Return an example's piece length: the token limit, capped at the loss limit only if the example exceeds it."""
    return F.when(
        n_loss > limits.loss_tokens, min(limits.loss_tokens, limits.tokens)
    ).otherwise(limits.tokens)


def _n_tokens() -> Column:
    return (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("int")


def _n_loss_tokens() -> Column:
    return F.coalesce(
        F.octet_length(F.replace(F.col("loss_mask").cast("string"), F.lit(_NO_LOSS))),
        _n_tokens(),
    )


def _constant_mask(mask_value: Column) -> Column:
    return F.repeat(mask_value, _n_tokens()).cast("binary")


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns))).alias("parts")


def _concat_parts(field: str) -> Column:
    return F.aggregate(
        f"parts.{field}", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias(field)
