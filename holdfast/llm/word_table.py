"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join with the vocabulary.

1. Spark splits the texts into words. Each task groups its documents into blocks and dictionary-encodes each block, so
   that a document becomes a list of dictionary indices (slots). The result is written once, bucketed by block.
2. Each block's distinct words are shuffled to the hash-sharded word table. A word is sent once per block regardless of
   its frequency. Each shard deduplicates its words, encodes each one once and returns the token ids.
3. The encoded words are joined back to their blocks, and each slot is replaced by its token ids.

Only distinct words and their ids are shuffled. The word table grows with the corpus and is never broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.arrays import RaggedArray, run_start_mask
from holdfast.llm.frames import broadcast_object, get_shuffle_partitions, write_bucketed
from holdfast.llm.text import (
    to_binary_array,
    to_ragged_bytes,
    group_batches,
    to_python_strings,
)
from holdfast.llm.vocabulary import WORD_PATTERN, Vocabulary
from holdfast.runtime import materialize

# This byte never occurs in valid UTF-8, so it can safely delimit the words in a packed row.
_WORD_TERMINATOR = b"\xff"

_WORDS_PER_BATCH = 250_000

# Ids are decoded in runs of this length, with one join per position. One row per id would cost several times more.
_IDS_PER_RUN = 16


@dataclass(frozen=True)
class PartitionConfig:
    """Block and shard sizes, which do not affect the results. A block holds at least one whole document."""

    block_bytes: int = 64 << 20
    words_per_shard: int = 250_000

    def __post_init__(self) -> None:
        if min(self.block_bytes, self.words_per_shard) < 1:
            raise SettingsError("blocks and shards must have a size of at least 1")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Tokenize each row's `text` and return `doc_id` and the token `ids`, without adding special tokens.

    A null or empty text yields no ids, and long texts are not truncated. A special token in the text maps to its id.
    Rows are identified by position, so null document ids and duplicate rows are preserved. Other columns are dropped,
    and an empty input returns no rows.
    """
    spark = docs.sparkSession
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    indexed_docs = docs.select(
        F.col("doc_id").cast("bigint"), words.alias("words")
    ).mapInArrow(
        partial(_dictionary_encode_words, block_bytes=config.block_bytes),
        "block bigint, doc_id bigint, slots array<int>, first_new_slot int, new_words array<string>",
    )
    blocks = write_bucketed(indexed_docs, "block")

    n_block_words = blocks.agg(F.sum(F.size("new_words"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(spark), math.ceil(n_block_words / config.words_per_shard)
    )
    block_words = blocks.select(
        "block", "first_new_slot", F.posexplode("new_words").alias("place", "word")
    ).select(
        F.pmod(F.xxhash64("word"), F.lit(n_shards)).alias("shard"),
        "block",
        (F.col("first_new_slot") + F.col("place")).alias("slot"),
        F.concat(F.col("word").cast("binary"), F.lit(_WORD_TERMINATOR)).alias("word"),
    )
    packed_words = block_words.mapInArrow(
        _pack_by_shard, "shard bigint, block bigint, slot_steps binary, words binary"
    )

    vocab_bc = broadcast_object(spark, vocabulary)
    encoded_words = packed_words.groupBy("shard").applyInArrow(
        lambda shard: _encode_shard(shard, vocab_bc.value),
        "block bigint, slot_steps binary, ids binary",
    )
    grouped = (
        blocks.select("block", "doc_id", "slots")
        .groupBy("block")
        .cogroup(encoded_words.groupBy("block"))
    )
    return grouped.applyInArrow(
        lambda block, ids: _fill_slots(block, ids, vocab_bc.value),
        "doc_id bigint, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's `ids` with the decoded `text`, including special tokens.

    Ids are mapped to pieces by a broadcast join with the vocabulary. This keeps a row's pieces contiguous and ordered,
    so they can be concatenated without a shuffle. Null and unknown ids are skipped, a null or empty array yields an
    empty text, and invalid UTF-8 becomes U+FFFD. All rows and other columns are preserved, but `text` is overwritten.
    """
    passthrough_df = encoded_df.drop("ids", "text")
    row = F.struct(
        *(passthrough_df[name] for name in passthrough_df.columns),
        F.lit(True).alias("ids"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_RUN)
    )
    id_slices = F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_RUN))
    runs = encoded_df.select(
        row.alias("row"), F.posexplode(id_slices).alias("place", "run")
    )

    vocab_df = materialize(vocabulary.pieces(encoded_df.sparkSession))
    piece_cols = [f"piece_{i}" for i in range(_IDS_PER_RUN)]
    for i, name in enumerate(piece_cols):
        runs = runs.join(
            F.broadcast(vocab_df.toDF("id", name)),
            F.get("run", i) == F.col("id"),
            "left",
        ).drop("id")
    run_text = F.concat_ws(
        vocabulary.separator.decode(),
        *(F.col(name).cast("string") for name in piece_cols),
    )
    first_row = F.when(F.col("place") == 0, F.col("row"))
    pieces = runs.select(
        "place", run_text.cast("binary").alias("piece"), first_row.alias("row")
    )
    schema = pieces.select("row", F.col("piece").cast("string").alias("text")).schema
    decoded_df = pieces.mapInArrow(
        partial(_concat_pieces, separator=vocabulary.separator), schema
    )
    return decoded_df.select("row.*", "text").drop("ids")


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign slots per block in order of first occurrence, storing each word with the first document that uses it."""
    for block_idx, block in enumerate(group_batches(batches, block_bytes)):
        block_id = TaskContext.get().partitionId() << 32 | block_idx
        flat_words = [batch["words"].flatten() for batch in block]
        dict_array = (
            pa.chunked_array(flat_words, flat_words[0].type)
            .dictionary_encode()
            .combine_chunks()
        )
        offset = n_seen = 0
        for batch, words in zip(block, flat_words, strict=True):
            indices = dict_array.indices.slice(offset, len(words)).to_numpy()
            slots = RaggedArray.of_sizes(
                indices, batch["words"].value_lengths().to_numpy()
            )
            bounds = np.maximum.accumulate(
                [n_seen, *slots.holding(indices + 1).reduce(np.maximum)]
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": np.full(len(batch), block_id),
                    "doc_id": batch["doc_id"],
                    "slots": slots.to_arrow(),
                    "first_new_slot": bounds[:-1],
                    "new_words": pa.ListArray.from_arrays(
                        bounds - n_seen, dict_array.dictionary[n_seen : bounds[-1]]
                    ),
                }
            )
            offset = offset + len(words)
            n_seen = int(bounds[-1])


def _pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per (shard, block), since one row per word would double the shuffle size."""
    for batch in batches:
        batch = batch.sort_by([("shard", "ascending"), ("block", "ascending")])
        slots = batch["slot"].to_numpy()
        is_first = run_start_mask(batch["shard"].to_numpy()) | run_start_mask(
            batch["block"].to_numpy()
        )
        bounds = np.append(np.flatnonzero(is_first), len(batch))
        slot_deltas = np.where(is_first, slots, slots - np.roll(slots, 1))
        words = to_ragged_bytes(batch["word"])
        yield (
            batch.select(["shard", "block"])
            .filter(is_first)
            .append_column(
                "slot_steps", to_binary_array(RaggedArray(slot_deltas, bounds))
            )
            .append_column(
                "words",
                to_binary_array(RaggedArray(words.values, words.offsets[bounds])),
            )
        )


def _encode_shard(shard: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """Encode the shard's distinct words, and replace the words in each packed row with their token ids."""
    packed_words = to_ragged_bytes(shard["words"].combine_chunks())
    words = _split_on_terminator(packed_words.values, ord(_WORD_TERMINATOR))
    dict_array = to_binary_array(words).dictionary_encode()
    distinct_words = [word[:-1].decode() for word in dict_array.dictionary.to_pylist()]
    id_lookup = to_binary_array(
        _split_on_terminator(vocabulary.encode(distinct_words), vocabulary.size)
    )
    ids = to_ragged_bytes(id_lookup.take(dict_array.indices))
    packed_ids = RaggedArray(
        ids.values, ids.offsets[np.searchsorted(words.offsets, packed_words.offsets)]
    )
    return shard.select(["block", "slot_steps"]).append_column(
        "ids", to_binary_array(packed_ids)
    )


def _fill_slots(
    docs: pa.Table, encoded_words: pa.Table, vocabulary: Vocabulary
) -> pa.Table:
    packed_deltas = to_ragged_bytes(encoded_words["slot_steps"].combine_chunks())
    slot_deltas = RaggedArray(
        packed_deltas.values.view(np.int32), packed_deltas.offsets // 4
    )
    prefix_sums = np.concatenate([[0], np.cumsum(slot_deltas.values)])
    word_slots = prefix_sums[1:] - np.repeat(
        prefix_sums[slot_deltas.offsets[:-1]], slot_deltas.sizes
    )
    flat_ids = (
        to_ragged_bytes(encoded_words["ids"].combine_chunks())
        .values.view(vocabulary.id_type)
        .astype(np.int32)
    )
    ids_by_slot = (
        _split_on_terminator(flat_ids, vocabulary.size)
        .where(flat_ids != vocabulary.size)
        .to_arrow()
        .take(word_slots.argsort())
    )

    def lookup_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = RaggedArray.from_arrow(batch["slots"])
        ids = RaggedArray.from_arrow(ids_by_slot.take(slots.values))
        doc_token_ids = RaggedArray(ids.values, ids.offsets[slots.offsets])
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": doc_token_ids.to_arrow()}
        )

    n_batches = (
        1 + pc.sum(pc.list_value_length(docs["slots"])).as_py() // _WORDS_PER_BATCH
    )
    return pa.Table.from_batches(
        map(lookup_ids, docs.to_batches(math.ceil(len(docs) / n_batches)))
    )


def _split_on_terminator(values: np.ndarray, terminator: int) -> RaggedArray:
    return RaggedArray(values, np.append(0, np.flatnonzero(values == terminator) + 1))


def _concat_pieces(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's pieces. They can span batches, so the last row is buffered until the next one starts."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["place"].to_numpy() == 0)
        if len(starts):
            yield _runs_to_texts(
                pa.concat_batches([*pending, batch[: starts[-1]]]), separator
            )
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _runs_to_texts(pa.concat_batches(pending), separator)


def _runs_to_texts(runs: pa.RecordBatch, separator: bytes) -> pa.RecordBatch:
    positions = runs["place"].to_numpy()
    if not ((np.diff(positions, prepend=-1) == 1) | (positions == 0)).all():
        raise RuntimeError(
            "the join with the vocabulary has not kept the tokens in order"
        )
    starts = np.flatnonzero(positions == 0)
    non_empty = np.flatnonzero(pc.binary_length(runs["piece"]))
    bounds = np.searchsorted(non_empty, np.append(starts, len(positions)))
    pieces = pa.LargeListArray.from_arrays(bounds, runs["piece"].take(non_empty))
    texts = to_python_strings(
        pc.binary_join(pieces, pa.scalar(separator, runs["piece"].type))
    )
    return pa.record_batch(
        {"row": runs["row"].take(starts), "text": pa.array(texts, pa.string())}
    )
