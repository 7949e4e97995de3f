from __future__ import annotations

import io
import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.models import BPE

from holdfast.errors import InputError, ValidationError
from holdfast.llm import packing, queries
from holdfast.llm.packing import PackingLimits
from holdfast.llm.seekable import TokenFile, write_token_file
from holdfast.llm.token_store import read_token_store, write_token_store
from holdfast.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, ids_to_bytes
from holdfast.runtime import create_literal_df
from holdfast.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"  \n\n\u00a0\u3000\u0301\x1caAÉΣ7'sS^.!*中",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"

load_encoder = cache(Encoder.load)


@cache
def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def reference_token_ids(name, text):
    return load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert load_encoder(name).by_words
    actual = load_encoder(name).encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [ids_to_bytes(*reference_token_ids(name, text)) for text in texts]


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    encoder = Encoder(
        Tokenizer(BPE({"e": 0, " ": 1, "^": 2, "e ": 3}, [("e", " ")])).to_str()
    )
    assert not encoder.by_words and encoder.encode(pa.array(["e e"])).to_pylist() == [
        ids_to_bytes(3, 0)
    ]


def test_encoder_can_treat_special_tokens_as_plain_text_and_reports_missing_file():
    (ids,) = (
        Encoder.load(BYTE_BPE, plain_specials=True)
        .encode(pa.array(["<|endoftext|>"]))
        .to_pylist()
    )
    assert load_tokenizer(BYTE_BPE).token_to_id("<|endoftext|>") not in np.frombuffer(
        ids, TOKEN_ID_DTYPE
    )
    with pytest.raises(InputError, match="absent.json"):
        Encoder.load("absent.json")


def test_packing_selects_feasible_chunk_with_largest_dot_product():
    rng = np.random.default_rng(1)
    limits = PackingLimits(tokens=64, segments=4, loss_tokens=32)
    lengths = rng.integers(1, 40, 150)
    n_loss = np.minimum(rng.integers(0, 30, 150), lengths)
    demands = np.column_stack([lengths, [1] * 150, n_loss])
    capacity = np.array([64, 4, 32])

    pending, expected, sequence_id, remaining = (
        sorted(range(150), key=lambda i: tuple(demands[i])),
        {},
        0,
        capacity,
    )
    while pending:
        if candidates := [i for i in pending if (demands[i] <= remaining).all()]:
            best = max(candidates, key=(demands @ (remaining / capacity**2)).item)
            expected[best], remaining = (
                sequence_id,
                64 - remaining[0],
            ), remaining - demands[best]
            pending.remove(best)
        else:
            sequence_id, remaining = sequence_id + 1, capacity
    assert (
        dict(
            enumerate(
                zip(*packing.dot_product_packing(lengths, n_loss, limits), strict=True)
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="exceeds"):
        packing.dot_product_packing(np.array([40]), np.array([33]), limits)


def assert_valid_packing(packed_df, doc_rows):
    expected = []
    for doc_id, text, *_ in doc_rows:
        ids = [*reference_token_ids(BYTE_BPE, text), 0]
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(ids_to_bytes(*chunk)), len(ids))
            )
    actual = packed_df.collect()
    assert_same_rows((row[:5] for row in actual), expected)
    sequence_lengths = {}
    for row in sorted(actual, key=lambda row: row.offset):
        assert (
            row.offset == sequence_lengths.get(row.sequence_id, 0) <= 1024 - row.length
        )
        sequence_lengths[row.sequence_id] = row.offset + row.length
    return sum(sequence_lengths.values()) / 1024 / max(len(sequence_lengths), 1)


def test_packs_all_sample_document_tokens_with_little_padding(spark, sample_dir):
    rows = pd.read_parquet(table_path(sample_dir, "documents")).values.tolist()
    assert assert_valid_packing(queries.packed_pieces(spark, sample_dir), rows) > 0.99


def test_packing_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_valid_packing(queries.pack_documents(odd_docs), make_edge_case_rows())
    assert_valid_packing(queries.pack_documents(no_docs), [])


def test_conversation_packing_respects_token_segment_and_loss_limits(spark):
    # Synthetic chat turns.
    chats = [
        (
            i,
            [
                ("user", generate_text(i, 1 + i % 7)),
                ("assistant", generate_text(-i, i % 13)),
            ],
        )
        for i in range(60)
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in chats
        for turn, message in enumerate(chat)
    ]
    turns_df = create_literal_df(spark, [*turns[::-1], turns[0]], TURN_SCHEMA)
    limits = PackingLimits(tokens=64, segments=3, loss_tokens=24, pieces_per_shard=30)
    chunks_df = packing.build_conversation_pieces(
        turns_df, load_encoder(BYTE_BPE), 0, limits
    )
    packed_df = packing.assign_pieces_to_sequences(chunks_df, limits)
    actual = packed_df.toPandas()

    for conv_id, chat in chats:
        chunks = actual[actual.doc_id == conv_id].sort_values("start")
        prompt_ids, response_ids = (
            [*reference_token_ids(BYTE_BPE, text), 0] for _, text in chat
        )
        assert b"".join(chunks.ids) == ids_to_bytes(*prompt_ids, *response_ids)
        assert list(b"".join(chunks.loss_mask)) == [0] * len(prompt_ids) + [1] * len(
            response_ids
        )
        assert len(chunks) == 1 or len(response_ids) > 24
    for row in packing.assemble_sequences(packed_df, pad_id=9, limits=limits).collect():
        chunks = actual[actual.sequence_id == row.sequence_id].sort_values("offset")
        n_pad_tokens = (
            0 if sum(row.lengths) in (1, 2, 4, 8, 16, 32) else 64 - sum(row.lengths)
        )
        assert (row.ids, row.doc_ids) == (
            b"".join(chunks.ids) + ids_to_bytes(9) * n_pad_tokens,
            chunks.doc_id.tolist(),
        )
        assert (
            len(row.lengths) <= 3
            and sum(row.loss_mask) <= 24
            and 4 * len(row.loss_mask) == len(row.ids) <= 4 * 64
        )


@pytest.mark.parametrize(
    ("limit", "n_sequences"),
    [({}, 1), ({"tokens": 60}, 2), ({"segments": 4}, 3), ({"loss_tokens": 9}, 4)],
)
def test_each_packing_limit_is_enforced_independently(limit, n_sequences):
    sequence_ids, _ = packing.dot_product_packing(
        np.full(12, 10), np.full(12, 3), PackingLimits(**limit)
    )
    assert len(set(sequence_ids)) == n_sequences


def test_conversations_of_any_length_are_split_only_at_packing_limits(
    spark, many_slices
):
    # Synthetic chat turns.
    turns = [
        (conv_id, turn, ("user", "assistant")[turn % 2], "hi")
        for conv_id, n in ((1, 300), (2, 1300))
        for turn in range(n)
    ]
    turns += [
        (3, 0, "user", generate_text(3, 900)),
        (None, None, "assistant", "first"),
        (None, 0, None, None),
    ]
    expected = []
    for doc_id in (1, 2, 3, None):
        encoded_turns = [
            (role, [*reference_token_ids(BYTE_BPE, text), 0])
            for conv_id, _, role, text in turns
            if conv_id == doc_id
        ]
        ids, mask = zip(
            *(
                (token_id, role == "assistant")
                for role, ids in encoded_turns
                for token_id in ids
            ),
            strict=True,
        )
        stride = 500 if sum(mask) > 500 else 1024
        for start in range(0, len(ids), stride):
            chunk = ids[start : start + stride]
            loss_mask = bytes(mask[start : start + stride])
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    sum(loss_mask),
                    len(ids),
                    ids_to_bytes(*chunk),
                    loss_mask,
                )
            )
    assert [row[:3] for row in expected if row[0] == 1] == [(1, 0, 600)]

    for rows, expected_rows in ((turns[::-1], expected), ([], [])):
        turns_df = with_conflicting_columns(create_literal_df(spark, rows, TURN_SCHEMA))
        chunks_df = packing.build_conversation_pieces(
            turns_df, load_encoder(BYTE_BPE), 0, PackingLimits(loss_tokens=500)
        )
        assert_same_rows(chunks_df.collect(), expected_rows)
    assert (
        packing.assemble_sequences(
            packing.assign_pieces_to_sequences(chunks_df), pad_id=0
        ).collect()
        == []
    )


def test_sample_conversations_fill_sequences_to_loss_token_limit(spark, sample_dir):
    turns = pd.read_parquet(table_path(sample_dir, "conversations"))
    limits = queries.CHAT_LIMITS
    n_tokens = turns.text.map(lambda text: len(reference_token_ids(BYTE_BPE, text)) + 1)
    actual = queries.packed_conversations(spark, sample_dir).toPandas()
    sequence_lengths = actual.lengths.map(sum)
    n_loss = actual.loss_mask.map(sum)
    assert (sequence_lengths.sum(), n_loss.sum()) == (
        n_tokens.sum(),
        n_tokens[turns.role == "assistant"].sum(),
    )
    assert (
        sequence_lengths.max() <= limits.tokens
        and 0.99 * limits.loss_tokens < n_loss.max() <= limits.loss_tokens
    )


def test_token_file_is_valid_zstandard_stream_and_detects_corruption():
    docs = [(5, np.arange(70_000, 70_050)), (None, np.array([2]))]
    buffer = io.BytesIO()
    assert write_token_file(buffer, docs, bytes_per_id=4, level=1) == ([5, None], 51)
    content = buffer.getvalue()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert decompressed == ids_to_bytes(*range(70_000, 70_050), 2) and content.endswith(
        bytes.fromhex("03000000 80 b1ea928f")
    )

    for offset in range(len(content)):
        # Corrupt one byte. The read must fail unless that byte has no effect on the returned data.
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :]
        )
        try:
            token_file = TokenFile(pa.BufferReader(corrupted))
            actual = token_file.doc_ids.to_pylist(), [
                token_file.ids(i).tolist() for i in range(2)
            ]
        except ValidationError:
            continue
        assert actual == ([5, None], [ids.tolist() for _, ids in docs])


def test_token_store_round_trips_edge_case_rows_in_doc_id_order(
    spark, odd_docs, tmp_path, many_slices
):
    store_dir = str(tmp_path / "a störe 100%")
    write_token_store(
        odd_docs, store_dir, load_encoder(WORD_BPE), end_id=2, docs_per_file=2
    )
    actual = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, ids_to_bytes(*reference_token_ids(WORD_BPE, text), 2))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(((row.doc_id, row.ids) for row in actual), expected)
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_decompresses_only_requested_documents(spark, tmp_path):
    docs = make_documents_df(spark, ((i, generate_text(i, 50)) for i in range(30)))
    write_token_store(
        docs, str(tmp_path), load_encoder(WORD_BPE), end_id=2, docs_per_file=10
    )
    first_file, second_file, _ = sorted(Path(tmp_path, "tokens").iterdir())
    # Corrupt the first document's frame, truncate the second file, and simulate an orphan file from a failed task.
    first_file.write_bytes(
        first_file.read_bytes()[:40] + b"\xff" * 8 + first_file.read_bytes()[48:]
    )
    second_file.write_bytes(b"")
    Path(tmp_path, "tokens", "unlisted.zst").write_bytes(b"half")

    actual = (
        read_token_store(spark, str(tmp_path), doc_ids=[25, 3, 3, 99])
        .select("doc_id", "ids")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (i, ids_to_bytes(*reference_token_ids(WORD_BPE, generate_text(i, 50)), 2))
            for i in (3, 25)
        ],
    )
    with pytest.raises(PythonException, match="damaged token file"):
        read_token_store(spark, str(tmp_path), doc_ids=[0]).collect()


def test_empty_input_produces_empty_token_store(spark, no_docs, tmp_path):
    write_token_store(no_docs, str(tmp_path), load_encoder(WORD_BPE), end_id=2)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_token_store_round_trips_sample_documents(spark, small_dir):
    docs = pd.read_parquet(table_path(small_dir, "documents")).sort_values("doc_id")
    ids = [[*reference_token_ids(WORD_BPE, text), 2] for text in docs.text]
    starts = [0, *accumulate(map(len, ids[:-1]))]
    checksums = (zlib.crc32(ids_to_bytes(*token_ids)) for token_ids in ids)
    expected = zip(docs.doc_id, starts, map(len, ids), checksums, strict=True)
    assert_same_rows(queries.stored_tokens(spark, small_dir).collect(), expected)
