from __future__ import annotations

import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm.packing import assemble_sequences
from holdfast.llm.tokenizing import TOKEN_ID_DTYPE, ids_to_bytes, read_tokenizer_json
from holdfast.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)

CHUNK_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "ids",
    "loss_mask",
    "sequence_id",
    "offset",
]


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 120, lang), lang, f"site{i % 2}")
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    # The email address is synthetic.
    pii_row = (200, f"{generate_text(200, 100)} ta.ko@example.com", "aa", "site1")
    dirty_rows = [
        pii_row,
        (201, "xqzv jjwp fgd " * 9),
        (202, None),
        (203, clean_rows[0][1]),
        (204, apply_random_edits(clean_rows[1][1], 0, 1)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, clean_rows + dirty_rows))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.toPandas().sort_values("doc_id"))
    identified, deduplicated, redacted, mixed, packed = outputs

    assert identified.doc_id.tolist() == [*range(90), 200, 203, 204]
    assert deduplicated.doc_id.tolist() == [*range(90), 200]
    assert redacted.text.tolist() == [
        *(row[1] for row in clean_rows),
        f"{generate_text(200, 100)} [EMAIL]",
    ]
    assert redacted.n_chars.tolist() == redacted.text.str.len().tolist()
    assert mixed.source.value_counts().to_dict() == pytest.approx(
        {"site0": 30, "site1": 61}, abs=1
    )
    assert set(mixed.text) <= set(redacted.text) and set(
        mixed.iloc[:, 5:].values.ravel()
    ) == {"extra"}
    assert packed[packed.start == 0].doc_id.tolist() == mixed.doc_id.tolist()


def test_packing_output_is_sufficient_to_assemble_training_sequences(spark):
    docs = make_documents_df(spark, ((i, generate_text(i, 150 * i)) for i in range(6)))
    packed_df = materialize(corpus_pipeline.pack_sequences(spark, docs, ""))
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0).collect()
    }
    for chunk in chunks:
        ids = sequences[chunk.sequence_id].ids[chunk.offset * TOKEN_ID_DTYPE.itemsize :]
        assert (
            zlib.crc32(ids[: chunk.length * TOKEN_ID_DTYPE.itemsize]) == chunk.ids_crc32
        )
    n_tokens = sum(chunk.doc_tokens for chunk in chunks if chunk.start == 0)
    assert sum(sum(row.loss_mask) for row in sequences.values()) == n_tokens > 1024


@pytest.fixture(scope="module")
def odd_results(spark, odd_docs):
    """Run each stage independently on the edge-case rows and return the outputs by stage name."""
    return {
        name: materialize(stage(spark, odd_docs, ""))
        for name, stage in corpus_pipeline.STAGES
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, odd_results, no_docs, name, stage
):
    result = odd_results[name]
    assert (
        result.columns == CHUNK_COLUMNS
        if name == "packing"
        else result.dtypes == odd_docs.dtypes
    )
    assert result.collect() and not stage(spark, no_docs, "").collect()


def test_language_id_drops_rows_without_letters_and_keeps_prose_including_duplicates(
    odd_docs, odd_results
):
    input_counts = Counter(odd_docs.collect())
    output_counts = Counter(odd_results["language_id"].collect())
    assert output_counts <= input_counts and all(
        any(map(str.isalpha, row.text)) for row in output_counts
    )
    assert all(row.text in EDGE_CASE_TEXTS for row in input_counts - output_counts)


def test_deduplication_drops_only_repeated_rows_and_duplicates_with_higher_ids(
    odd_docs, odd_results
):
    # Document 5 has the same words as document 4, ignoring case, and 102 has the same text as -5.
    expected = {row for row in odd_docs.collect() if row.doc_id not in (5, 102)}
    assert Counter(odd_results["near_duplicates"].collect()) == Counter(expected)


def test_redaction_leaves_edge_case_rows_without_pii_unchanged(odd_docs, odd_results):
    assert Counter(odd_results["personal_data"].collect()) == Counter(
        odd_docs.collect()
    )


def test_source_mix_upsamples_minority_and_null_sources_three_times(
    odd_docs, odd_results
):
    tripled_counts = Counter(
        row for row in 3 * odd_docs.collect() if split_words(row.text)
    )
    mixed_counts = Counter(odd_results["source_mix"].collect())
    assert mixed_counts <= tripled_counts and {
        row.source for row in tripled_counts - mixed_counts
    } == {"web"}


def test_packs_every_token_of_edge_case_rows_exactly_once(odd_docs, odd_results):
    tokenizer = Tokenizer.from_str(read_tokenizer_json("byte_bpe_50k.json"))
    expected = Counter()
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (row.doc_id, start, ids_to_bytes(*ids[start : start + 1024]))
            for start in range(0, len(ids), 1024)
        )
    assert (
        Counter(
            (row.doc_id, row.start, bytes(row.ids))
            for row in odd_results["packing"].collect()
        )
        == expected
    )


def test_pipeline_runs_end_to_end_on_sample_documents(spark, small_dir):
    chunks = corpus_pipeline.run(spark, small_dir).toPandas()
    assert chunks.columns.tolist() == CHUNK_COLUMNS
    assert 0.97 * 1024 < chunks.groupby("sequence_id").length.sum().mean() <= 1024
