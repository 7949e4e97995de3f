from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from holdfast.llm.structure import COUNT_COLUMNS, compute_structure_counts
from holdfast.llm.text import (
    TokenizedText,
    shingle_sets,
    make_text_udf,
    slice_text_batches,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXT_FRAGMENTS = [
    "a ",
    "A ",
    "b ",
    "é",
    "\n",
    "\r",
    "\t",
    "#|",
    "\x00",
    "abcdefgh",
    "a b a b a b a b ",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


@given(TEXTS_STRATEGY)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = TokenizedText(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values, strict=True)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS_STRATEGY)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None)
def test_structure_counts_match_reference(texts):
    counts = compute_structure_counts(TokenizedText(pa.array(texts, pa.string())))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS), strict=True)) == list(
        map(reference_counts, texts)
    )


def test_short_text_yields_one_shingle_and_only_ascii_is_lowercased():
    shingles = shingle_sets(
        pa.array(["A b", "a\tB ", "b a", "É", "é", "", None, "1 2 3 4 5 6", "x " * 9]),
        5,
    )
    assert shingles.sizes.tolist() == [1, 1, 1, 1, 1, 0, 0, 2, 1]
    assert shingles.values[0] == shingles.values[1] and len(set(shingles.values)) == 7


def test_batch_slicing_preserves_rows_without_splitting_texts():
    texts = ["x" * 40, None, "y" * 500, "", *["z" * 30] * 9]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(slices, []) == texts
    assert all(
        len("".join(filter(None, batch_texts[:-1]))) <= 100 for batch_texts in slices
    )


def test_releases_freed_memory_only_before_first_batch_of_task(spark, monkeypatch):
    events = []

    def process_batch(texts):
        events.append("batch")
        return texts

    monkeypatch.setattr(
        "holdfast.llm.text.release_freed_memory", lambda: events.append("release")
    )
    udf_func = make_text_udf(process_batch, "string").func
    for _ in range(2):
        udf_func(pa.array(["one"]))
    assert events == ["release", "batch", "batch"]
