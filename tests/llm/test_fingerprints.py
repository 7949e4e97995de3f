from __future__ import annotations

import math
from collections import Counter

import pytest

from holdfast.llm.fingerprints import (
    add_fingerprints,
    signature_similarity,
    minhash_signature,
)
from holdfast.runtime import create_literal_df
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def generalised_jaccard(text_a, text_b):
    a, b = (
        Counter(
            {word: 1 + math.log(n) for word, n in Counter(split_words(text)).items()}
        )
        for text in (text_a, text_b)
    )
    return (a & b).total() / (a | b).total()


def test_minhash_similarity_approximates_generalised_jaccard(spark):
    text, n_samples = generate_text(1, 300), 4000
    pairs = [
        ("a", "a " * 20),
        ("a a a a b", "a b b b b b b c"),
        (text, apply_random_edits(text, 0, 30)),
        (text, f"{text} {text}"),
        (text, generate_text(2, 700)),
        (text, generate_text(1, 300, "cc")),
        (text, " ".join(reversed(text.split()))),
    ]
    pairs_df = create_literal_df(spark, pairs, "a string, b string").coalesce(1)
    signatures_df = pairs_df.select(
        minhash_signature("a", n_samples).alias("a"),
        minhash_signature("b", n_samples).alias("b"),
    )
    for pair, (actual,) in zip(
        pairs,
        signatures_df.select(signature_similarity("a", "b")).collect(),
        strict=True,
    ):
        expected = generalised_jaccard(*pair)
        assert actual == pytest.approx(
            expected,
            abs=4 * math.sqrt(abs(expected * (1 - expected)) / n_samples) + 1e-9,
        )


def test_signature_depends_only_on_normalised_words(odd_docs, no_docs):
    baseline = add_fingerprints(odd_docs).select("text", "signature").collect()
    repartitioned = dict(
        add_fingerprints(odd_docs.repartition(5)).select("text", "signature").collect()
    )
    assert len(baseline) == len(make_edge_case_rows()) and all(
        repartitioned[text] == signature for text, signature in baseline
    )
    assert (
        repartitioned[None] == repartitioned[""] == bytes(256) != repartitioned["one"]
    )
    assert repartitioned["Two  WORDS"] == repartitioned["two words\n"]
    assert add_fingerprints(no_docs).collect() == []
