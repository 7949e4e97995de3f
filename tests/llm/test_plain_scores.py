"""Compare the scoring operators with reference implementations that process one text at a time."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.errors import SettingsError
from holdfast.llm import quality, queries, toxicity
from holdfast.llm.language import fit_language_identifier
from holdfast.llm.text import TokenizedText
from holdfast.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.llm.test_classifiers import INSULTS, generate_toxic_text, scores
from tests.llm.test_language import extract_char_ngrams, reference_kneser_ney
from tests.llm.test_text import reference_counts


def logistic(margin):
    return 1 / (1 + math.exp(-margin))


def extract_passage_terms(text):
    """Yield the set of (bytes, is_stem, is_repeat) terms for each 400-word passage, with a stride of 200 words."""
    words = re.findall(r"[0-9a-z\x80-\x9fÀ-῿⁰-⿿぀-\U0010ffff]+", (text or "").lower())
    for start in range(0, max(len(words) - 200, 1), 200):
        passage = [word.encode() for word in words[start : start + 400]]
        term_counts = Counter((word, False) for word in passage)
        term_counts.update(
            (word[:n], True) for word in passage for n in (4, 5, 6, 7) if len(word) >= n
        )
        yield {(*term, False) for term in term_counts} | {
            (*term, True) for term, n in term_counts.items() if n > 1
        }


def hash_term(term_bytes, is_stem, is_repeat):
    word = TokenizedText(pa.array([term_bytes], pa.binary()))
    return (
        word.stem_hashes(len(term_bytes)) if is_stem else word.hashes().values
    ).view(np.int64)[0] + is_repeat


def test_toxicity_score_is_maximum_over_passages(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_toxic_text, range(5)),
        *(f"{generate_text(n, n)} “{INSULTS[0]}”" for n in (399, 400, 600, 1111)),
    ]
    terms = sorted(
        set().union(
            *(passage for text in texts for passage in extract_passage_terms(text))
        )
    )[::2]
    weights = dict(
        zip(terms, np.random.default_rng(0).exponential(0.01, len(terms)), strict=True)
    )
    hashes, ordered_weights = zip(
        *sorted((hash_term(*term), weight) for term, weight in weights.items()),
        strict=True,
    )
    model = toxicity.ToxicityModel(
        np.array(hashes), np.array(ordered_weights), bias=-2.0
    )
    max_weight_sums = [
        max(
            sum(weights.get(term, 0) for term in passage)
            for passage in extract_passage_terms(text)
        )
        for text in texts
    ]
    assert scores(model, make_documents_df(spark, enumerate(texts))) == pytest.approx(
        [logistic(weight_sum - 2) for weight_sum in max_weight_sums]
    )


def test_sample_byte_limit_bounds_broadcast_size_for_long_confirmed_texts(
    spark, monkeypatch
):
    broadcast_sizes = []
    original_broadcast = toxicity.broadcast_object

    def record_broadcast(spark, value):
        broadcast_sizes.append(getattr(value, "values", value).nbytes)
        return original_broadcast(spark, value)

    # Seven-digit numbers simulate a toxic vocabulary with the maximum number of terms per byte.
    toxic_text = " ".join(f"{i}000" for i in range(1000, 1250))
    confirmed_rows = [(i, f"{toxic_text} {i}") for i in range(60)] + [
        (60, " ".join([toxic_text] * 50))
    ]
    corpus = make_documents_df(
        spark, confirmed_rows + [(i, generate_text(i, 50)) for i in range(100, 600)]
    )
    config = toxicity.ToxicityTrainingConfig(max_confirmed_bytes=10_000, n_steps=30)
    with monkeypatch.context() as patch:
        patch.setattr(toxicity, "broadcast_object", record_broadcast)
        model = toxicity.fit_toxicity(
            corpus.where("doc_id <= 60"), corpus, prior=0.1, training=config
        )
    assert (
        len(broadcast_sizes) == 2
        and max(broadcast_sizes) < 10 * 10_000
        and model.terms.nbytes + model.weights.nbytes < 5 * 10_000
    )
    assert (scores(model, corpus) >= 0.5).tolist() == [True] * 61 + [False] * 500
    with pytest.raises(SettingsError):
        toxicity.ToxicityTrainingConfig(max_confirmed_bytes=0)


def compute_quality_statistics(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines = (
        reference_counts(text)
    )
    words = [word.encode() for word in split_words(text)]
    char_class_counts = [
        len(re.findall(pattern, b"".join(words)))
        for pattern in (rb"[A-Z]", rb"[0-9]", rb"[^A-Za-z0-9\x80-\xff]")
    ]
    word_counts = Counter(word.lower() for word in words)
    word_stats = [
        n_repeat_words,
        len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(len(word) <= 3 for word in words),
    ]
    ratios = [
        *(n / max(word_chars, 1) for n in (n_symbols, *char_class_counts)),
        n_dup_lines / max(n_lines, 1),
        *(n / max(n_words, 1) for n in word_stats),
    ]
    return [
        *np.sqrt(ratios),
        *np.log1p([n_words, word_chars / max(n_words, 1), n_words / max(n_lines, 1)]),
    ]


def test_quality_score_sums_linear_terms_and_pairwise_interactions(spark):
    parameters = np.random.default_rng(0).normal(0, 0.1, (4, quality.N_SLOTS))
    model = quality.QualityModel(
        parameters, np.array([0.3]), np.full(12, 0.5), np.full(12, 0.8), ()
    )

    def reference_score(text):
        slots = set(
            TokenizedText(pa.array([text], pa.string())).hashes(fold_case=True).values
            % 2**14
        )
        features = [(slot, 0.5 / math.sqrt(len(slots))) for slot in slots]
        features += enumerate(
            np.clip((np.array(compute_quality_statistics(text)) - 0.5) / 0.8, -5, 5),
            quality.N_SLOTS - 12,
        )
        scaled = [parameters[:, slot] * value for slot, value in features]
        return logistic(
            0.3
            + sum(vector[0] for vector in scaled)
            + sum(a[1:] @ b[1:] for a, b in combinations(scaled, 2))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 80),
        "BUY NOW 24/7 $$$ | <b>\nagain\nagain",
    ]
    assert scores(model, make_documents_df(spark, enumerate(texts))) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_predicts_language_with_lowest_cross_entropy(spark):
    training_texts = {
        lang: [generate_text(i, 40, lang) for i in range(8)] for lang in SYLLABLES
    }
    models = {
        lang: cache(reference_kneser_ney(texts))
        for lang, texts in training_texts.items()
    }
    texts = [
        f"{generate_text(n, n, a)} {generate_text(n, 12 - n, b)}"
        for a, b in combinations(models, 2)
        for n in (2, 6, 10)
    ]
    labelled_df = make_documents_df(
        spark, ((0, text, lang) for lang in models for text in training_texts[lang])
    )
    predictions = (
        fit_language_identifier(labelled_df)
        .identify(make_documents_df(spark, enumerate(texts)))
        .collect()
    )
    for row in predictions:
        cross_entropies = {
            lang: -np.log2(list(map(model, extract_char_ngrams(row.text)))).mean()
            for lang, model in models.items()
        }
        assert row.lang_pred == min(cross_entropies, key=cross_entropies.get)
        assert row.cross_entropy == pytest.approx(
            min(cross_entropies.values()), rel=1e-5
        )
    assert {row.lang_pred for row in predictions} == set(models)


def test_host_verdicts_use_smoothed_failure_rates(spark, tmp_path):
    pages = [
        generate_text(1, 40),
        generate_text(2, 10),
        "la " * 40,
        generate_text(3, 30).replace(" ", " | "),
        f"{generate_text(4, 30)}\na\na\na",
        None,
    ]
    failures_per_ten = {"farm": 8, "mixed": 4, "clean": 0, "tidy": 1, None: 9}
    rows = [
        (pages[1 + i % 5 if i % 10 < n else 0], host)
        for host, n in failures_per_ten.items()
        for i in range(40)
    ]
    rows += [(pages[1], "tiny"), (pages[0], "tiny")]
    docs = make_documents_df(
        spark, ((doc_id, text, "aa", host) for doc_id, (text, host) in enumerate(rows))
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    actual = (
        queries.host_rule_verdicts(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )

    n_words, _, n_symbols, n_dup_lines, n_repeats, n_lines = np.array(
        [reference_counts(row[0]) for row in rows]
    ).T
    base_failed = (n_words < 20) | (100 * n_repeats > 30 * n_words)
    failed = (
        base_failed
        | (100 * n_symbols > 10 * n_words)
        | (100 * n_dup_lines > 30 * n_lines)
    )
    hosts = pd.Series([host for _, host in rows])
    doc_counts = hosts.value_counts().sort_index()
    failures = pd.Series(failed).groupby(hosts).sum()
    global_rate = failures.sum() / doc_counts.sum()
    dof = len(doc_counts) - 1
    chi_squared = (doc_counts * (failures / doc_counts - global_rate) ** 2).sum() / (
        global_rate * (1 - global_rate)
    )
    prior_strength = (
        (doc_counts * (1 - doc_counts / doc_counts.sum())).sum() - dof
    ) / (chi_squared - dof) - 1
    smoothed_rates = hosts.map(
        (failures + global_rate * max(prior_strength, 2))
        / (doc_counts + max(prior_strength, 2))
    )

    assert actual.host_failure_rate.tolist() == pytest.approx(
        smoothed_rates.tolist(), nan_ok=True
    )
    assert actual.base_failed.tolist() == base_failed.tolist()
    assert actual.kept.tolist() == (~base_failed & ~(smoothed_rates > 0.5)).tolist()
    assert set(actual.host[actual.host_blocked]) == {"farm"}
