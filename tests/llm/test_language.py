from __future__ import annotations

import math
from collections import Counter
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from holdfast.llm import frames, language, queries
from holdfast.llm.kneser_ney import (
    N_CODE_POINTS,
    CharacterModel,
    count_ngrams,
    estimate_models,
    compute_surprisals,
)
from holdfast.llm.language import fit_language_identifier
from holdfast.sources.tables import table_path
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

TRAINING_ROWS = [
    (i, generate_text(i, 80, lang), lang) for lang in SYLLABLES for i in range(60)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(make_documents_df(spark, TRAINING_ROWS))


def identify_languages(identifier, spark, texts):
    return (
        identifier.identify(make_documents_df(spark, enumerate(texts)))
        .toPandas()
        .sort_values("doc_id")
    )


def extract_char_ngrams(text):
    padded = f"   {text} "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_kneser_ney(texts):
    counts = {
        4: Counter(ngram for text in texts for ngram in extract_char_ngrams(text))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / N_CODE_POINTS
        order_counts = counts[len(ngram)]
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        n1, n2 = (list(order_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_cross_entropy_matches_interpolated_kneser_ney(spark, identifier):
    probability = reference_kneser_ney(
        [text for _, text, lang in TRAINING_ROWS if lang == "aa"]
    )
    expected = np.mean(
        [
            -math.log2(probability(ngram))
            for ngram in extract_char_ngrams("tako miru senq aha")
        ]
    )
    actual = identify_languages(identifier, spark, ["12 TAKO,  miru!\nSenq-aha"])
    assert actual.cross_entropy.tolist() == pytest.approx([expected], rel=1e-5)


def test_model_contains_all_ngrams_and_probabilities_sum_to_one(spark):
    counts = count_ngrams(make_documents_df(spark, TRAINING_ROWS[:20]), 3, "lang")
    model = CharacterModel.from_entries(estimate_models(counts, 3).toArrow())
    seen = {
        ngram[start:]
        for _, text, _ in TRAINING_ROWS[:20]
        for ngram in extract_char_ngrams(text)
        for start in (1, 2, 3)
    }
    assert np.count_nonzero(model.shares) == len(seen)
    for context in ("ta", " s", "qq"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(1, 200)],
            np.uint32,
        )
        probs = 2 ** -next(compute_surprisals([model], ngrams))
        assert probs.sum() + probs[-1] * (N_CODE_POINTS - len(ngrams)) == pytest.approx(
            1, abs=1e-5
        )


def test_join_fallback_matches_broadcast_results(
    spark, identifier, no_docs, no_broadcasts, monkeypatch
):
    monkeypatch.delattr(frames, "broadcast_object")
    join_identifier = fit_language_identifier(make_documents_df(spark, TRAINING_ROWS))
    docs = make_documents_df(
        spark, [*TRAINING_ROWS[::9], *make_edge_case_rows()]
    ).selectExpr("text", "struct(doc_id, lang) AS row")
    assert Counter(join_identifier.identify(docs).collect()) == Counter(
        identifier.identify(docs).collect()
    )
    assert join_identifier.identify(no_docs).collect() == []


def test_rejection_is_calibrated_out_of_fold_on_deduplicated_texts(spark):
    # Synthetic gibberish. A model trained on it would score it at barely one bit per character.
    duplicates = [(1000 + i, "xqzv jjwp fgd " * 9, "aa") for i in range(90)]
    with mock.patch.object(
        language, "_calibrate", wraps=language._calibrate
    ) as calibrate_spy:
        fit_language_identifier(make_documents_df(spark, TRAINING_ROWS + duplicates))
    histogram = pd.DataFrame(calibrate_spy.call_args.args[0])
    same_lang = histogram[histogram.is_own]
    assert same_lang.groupby("model").n.sum().to_dict() == {
        "aa": 61,
        "bb": 60,
        "cc": 60,
    }
    assert histogram.n.sum() == 3 * 181 and same_lang.n[same_lang.bits > 10].sum() == 1


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    known = identify_languages(
        identifier,
        spark,
        [generate_text(900 + i, 12, lang) for lang in SYLLABLES for i in range(20)],
    )
    assert known.lang_pred.tolist() == [lang for lang in SYLLABLES for _ in range(20)]
    assert known.score.min() > 0.9 and not known.rejected.any()
    unknown = identify_languages(
        identifier,
        spark,
        ["quick brown foxes jump over lazy dogs", "这是一个句子", "xqzv jjwp fgd"],
    )
    assert unknown.rejected.all() and set(unknown.lang_pred) <= set(SYLLABLES)


def test_short_text_with_one_unknown_word_is_not_rejected(spark, identifier):
    actual = identify_languages(identifier, spark, ["ta xqj"])
    assert actual.score.item() < 0.5 and not actual.rejected.item()


def test_cross_fitting_rejects_training_gibberish_but_keeps_rare_language(spark):
    docs = make_documents_df(
        spark,
        [
            *TRAINING_ROWS,
            (-1, "xqzv jjwp fgd " * 9, "aa"),
            (-2, "αλφα βητα γαμμα " * 9, "rare"),
        ],
    )
    actual = fit_language_identifier(docs, cross_fit=True).identify(docs)
    assert [row.doc_id for row in actual.where("rejected").collect()] == [-1]


def test_texts_without_letters_are_undetermined(spark, identifier):
    actual = identify_languages(identifier, spark, [None, "", "12 + 3 ²", "😀", "́"])
    assert set(zip(actual.lang_pred, actual.score, actual.rejected, strict=True)) == {
        ("und", 0.0, True)
    }


def test_language_ties_are_broken_alphabetically(spark):
    tied_identifier = fit_language_identifier(
        make_documents_df(spark, [(1, "tako", "zz"), (2, "tako", "mm")])
    )
    assert identify_languages(tied_identifier, spark, ["tako"]).lang_pred.tolist() == [
        "mm"
    ]


def test_classifies_all_edge_case_rows(odd_docs):
    actual = (
        fit_language_identifier(odd_docs).identify(odd_docs).drop("text").toPandas()
    )
    assert (
        len(actual) == len(make_edge_case_rows()) and actual.score.between(0, 1).all()
    )
    assert actual.lang_pred.value_counts().to_dict() == {
        "aa": len(actual) - 4,
        "und": 4,
    }


def test_empty_training_set_rejects_only_texts_without_letters(spark, no_docs):
    empty_identifier = fit_language_identifier(no_docs)
    actual = identify_languages(empty_identifier, spark, ["tako", ""])
    assert (actual.lang_pred.tolist(), actual.rejected.tolist()) == (
        ["und", "und"],
        [False, True],
    )
    assert empty_identifier.identify(no_docs).collect() == []


def test_held_out_sample_documents_are_identified(spark, sample_dir):
    actual = queries.document_languages(spark, sample_dir).toPandas()
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(table_path(sample_dir, "documents"))
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and actual.rejected.mean() < 0.01
