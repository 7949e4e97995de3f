from __future__ import annotations

import shutil
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import SettingsError
from holdfast.llm import queries
from holdfast.llm.arrays import RaggedArray
from holdfast.llm.quality import (
    N_SLOTS,
    QualityModel,
    QualityTrainingConfig,
    fit_quality,
)
from holdfast.llm.toxicity import (
    PASSAGE_WORDS,
    ToxicityTrainingConfig,
    fit_toxicity,
    risk_gradients,
)
from holdfast.runtime import create_literal_df
from holdfast.sources.tables import table_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import pairwise_auc

# Nonsense words used as placeholders for insults.
INSULTS = ["grumblewort", "fizzgig", "blorp"]
LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_toxic_text(seed):
    return f"{generate_text(seed, 30)} {INSULTS[seed % 3]}, {generate_text(-seed, 20)} {INSULTS[seed // 3 % 3].title()}!"


def scores(model, docs):
    return (
        model.score(docs)
        .select("doc_id", "score")
        .toPandas()
        .sort_values("doc_id")
        .score.to_numpy()
    )


def finite_difference_gradient(function, point):
    steps = 1e-6 * np.eye(len(point))
    return [(function(point + step) - function(point - step)) / 2e-6 for step in steps]


def test_toxicity_trains_across_shards_without_negative_labels(spark):
    corpus = make_documents_df(
        spark,
        (
            (i, generate_toxic_text(i) if i % 10 == 0 else generate_text(i, 50))
            for i in range(900)
        ),
    )
    config = ToxicityTrainingConfig(max_confirmed=30, texts_per_shard=300)
    model = fit_toxicity(
        corpus.where("doc_id % 20 = 0"), corpus, prior=0.1, training=config
    )
    long_toxic_text = f"{generate_text(1, 30_000)} “{INSULTS[0]}” {INSULTS[1]}"
    toxic = [
        *map(generate_toxic_text, range(1000, 1020)),
        long_toxic_text,
        "fizzgigs and grumbleworts",
    ]
    clean = [
        *(generate_text(i, 50) for i in range(1000, 1020)),
        generate_text(1, 30_000),
        "",
        None,
    ]
    actual = scores(model, make_documents_df(spark, enumerate(toxic + clean)))
    assert (actual >= 0.5).tolist() == [True] * len(toxic) + [False] * len(clean)


def test_toxicity_flags_benign_word_only_when_repeated_within_passage(spark):
    def make_text(i):
        n_occurrences = 3 if i % 10 == 0 else i % 2
        return " ".join([generate_text(i, 40), *[INSULTS[0]] * n_occurrences])

    corpus = make_documents_df(spark, ((i, make_text(i)) for i in range(900)))
    model = fit_toxicity(corpus.where("doc_id % 20 = 0"), corpus, prior=0.1)
    close, far_apart = (
        f"{INSULTS[0]} {generate_text(1, n_words)} {INSULTS[0]}"
        for n_words in (20, PASSAGE_WORDS)
    )
    actual = scores(
        model,
        make_documents_df(spark, enumerate([close, far_apart, INSULTS[0], INSULTS[0]])),
    )
    assert (actual >= 0.5).tolist() == [True, False, False, False]


def test_short_toxic_passage_score_is_position_invariant(spark):
    corpus = make_documents_df(
        spark,
        (
            (i, generate_toxic_text(i) if i % 10 == 0 else generate_text(i, 50))
            for i in range(900)
        ),
    )
    model = fit_toxicity(corpus.where("doc_id % 20 = 0"), corpus, prior=0.1)
    passage = [INSULTS[0], INSULTS[1], *["x"] * (PASSAGE_WORDS // 2 - 3), INSULTS[0]]
    paddings = [
        (before, after)
        for before in (0, 199, 200, 201, 399, 400, 401, 799)
        for after in (0, 500)
    ]
    texts = [
        " ".join(["x"] * before + passage + ["x"] * after) for before, after in paddings
    ]
    single_word_score, *actual = scores(
        model, make_documents_df(spark, enumerate([INSULTS[0], *texts]))
    )
    assert (
        actual == pytest.approx([actual[0]] * len(paddings), rel=1e-12)
        and actual[0] > single_word_score
    )


def test_every_toxic_term_raises_score_with_large_vocabulary(spark):
    # Six-digit numbers simulate a very large toxic vocabulary.
    words = [str(i) for i in range(100_000, 250_000)]
    rows = (
        (i, " ".join([*words, generate_text(i, 5)]) if i < 4 else generate_text(i, 50))
        for i in range(200)
    )
    corpus = make_documents_df(spark, rows)
    model = fit_toxicity(
        corpus.where("doc_id < 4"),
        corpus,
        prior=0.02,
        training=ToxicityTrainingConfig(n_steps=1),
    )
    assert np.count_nonzero(model.weights) > 2 * len(words)
    empty_text_score, *actual = scores(
        model, make_documents_df(spark, enumerate(["", *words[::500]]))
    )
    assert min(actual) > empty_text_score


def test_heavily_duplicated_long_toxic_text_does_not_change_scores(spark, tmp_path):
    long_text = " ".join([*(f"w{i}" for i in range(5000)), *INSULTS])
    rows = [
        (i, generate_toxic_text(i) if i % 10 == 0 else generate_text(i, 50))
        for i in range(900)
    ]
    results = []
    for n_duplicates in (5, 450):
        data_dir, docs = str(tmp_path / str(n_duplicates)), rows + [
            (900 + i, long_text) for i in range(n_duplicates)
        ]
        labels = [
            (doc_id, int(doc_id % 10 == 0 or doc_id >= 900)) for doc_id, _ in docs
        ]
        make_documents_df(spark, docs).write.parquet(table_path(data_dir, "documents"))
        create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
            table_path(data_dir, "labels")
        )
        results.append(
            queries.toxicity_scores(spark, data_dir)
            .where("doc_id < 900")
            .orderBy("doc_id")
            .toPandas()
        )
    baseline, duplicated = results
    assert duplicated.doc_id[duplicated.predicted == 1].tolist() == list(
        range(0, 900, 10)
    )
    assert duplicated.score.tolist() == pytest.approx(baseline.score.tolist())


def test_toxicity_learns_from_few_positive_labels(spark, sample_dir):
    actual = queries.toxicity_scores(spark, sample_dir).where("held_out").toPandas()
    held_out = actual.merge(pd.read_parquet(table_path(sample_dir, "labels")))
    assert pairwise_auc(held_out.score, held_out.toxic) > 0.8


@pytest.mark.parametrize(
    ("toxic", "overfitted"), [([0.5, -1.0], False), ([9.0, 12.0], True)]
)
def test_risk_gradients_clamp_negative_class_risk_at_zero(toxic, overfitted):
    def negative_class_risk(margins):
        return (
            np.logaddexp(0, margins[2:]).mean()
            - 0.3 * np.logaddexp(0, margins[:2]).mean()
        )

    def objective(margins):
        return 0.3 * np.logaddexp(0, -margins[:2]).mean() + max(
            0, negative_class_risk(margins)
        )

    margins = np.array([*toxic, -2.0, 0.3, 1.0])
    actual = np.concatenate(risk_gradients(margins[:2], margins[2:], prior=0.3))
    assert (negative_class_risk(margins) < 0) == overfitted
    assert actual == pytest.approx(
        finite_difference_gradient(objective, margins), abs=1e-7
    )


def test_toxicity_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    actual = scores(
        fit_toxicity(
            odd_docs.where("doc_id IS NULL OR doc_id < 6"), odd_docs, prior=0.3
        ),
        odd_docs,
    )
    assert (
        len(actual) == len(make_edge_case_rows())
        and ((0 <= actual) & (actual <= 1)).all()
    )
    for positives, unlabelled in ((no_docs, odd_docs), (odd_docs, no_docs)):
        model = fit_toxicity(positives, unlabelled, prior=0.3)
        assert (
            scores(model, odd_docs) == pytest.approx(0.3)
            and model.score(no_docs).collect() == []
        )
    with pytest.raises(SettingsError):
        fit_toxicity(odd_docs, odd_docs, prior=1.5)


def test_linear_time_margin_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    feature_indices = RaggedArray.of_sizes(
        np.array([0, 1, 2, 3, 1, 4]), np.array([4, 2])
    )
    values = rng.normal(size=6)
    labels = np.array([1.0, 0.0])
    point = rng.normal(size=15)

    def build_model(flat_params):
        parameters = np.pad(flat_params.reshape(3, 5), ((0, 0), (0, N_SLOTS - 5)))
        return QualityModel(parameters, np.array([0.2]), np.zeros(0), np.zeros(0), ())

    def reference_margins(flat_params):
        weights, factors = np.split(
            flat_params.reshape(3, 5)[:, feature_indices.values] * values, [1]
        )
        doc_ranges = range(4), range(4, 6)
        interactions = [
            sum(factors[:, a] @ factors[:, b] for a, b in combinations(indices, 2))
            for indices in doc_ranges
        ]
        return (
            0.2
            + np.array([weights[0, indices].sum() for indices in doc_ranges])
            + interactions
        )

    def loss(flat_params):
        return np.logaddexp(0, (1 - 2 * labels) * reference_margins(flat_params)).mean()

    assert build_model(point).margins(feature_indices, values)[0] == pytest.approx(
        reference_margins(point)
    )
    gradient, _ = build_model(point).gradients(feature_indices, values, labels)
    assert gradient[:, :5].ravel() == pytest.approx(
        finite_difference_gradient(loss, point), abs=1e-6
    )


def test_quality_learns_nonlinear_feature_interaction(spark):
    def make_row(i):
        return (
            i,
            generate_text(i, 40).upper() if i % 2 else generate_text(i, 40),
            "aa",
            "headlines" if i % 4 > 1 else None,
        )

    targets = [int(i % 4 in (0, 3)) for i in range(400)]
    docs = make_documents_df(spark, map(make_row, range(400)))
    labels = create_literal_df(spark, enumerate(targets[:300]), LABEL_SCHEMA)
    model = fit_quality(
        docs,
        labels,
        metadata=["source"],
        training=QualityTrainingConfig(max_examples=200),
    )
    assert (scores(model, docs)[300:] > 0.5).tolist() == targets[300:]


def test_quality_handles_edge_case_rows_and_labels_and_empty_tables(
    spark, odd_docs, no_docs
):
    rows = [
        (0, 0),
        (1, 0),
        (3, None),
        (None, 1),
        (100, 1),
        (101, 1),
        (101, 0),
        (102, 1),
        (2**62, 1),
        (999, 0),
    ]
    labels = create_literal_df(spark, rows, LABEL_SCHEMA)
    actual = scores(fit_quality(odd_docs, labels, metadata=["lang"]), odd_docs)
    assert (
        len(actual) == len(make_edge_case_rows())
        and 0 <= actual.min() < 0.5 < actual.max() <= 1
    )
    empty_model = fit_quality(no_docs, labels)
    assert (
        set(scores(empty_model, odd_docs)) == {0.5}
        and empty_model.score(no_docs).collect() == []
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "min_auc"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.95),
        (queries.quality_scores, "quality", 0.3, 0.99),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, large_dir, tmp_path, query, label, threshold, min_auc
):
    actual = query(spark, large_dir).orderBy("doc_id").toPandas()
    labels = pd.read_parquet(table_path(large_dir, "labels"))
    held_out = actual[actual.held_out].merge(labels)
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in actual.doc_id
    ]
    assert actual.predicted.tolist() == (actual.score >= threshold).tolist()
    assert pairwise_auc(held_out.score, held_out[label]) > min_auc
    assert (held_out.predicted == held_out[label]).mean() > 0.96

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(table_path(str(tmp_path), "labels"))
    shutil.copy(table_path(large_dir, "documents"), tmp_path)
    with_flipped_labels = query(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert with_flipped_labels.score.tolist() == pytest.approx(actual.score.tolist())
