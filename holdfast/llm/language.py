"""Language identification: predict the language whose character model has the lowest cross-entropy, rejecting poor fits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.arrow import matrix_to_list_array
from holdfast.llm.arrays import sigmoid, to_struct_array
from holdfast.llm.frames import (
    drop_duplicate_rows,
    temp_column_name,
    with_struct_fields,
)
from holdfast.llm.kneser_ney import (
    N_CODE_POINTS,
    CharacterModel,
    NormalizedText,
    ModelSets,
    count_ngrams,
    estimate_models,
    compute_surprisals,
)
from holdfast.llm.text import make_text_udf
from holdfast.runtime import run_concurrently, materialize

UNDETERMINED = "und"

_BINS_PER_BIT = 16
_BLIND_GUESS_BITS = float(np.log2(N_CODE_POINTS))

# Approximate cost of one name or typo. Subtracted before the rejection check, since it would dominate a short text.
_FORGIVEN_BITS = 48

# Weight, in number of texts, of the data pooled from other languages when calibrating a language.
_POOLED_TEXTS = 5

_Models = list[dict[str, CharacterModel]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model per language, with the intercept and slope that map its cross-entropy to log-odds.

    `models` holds either one model set for all texts or one per cross-fitting fold.
    """

    languages: list[str]
    models: ModelSets
    calibration: np.ndarray

    def identify(self, docs: DataFrame, min_score: float = 0.1) -> DataFrame:
        """Add `lang_pred`, `score`, `cross_entropy` (bits per character) and `rejected` to every row.

        `score` is the calibrated probability that the whole text is in `lang_pred` rather than another language. A text
        is rejected if its score is below `min_score` even after allowing for one unusual word. Ties are broken by
        language name. Text that is null or has no letters is labeled `und`, scores 0 and is rejected. If no languages
        were trained, all other texts are also `und` but are not rejected. Existing columns with these names are
        overwritten, and empty input returns no rows.
        """
        result_schema = "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
        result_col = temp_column_name("verdict")
        scorer = _LanguageScorer(
            self.languages, self.calibration, self.models.order, min_score
        )
        return with_struct_fields(
            self.models.apply(
                docs, result_col, scorer, result_schema, _cross_fit_fold()
            ),
            F.col(result_col),
        ).drop(result_col)


@dataclass(frozen=True)
class _LanguageScorer:
    """Executor-side scorer holding the `LanguageIdentifier` state other than the models.

    If a model set lacks a language, it falls back to the other set's model.
    """

    languages: list[str]
    calibration: np.ndarray
    order: int
    min_score: float

    def __call__(
        self, model_sets: _Models, texts: pa.Array, folds: pa.Array
    ) -> pa.Array:
        has_letter = np.zeros(len(texts), bool)
        lengths = np.ones(len(texts))
        entropies = np.zeros((len(texts), len(self.languages)))
        for fold in range(len(model_sets)):
            if (in_fold := folds.to_numpy() % len(model_sets) == fold).any():
                models, normalized = model_sets[fold - 1] | model_sets[
                    fold
                ], NormalizedText(texts.filter(in_fold), self.order)
                has_letter[in_fold], lengths[in_fold] = (
                    normalized.has_letter,
                    np.maximum(normalized.characters.sizes, 1),
                )
                entropies[in_fold] = _cross_entropies(
                    [models[lang] for lang in self.languages], normalized
                )

        is_scored = has_letter & bool(self.languages)
        best_index, min_entropy, (intercept, slope) = (
            0,
            np.zeros(len(texts)),
            (0.0, 0.0),
        )
        if self.languages:
            best_index = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            intercept, slope = self.calibration[best_index].T
        is_below_threshold = (
            sigmoid(intercept + slope * (min_entropy - _FORGIVEN_BITS / lengths))
            < self.min_score
        )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_scored, best_index, len(self.languages))
            ),
            score=is_scored * sigmoid(intercept + slope * min_entropy),
            cross_entropy=pa.array(min_entropy, mask=~is_scored),
            rejected=~has_letter | is_scored & is_below_threshold,
        )


def fit_language_identifier(
    labeled_docs: DataFrame, order: int = 4, cross_fit: bool = False
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `lang`. Duplicate rows each add to the n-gram counts.

    N-grams are not pruned, so model size grows with the diversity of the texts. Rejection is calibrated on all distinct
    texts of each language, using out-of-fold scores: each of two folds is scored by models trained on the other, which
    have seen neither its texts nor their duplicates.

    A model scores its own training data well, even if it is gibberish. To filter the training texts themselves, set
    `cross_fit`: each fold is then scored by the other fold's models, except for languages missing from that fold.
    """
    if order < 2:
        raise SettingsError("a Kneser-Ney model needs an order of at least 2")
    texts = labeled_docs.where(F.col("lang").isNotNull()).select("lang", "text")
    counts = materialize(
        count_ngrams(texts.withColumn("half", _cross_fit_fold()), order, "lang", "half")
    )
    training_counts = [counts.where("half = 1"), counts.where("half = 0")]
    if not cross_fit:
        training_counts.append(
            counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
    fit_tasks = (
        partial(estimate_models, counts_df, order) for counts_df in training_counts
    )
    distinct_texts, fold1_models, fold0_models, *full_models = run_concurrently(
        labeled_docs.sparkSession, partial(drop_duplicate_rows, texts), *fit_tasks
    )
    out_of_fold_models = ModelSets([fold1_models, fold0_models], order)

    languages = sorted(set().union(*out_of_fold_models.languages))
    histogram = _entropy_histogram(distinct_texts, out_of_fold_models, languages)
    calibration = np.array([_calibrate(histogram, lang) for lang in languages])
    return LanguageIdentifier(
        languages,
        out_of_fold_models if cross_fit else ModelSets(full_models, order),
        calibration,
    )


def _cross_fit_fold() -> Column:
    """Assign each text to one of two folds by hash, so that duplicates land in the same fold."""
    return F.pmod(F.xxhash64("text"), F.lit(2))


def _cross_entropies(
    models: list[CharacterModel], normalized: NormalizedText
) -> np.ndarray:
    """Return cross-entropies in bits per character, with shape (n_texts, n_models)."""
    ngrams, ngram_ids = normalized.grams()
    total_bits = [
        ngram_ids.holding(surprisals[ngram_ids.values]).reduce(np.add)
        for surprisals in compute_surprisals(models, ngrams)
    ]
    return (
        np.reshape(total_bits, (len(models), len(ngram_ids)))
        / np.maximum(ngram_ids.sizes, 1)
    ).T


def _entropy_histogram(
    texts: DataFrame, models: ModelSets, languages: list[str]
) -> dict[str, np.ndarray]:
    """Count texts (`n`) by `model`, cross-entropy bin (`bits`) and whether they are in the model's language (`is_own`)."""
    order = models.order

    def score_batch(
        model_sets: _Models, batch_texts: pa.Array, folds: pa.Array
    ) -> pa.Array:
        entropies = np.zeros((len(batch_texts), len(languages)))
        for fold, fold_models in enumerate(model_sets):
            if (in_fold := folds.to_numpy() == fold).any():
                indices = np.ix_(in_fold, [lang in fold_models for lang in languages])
                entropies[indices] = _cross_entropies(
                    list(fold_models.values()),
                    NormalizedText(batch_texts.filter(in_fold), order),
                )
        return matrix_to_list_array(entropies)

    scored_df = models.apply(
        texts, "bits", score_batch, "array<double>", _cross_fit_fold()
    ).select("lang", F.posexplode("bits"))
    model_lang = F.lit(languages).cast("array<string>")[F.col("pos")]
    bins = scored_df.where("col > 0").groupBy(
        model_lang.alias("model"),
        (model_lang == F.col("lang")).alias("is_own"),
        (
            F.round(F.least("col", F.lit(_BLIND_GUESS_BITS)) * _BINS_PER_BIT)
            / _BINS_PER_BIT
        ).alias("bits"),
    )
    table = bins.agg(F.count("*").alias("n")).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return {name: table[name].to_numpy() for name in table.column_names}


def _calibrate(histogram: dict[str, np.ndarray], lang: str) -> np.ndarray:
    """Fit class-balanced Platt scaling to one model's cross-entropy, treating texts in its language as positives.

    Two pseudo-observations anchor the curve when data is sparse: a positive at zero bits and a negative at the entropy
    of a uniform distribution. Positives above both twice the positive median and the lower quartile of the negatives
    are treated as mislabeled and excluded.
    """
    is_target_model = histogram["model"] == lang
    pooled_weight = _POOLED_TEXTS / max(
        histogram["n"][histogram["is_own"] & ~is_target_model].sum(), _POOLED_TEXTS
    )
    counts = np.append(
        histogram["n"] * np.where(is_target_model, 1, pooled_weight), [1, 1]
    )
    is_positive = np.append(histogram["is_own"], [True, False])
    entropies = np.append(histogram["bits"], [0, _BLIND_GUESS_BITS])
    positive_median = np.quantile(
        entropies, 0.5, weights=counts * is_positive, method="inverted_cdf"
    )
    negative_q1 = np.quantile(
        entropies, 0.25, weights=counts * ~is_positive, method="inverted_cdf"
    )
    counts[is_positive & (entropies > max(2 * positive_median, negative_q1))] = 0
    features = np.column_stack([np.ones(len(counts)), entropies])
    weights = counts / np.where(
        is_positive, counts[is_positive].sum(), counts[~is_positive].sum()
    )
    label_smoothing = 1 / (counts.sum() + 20)
    targets = np.where(is_positive, 1 - label_smoothing, label_smoothing)

    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features.T @ (weights * (targets - probabilities)))
            / 2
        )
    return coefficients
