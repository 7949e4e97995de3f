"""Quality scoring with a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot product of two latent
vectors. The sum over all pairs equals (square of the sum - sum of squares) / 2, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrow import matrix_to_list_array, list_array_to_matrix
from holdfast.functions.columns import seeded_hash
from holdfast.llm.arrays import RaggedArray, sigmoid, to_struct_array
from holdfast.llm.descent import Adam
from holdfast.llm.frames import broadcast_object
from holdfast.llm.structure import compute_structure_counts
from holdfast.llm.text import TokenizedText, in_ascii_range, make_text_udf

_WORD_SLOTS = 1 << 14
_METADATA_SLOTS = 1 << 10
_N_STATISTICS = 12
N_SLOTS = _WORD_SLOTS + _METADATA_SLOTS + _N_STATISTICS

# L2 norm of each text's word vector and value of each metadata feature, relative to the unit-variance statistics.
_SPARSE_SCALE = 0.5

_FEATURES_SCHEMA = (
    "struct<words: array<smallint>, statistics: array<double>, metadata: array<int>>"
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. `max_examples` caps the labelled sample; each example has at most 33 kB of features."""

    max_examples: int = 12_000
    rank: int = 6
    n_steps: int = 600
    batch_size: int = 96
    step_size: float = 0.04
    ridge: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine. `parameters` has one weight row, then `rank` factor rows, with a column per slot."""

    parameters: np.ndarray
    bias: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the predicted probability that a document is of good quality.

        Null text is treated as empty, and null metadata as a category of its own. Identical rows get the same score
        regardless of length. Empty input yields empty output.
        """
        broadcast_model = broadcast_object(docs.sparkSession, self)

        def score_texts(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                sigmoid(
                    model.margins(*model.features(_extract_features(texts, metadata)))[
                        0
                    ]
                )
            )

        return docs.withColumn(
            "score",
            make_text_udf(score_texts, "double")(
                "text", _metadata_slots(self.metadata)
            ),
        )

    def features(self, raw_features: pa.StructArray) -> tuple[RaggedArray, np.ndarray]:
        """Convert raw features to sparse vectors, returning each text's slot indices and their scaled values."""
        words, metadata = (
            RaggedArray.from_arrow(raw_features.field(name))
            for name in ("words", "metadata")
        )
        statistics = (
            list_array_to_matrix(raw_features.field("statistics"), _N_STATISTICS)
            - self.centre
        ) / self.spread
        statistic_slots = RaggedArray.of_ranges(
            N_SLOTS - _N_STATISTICS, np.full(len(words), _N_STATISTICS)
        )
        groups = words, metadata, statistic_slots
        values = (
            _SPARSE_SCALE / np.sqrt(np.repeat(words.sizes, words.sizes)),
            np.full(len(metadata.values), _SPARSE_SCALE),
            np.clip(statistics, -5, 5).ravel(),
        )
        row_order = np.argsort(
            np.concatenate([group.owners() for group in groups]), kind="stable"
        )
        slots = np.concatenate([group.values for group in groups])[row_order]
        return (
            RaggedArray(slots, sum(group.offsets for group in groups)),
            np.concatenate(values)[row_order],
        )

    def margins(
        self, slots: RaggedArray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and the dot product of its feature vector with every row of `parameters`."""
        sums = np.array(
            [
                slots.holding(row[slots.values] * values).reduce(np.add)
                for row in self.parameters
            ]
        )
        squared_norms = np.square(self.parameters[1:]).sum(axis=0)
        sum_of_squares = slots.holding(
            squared_norms[slots.values] * values * values
        ).reduce(np.add)
        return (
            self.bias
            + sums[0]
            + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            sums,
        )

    def gradients(
        self, slots: RaggedArray, values: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the gradients of the mean logistic loss with respect to `parameters` and `bias`."""
        margins, sums = self.margins(slots, values)
        errors = (sigmoid(margins) - labels) / len(labels)
        weighted_errors = np.repeat(errors, slots.sizes) * values
        sums[0] = 1
        gradient = np.array(
            [
                np.bincount(
                    slots.values, weighted_errors * np.repeat(row, slots.sizes), N_SLOTS
                )
                for row in sums
            ]
        )
        gradient[1:] -= self.parameters[1:] * np.bincount(
            slots.values, weighted_errors * values, N_SLOTS
        )
        return gradient, errors.sum()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a quality model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `metadata` lists the columns of `docs` to use as categorical features. Null ids and labels are ignored, labels are
    averaged per id, and documents are deduplicated by id. With no training examples, every text scores 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(
        seeded_hash(training.seed, "quality", "doc_id"), "doc_id"
    ).limit(training.max_examples)
    texts = docs.select(
        "doc_id", "text", _metadata_slots(metadata).alias("slots")
    ).join(F.broadcast(sampled_labels), "doc_id")
    features_df = texts.select(
        "doc_id",
        "label",
        make_text_udf(_extract_features, _FEATURES_SCHEMA)("text", "slots").alias(
            "described"
        ),
    )
    examples = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("described").alias("described"))
        .toArrow()
        .sort_by("doc_id")
    )

    parameters = np.zeros((1 + training.rank, N_SLOTS))
    if not len(examples):
        return QualityModel(
            parameters,
            np.zeros(1),
            np.zeros(_N_STATISTICS),
            np.ones(_N_STATISTICS),
            tuple(metadata),
        )
    raw_features = examples["described"].combine_chunks()
    statistics = list_array_to_matrix(raw_features.field("statistics"), _N_STATISTICS)
    std = np.maximum(statistics.std(axis=0), 0.05)
    model = QualityModel(
        parameters, np.zeros(1), statistics.mean(axis=0), std, tuple(metadata)
    )
    _run_gradient_descent(model, raw_features, examples["label"].to_numpy(), training)
    return model


def _run_gradient_descent(
    model: QualityModel,
    raw_features: pa.StructArray,
    labels: np.ndarray,
    training: QualityTrainingConfig,
) -> None:
    rng = np.random.default_rng(training.seed)
    model.parameters[1:] = rng.normal(0, 0.02, model.parameters[1:].shape)
    optimizers = [
        Adam(param, training.step_size, training.n_steps, epsilon=1e-3)
        for param in (model.parameters, model.bias)
    ]
    for batch in rng.integers(
        len(labels), size=(training.n_steps, training.batch_size)
    ):
        param_grad, bias_grad = model.gradients(
            *model.features(raw_features.take(batch)), labels[batch]
        )
        optimizers[0].step(param_grad + training.ridge / len(labels) * model.parameters)
        optimizers[1].step(bias_grad)


def _metadata_slots(columns: Sequence[str]) -> Column:
    hashes = (F.hash(F.lit(name), F.col(name).cast("string")) for name in columns)
    return F.array(
        *(F.pmod(value, F.lit(_METADATA_SLOTS)) + _WORD_SLOTS for value in hashes)
    ).cast("array<int>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    """Return a struct of each text's distinct word slots, statistics and metadata slots."""
    tokenized = TokenizedText(texts)
    counts = compute_structure_counts(tokenized)
    data = tokenized.bytes.values
    distinct_words, frequencies = tokenized.hashes(fold_case=True).distinct()
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    is_uppercase = in_ascii_range(data, "A", "Z")
    is_digit = in_ascii_range(data, "0", "9")
    is_punctuation = (
        tokenized.in_word
        & (data < 0x80)
        & ~(is_uppercase | is_digit | in_ascii_range(data, "a", "z"))
    )
    ratios = [
        counts["n_symbols"] / n_chars,
        tokenized.count_bytes(is_uppercase) / n_chars,
        tokenized.count_bytes(is_digit) / n_chars,
        tokenized.count_bytes(is_punctuation) / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        distinct_words.sizes / n_words,
        distinct_words.holding(frequencies - 1).reduce(np.maximum) / n_words,
        RaggedArray(tokenized.ends - tokenized.starts <= 3, tokenized.offsets).reduce(
            np.add
        )
        / n_words,
    ]
    lengths = [
        counts["n_words"],
        counts["word_chars"] / n_words,
        counts["n_words"] / n_lines,
    ]
    return to_struct_array(
        words=distinct_words.holding(
            (distinct_words.values % _WORD_SLOTS).astype(np.int16)
        )
        .distinct()[0]
        .to_arrow(),
        statistics=matrix_to_list_array(
            np.column_stack([*np.sqrt(ratios), *np.log1p(lengths)])
        ),
        metadata=metadata,
    )
