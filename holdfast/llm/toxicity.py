"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Moderators label toxic texts (positives), but rarely clean ones (negatives). Given the class prior, the fraction of
toxic texts in the corpus, the loss on negatives can still be estimated as the loss on all texts minus the contribution
of the positives.

A passage's margin is the sum of its term weights. Its terms are its distinct words and stems, plus an extra term for
each one that repeats, since a word can be harmless once but abusive when repeated. A text's score is the maximum over
its passages, so an insult is not diluted by a long surrounding text. Passages overlap by 50%, so any word sequence up
to half a passage long is fully contained in one of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.arrays import RaggedArray, lookup_indices, run_start_mask, sigmoid
from holdfast.llm.descent import Adam
from holdfast.llm.frames import broadcast_object, drop_duplicate_rows
from holdfast.llm.text import (
    TokenizedText,
    to_python_strings,
    make_text_udf,
    slice_text_batches,
)
from holdfast.runtime import materialize

PASSAGE_WORDS = 400
_PASSAGE_STRIDE = PASSAGE_WORDS // 2

# Word prefixes of these byte lengths are also used as terms, so that learned weights generalise across inflections.
STEM_BYTES = (4, 5, 6, 7)

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_OTHER_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")

# G-test critical value at p = 0.001. A term must exceed either this or one eighth of the highest G statistic.
_MIN_EVIDENCE = 10.83


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample of distinct positives is capped by count and bytes; unlabelled data is not sampled.

    Everything collected or broadcast is derived from that sample. Eight lowercased bytes yield at most five terms, and
    a term must occur in at least two texts, so regardless of corpus size the model stays under 5x the sample size and
    the sample's encoded passages under 10x. Typical prose uses a small fraction of either bound.
    """

    max_confirmed: int = 10_000
    max_confirmed_bytes: int = 32 << 20
    texts_per_shard: int = 20_000
    n_steps: int = 200
    step_size: float = 0.5
    ridge: float = 0.004

    def __post_init__(self) -> None:
        if min(self.max_confirmed, self.max_confirmed_bytes, self.texts_per_shard) < 1:
            raise SettingsError(
                "the sample of confirmed texts and the shards must have a size of at least 1"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted term hashes, their weights, and the bias (the margin of a text with no known terms)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with values from 0 to 1. Null and empty texts get the lowest possible score.

        Identical texts get the same score regardless of length. An existing `score` column is replaced, and empty input
        gives empty output.
        """
        model_bc = broadcast_object(docs.sparkSession, self)

        def score_texts(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            passages = _PassageTerms(_extract_passage_terms(texts, model.terms))
            return pa.array(
                sigmoid(model.bias + passages.margins(model.weights).reduce(np.maximum))
            )

        return docs.withColumn("score", make_text_udf(score_texts, "double")("text"))


def fit_toxicity(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the `text` column of positive (confirmed toxic) and unlabelled rows.

    Texts are deduplicated, since duplicates add no evidence, so `prior` is the toxic fraction of the distinct
    unlabelled texts. These represent the whole corpus and may include the positives. They are hash-partitioned into
    shards, one classifier is fitted per shard, and the weights are averaged. Null text is treated as empty. If either
    input is empty, or no term discriminates between the two, every text scores `prior`.
    """
    if not 0 <= prior <= 1:
        raise SettingsError("the share of toxic texts must lie between 0 and 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    text_col = F.coalesce("text", F.lit("")).alias("text")
    sample_df = materialize(
        _bounded_sample(
            positive_df.select(text_col),
            training.max_confirmed,
            training.max_confirmed_bytes,
        )
    )
    unlabelled_df = drop_duplicate_rows(unlabelled_df.select(text_col))
    terms, scales = _select_significant_terms(sample_df, unlabelled_df, prior)
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), math.log(prior / (1 - prior)))

    encode_udf = make_text_udf(
        lambda texts: _extract_passage_terms(texts, terms).to_arrow(), "array<bigint>"
    )
    positive_features = RaggedArray.from_arrow(
        sample_df.select(encode_udf("text").alias("found")).toArrow()["found"]
    )
    positive_features_bc = broadcast_object(positive_df.sparkSession, positive_features)
    corpus_df = materialize(
        unlabelled_df.select(_text_hash(), encode_udf("text").alias("found"))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled_features = RaggedArray.from_arrow(shard.sort_by("ticket")["found"])
        params = _minimise_risk(
            positive_features_bc.value, unlabelled_features, prior, scales, training
        )
        return pa.table({"place": np.arange(len(params)), "weight": params})

    n_shards = math.ceil(corpus_df.count() / training.texts_per_shard)
    sharded_df = corpus_df.withColumn("shard", F.pmod("ticket", F.lit(n_shards)))
    params_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, "place bigint, weight double"
    )
    avg_params = (
        params_df.groupBy("place")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("place")["weight"]
    )
    return ToxicityModel(terms, avg_params.to_numpy()[:-1], avg_params[-1].as_py())


def risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative logistic risk with respect to the positive and unlabelled margins.

        risk = prior * loss(positive as toxic) + max(0, loss(unlabelled as clean) - prior * loss(positive as clean))

    The second term estimates the loss on clean texts. Without clamping it at zero, the model would be rewarded for
    overfitting the positives.
    """
    positive_grad = -prior * sigmoid(-positive) / len(positive)
    if np.logaddexp(0, unlabelled).mean() < prior * np.logaddexp(0, positive).mean():
        return positive_grad, np.zeros(len(unlabelled))
    return positive_grad - prior * sigmoid(positive) / len(positive), sigmoid(
        unlabelled
    ) / len(unlabelled)


class _PassageTerms:
    """Per-passage term features for a batch of texts, built from the output of `_extract_passage_terms`."""

    def __init__(self, features: RaggedArray) -> None:
        is_passage_start = run_start_mask(features.values >> 32) | run_start_mask(
            features.owners()
        )
        self._terms = features.values & 0xFFFFFFFF
        self._passage_of_term = np.cumsum(is_passage_start) - 1
        self._texts = features.where(is_passage_start)
        self._text_of_passage = self._texts.owners()

    def margins(self, weights: np.ndarray) -> RaggedArray:
        return self._texts.holding(
            np.bincount(self._passage_of_term, weights[self._terms])
        )

    def gradient(
        self, margins: RaggedArray, text_grads: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Backpropagate each text's gradient to the terms of its highest-margin passages."""
        is_max = margins.values == margins.reduce(np.maximum)[self._text_of_passage]
        split_grads = text_grads / np.maximum(margins.holding(is_max).reduce(np.add), 1)
        return np.bincount(
            self._terms,
            (is_max * split_grads[self._text_of_passage])[self._passage_of_term],
            n_terms,
        )


def _minimise_risk(
    positive: RaggedArray,
    unlabelled: RaggedArray,
    prior: float,
    scales: np.ndarray,
    training: ToxicityTrainingConfig,
) -> np.ndarray:
    """Fit and return the non-negative term weights followed by the bias. Terms with a small scale gain weight slowly.

    The bias cannot overfit, so it always follows the gradient of the uncorrected risk, which calibrates the mean score
    to the prior.
    """
    datasets = _PassageTerms(positive), _PassageTerms(unlabelled)
    params = np.append(np.zeros(len(scales)), math.log(prior / (1 - prior)))
    optimiser = Adam(params, training.step_size, training.n_steps)
    for _ in range(training.n_steps):
        margins = [dataset.margins(params[:-1] * scales) for dataset in datasets]
        text_margins = [params[-1] + margin.reduce(np.maximum) for margin in margins]
        text_grads = risk_gradients(*text_margins, prior)
        term_grads = sum(
            dataset.gradient(*args, len(scales))
            for dataset, *args in zip(datasets, margins, text_grads, strict=True)
        )
        ridge_grad = prior * training.ridge * params[:-1] / len(positive)
        optimiser.step(
            np.append(
                term_grads * scales + ridge_grad,
                sigmoid(text_margins[1]).mean() - prior,
            )
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params * np.append(scales, 1)


def _bounded_sample(rows: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to `max_rows` distinct, untruncated texts totalling at most `max_bytes`.

    Texts are selected by hash to avoid sorting the text itself. Any text larger than half the byte budget is skipped,
    since a term must occur in two texts to be learned.
    """
    hashed_df = rows.select(_text_hash(), "text")
    sizes_df = hashed_df.select("ticket", F.octet_length("text").alias("size")).where(
        F.col("size") <= max_bytes / 2
    )
    candidates_df = sizes_df.distinct().orderBy("ticket").limit(max_rows)
    cumulative_df = candidates_df.withColumn(
        "filled", F.sum("size").over(Window.orderBy("ticket"))
    )
    selected_df = cumulative_df.where(F.col("filled") <= max_bytes).select("ticket")
    return (
        hashed_df.join(F.broadcast(selected_df), "ticket", "left_semi")
        .distinct()
        .select("text")
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("ticket")


def _select_significant_terms(
    sample_df: DataFrame, corpus_df: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in the positive sample, and a scale of at most 1 for each.

    The scale is the term's estimated precision (the toxic fraction of texts containing it), shrunk when evidence is
    weak. Terms with less than half the best precision are dropped, since many weak terms would add up in a long text.
    """
    terms_udf = make_text_udf(
        lambda texts: _distinct_terms(texts).to_arrow(), "array<bigint>"
    )
    sample_terms_df = sample_df.select(terms_udf("text").alias("terms")).select(
        F.explode("terms").alias("term")
    )
    term_counts = (
        sample_terms_df.groupBy("term")
        .count()
        .where("count > 1")
        .toArrow()
        .sort_by("term")
    )
    candidates = term_counts["term"].to_numpy()
    sample_freq = term_counts["count"].to_numpy()
    corpus_freq, corpus_size = _count_document_frequencies(corpus_df, candidates)
    if not corpus_size or not len(candidates):
        return candidates[:0], np.zeros(0)

    sample_size = sample_df.count()
    g_stats = _g_statistic(sample_freq, sample_size, corpus_freq, corpus_size)
    precision = np.minimum(
        prior * (sample_freq / sample_size) / ((corpus_freq + 2) / corpus_size), 1
    )
    is_significant = g_stats > min(_MIN_EVIDENCE, g_stats.max() / 8)
    selected = np.flatnonzero(
        is_significant & (precision > precision[is_significant].max(initial=0) / 2)
    )
    scales = (
        precision[selected]
        * (g_stats[selected] / (g_stats[selected] + 2 * _MIN_EVIDENCE)) ** 1.5
    )
    return candidates[selected], scales / scales.max(initial=1e-300)


def _g_statistic(
    sample_freq: np.ndarray, sample_size: int, corpus_freq: np.ndarray, corpus_size: int
) -> np.ndarray:
    """Return the G statistic of each term's sample vs. corpus document frequency, or 0 unless it is overrepresented."""
    observed = np.array(
        [
            [sample_freq, sample_size - sample_freq],
            [corpus_freq, corpus_size - corpus_freq],
        ],
        float,
    )
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / (sample_size + corpus_size)
    )
    statistic = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    return np.where(sample_freq * corpus_size > corpus_freq * sample_size, statistic, 0)


def _count_document_frequencies(
    corpus_df: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each term's document frequency and the total document count. Counts are pre-aggregated per partition."""
    terms_bc = broadcast_object(corpus_df.sparkSession, terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms_bc.value) + 1, np.int64)
        for batch in slice_text_batches(batches):
            term_indices = lookup_indices(
                terms_bc.value, _distinct_terms(batch["text"]).values
            )
            counts += np.bincount(
                term_indices[term_indices >= 0], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = corpus_df.mapInArrow(count_partition, "place bigint, n bigint")
    totals = partial_counts_df.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 1, np.int64)
    counts[totals["place"].to_numpy()] = totals["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def _hash_terms(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes of lowercased words and stems in passage order, and the passage index of each hash.

    Punctuation is treated as a word separator. If `among` (a sorted array of hashes) is given, only those are kept.
    """
    lowercased = (
        _OTHER_PUNCTUATION.sub(" ", text.lower()).encode()
        for text in to_python_strings(texts)
    )
    words = TokenizedText(
        pa.array(
            [text.translate(_ASCII_PUNCTUATION_TO_SPACE) for text in lowercased],
            pa.binary(),
        )
    )
    hashes = np.column_stack(
        [words.hashes().values, *map(words.stem_hashes, STEM_BYTES)]
    ).view(np.int64)
    valid_idx = np.flatnonzero(hashes)
    if among is not None:
        valid_idx = valid_idx[lookup_indices(among, hashes.ravel()[valid_idx]) >= 0]
    passages = RaggedArray.of_ranges(
        0, np.maximum((words.counts - 1) // _PASSAGE_STRIDE, 1)
    )
    word_starts = words.offsets[passages.owners()] + passages.values * _PASSAGE_STRIDE
    word_ends = np.minimum(
        word_starts + PASSAGE_WORDS, words.offsets[passages.owners() + 1]
    )
    starts, ends = np.searchsorted(
        valid_idx, np.array([word_starts, word_ends]) * hashes.shape[1]
    )
    spans = RaggedArray.of_ranges(starts, ends - starts)
    terms = RaggedArray(
        hashes.ravel()[valid_idx][spans.values], spans.offsets[passages.offsets]
    )
    return terms, np.repeat(passages.values, spans.sizes)


def _rehash_repeats(hashes: RaggedArray, passage_indices: np.ndarray) -> RaggedArray:
    """Sort the hashes within each passage and map repeated occurrences to a separate term, `hash + 1`."""
    is_start = run_start_mask(passage_indices) | run_start_mask(hashes.owners())
    values = (
        RaggedArray(hashes.values, np.append(np.flatnonzero(is_start), len(is_start)))
        .sorted()
        .values
    )
    return hashes.holding(values + ~(is_start | run_start_mask(values)))


def _distinct_terms(texts: pa.Array) -> RaggedArray:
    return _rehash_repeats(*_hash_terms(texts)).distinct()[0]


def _extract_passage_terms(texts: pa.Array, known_terms: np.ndarray) -> RaggedArray:
    """Return each text's distinct pairs of passage index (high 32 bits) and index into `known_terms` (low 32 bits)."""
    hashes, passage_indices = _hash_terms(
        texts, among=np.union1d(known_terms, known_terms - 1)
    )
    terms = _rehash_repeats(hashes, passage_indices)
    term_indices = lookup_indices(known_terms, terms.values)
    return (
        terms.holding(passage_indices << 32 | term_indices)
        .where(term_indices >= 0)
        .distinct()[0]
    )
