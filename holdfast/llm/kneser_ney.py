"""Interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1998), trained with Spark.

    P(c | h) = share(hc) + leftover(h) * P(c | h without its first character)

`share` is the discounted probability: an n-gram's discounted count divided by its context's total. Lower orders use
continuation counts, the number of distinct characters that precede the n-gram. `leftover` is the backoff weight: 1
minus the sum of the context's shares, so every distribution sums to 1. Observed n-grams are never pruned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import frames
from holdfast.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    factorize,
    lookup_indices,
    mix64,
)
from holdfast.llm.text import to_python_strings, make_text_udf, slice_text_batches
from holdfast.runtime import materialize

N_CODE_POINTS = 0x110000

_SPACE = 0x20
_MAX_PENDING_NGRAMS = 1 << 20

# Size of one model entry: key, share and leftover.
_ENTRY_BYTES = 16


class NormalizedText:
    """A batch of texts normalized to lowercase letters and combining marks.

    Runs of other characters collapse to a single space, leading ones are stripped, and non-empty results end in a space.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        strings = to_python_strings(texts)
        code_points = np.frombuffer(
            "".join(f"{text} " for text in strings).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        frequencies = np.bincount(code_points)
        char_map = np.full(len(frequencies), _SPACE, "<u4")
        is_letter = np.zeros(len(frequencies), bool)
        for code_point in np.flatnonzero(frequencies).tolist():
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        characters = RaggedArray.of_sizes(
            char_map[code_points], np.array([len(text) + 1 for text in strings])
        )
        keep_mask = characters.values != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self.has_letter = characters.holding(is_letter[code_points]).reduce(
            np.logical_or
        )
        self.characters = characters.where(keep_mask)
        self._order = order

    def grams(self) -> tuple[np.ndarray, RaggedArray]:
        """Return the distinct n-grams as rows of code points, and the row index of the n-gram ending at each character.

        Each text is left-padded with spaces.
        """
        pad_width = self._order - 1
        positions = (
            np.arange(len(self.characters.values))
            + pad_width * self.characters.owners()
        )
        padded = np.full(
            len(positions) + pad_width * len(self.characters) + self._order,
            _SPACE,
            "<u4",
        )
        padded[positions + pad_width] = self.characters.values
        windows = sliding_window_view(padded, self._order)
        unique_indices, ngram_ids = factorize(hash_ngrams(windows)[positions])
        return windows[positions[unique_indices]], self.characters.holding(ngram_ids)


@dataclass(frozen=True)
class CharacterModel:
    """Lookup table from sorted string hashes to n-gram probabilities (`shares`) and backoff weights (`leftovers`)."""

    keys: np.ndarray
    shares: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def from_entries(cls, entries: pa.Table) -> CharacterModel:
        """Build a model from one language's `estimate_models` rows, ignoring duplicates."""
        keys, indices = np.unique(
            entries["key"].to_numpy().view(np.uint64), return_index=True
        )
        shares, leftovers = (
            entries[name].to_numpy()[indices] for name in ("share", "leftover")
        )
        # Append a sentinel entry so that index -1 gives the defaults for unseen strings.
        return cls(
            keys, np.append(shares, np.float32(0)), np.append(leftovers, np.float32(1))
        )


class ModelSets:
    """A collection of `estimate_models` results of any size, with the sorted `languages` of each.

    Models are broadcast if they fit within the broadcast limit. Otherwise they stay in a DataFrame, and each batch of
    texts is joined with the entries it needs. Both strategies give the same results.
    """

    def __init__(self, estimates: Sequence[DataFrame], order: int) -> None:
        indexed_dfs = (
            entries.withColumn("set", F.lit(set_id))
            for set_id, entries in enumerate(estimates)
        )
        self.order = order
        self._entries = reduce(DataFrame.unionByName, indexed_dfs)
        entry_counts = self._entries.groupBy("set", "lang").count().collect()
        self.languages = [
            sorted(lang for row_set_id, lang, _ in entry_counts if row_set_id == set_id)
            for set_id in range(len(estimates))
        ]
        self._shared = None
        if (
            _ENTRY_BYTES * sum(row["count"] for row in entry_counts)
            <= frames.MAX_BROADCAST_BYTES
        ):
            models = _build_models(self._entries.toArrow(), self.languages)
            self._shared = frames.broadcast_object(self._entries.sparkSession, models)

    def apply(
        self,
        docs: DataFrame,
        output_col: str,
        batch_fn: Callable[..., pa.Array],
        return_type: str,
        extra_input: Column,
    ) -> DataFrame:
        """Add a new column `output_col` computed by `batch_fn(models, texts, extra_input)`.

        `models` is a list with one dict per model set, keyed by language.
        """
        broadcast_models = self._shared
        if broadcast_models is None:
            return self._apply_by_join(
                docs, output_col, batch_fn, return_type, extra_input
            )
        model_udf = make_text_udf(
            lambda *columns: batch_fn(broadcast_models.value, *columns), return_type
        )
        return docs.withColumn(output_col, model_udf("text", extra_input))

    def _apply_by_join(
        self,
        docs: DataFrame,
        output_col: str,
        batch_fn: Callable[..., pa.Array],
        return_type: str,
        extra_input: Column,
    ) -> DataFrame:
        order = self.order
        languages = self.languages
        batch_col = frames.temp_column_name("batch")
        batch_id_udf = make_text_udf(
            lambda texts, row_ids: pa.repeat(row_ids[0], len(texts)), "bigint"
        )
        with_row_ids = docs.withColumn(batch_col, F.monotonically_increasing_id())
        batched_docs = materialize(
            with_row_ids.withColumn(batch_col, batch_id_udf("text", batch_col))
        )

        def extract_lookup_keys(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                for batch_id in record_batch[batch_col].unique():
                    ngrams, _ = NormalizedText(
                        record_batch["text"].filter(
                            pc.equal(record_batch[batch_col], batch_id)
                        ),
                        order,
                    ).grams()
                    keys = pc.unique(_backoff_keys(ngrams).ravel().view(np.int64))
                    yield pa.record_batch(
                        {"batch": pa.repeat(batch_id, len(keys)), "key": keys}
                    )

        def apply_to_batch(rows: pa.Table, entries: pa.Table) -> pa.Table:
            result = batch_fn(
                _build_models(entries, languages),
                rows["text"].combine_chunks(),
                rows[output_col].combine_chunks(),
            )
            return rows.drop_columns([batch_col, output_col]).append_column(
                output_col, result
            )

        lookup_keys = batched_docs.select(batch_col, "text").mapInArrow(
            extract_lookup_keys, "batch bigint, key bigint"
        )
        matched_entries = lookup_keys.join(self._entries.hint("merge"), "key")
        cogrouped = (
            batched_docs.withColumn(output_col, extra_input)
            .groupBy(batch_col)
            .cogroup(matched_entries.groupBy("batch"))
        )
        return cogrouped.applyInArrow(
            apply_to_batch,
            docs.withColumn(output_col, F.lit(None).cast(return_type)).schema,
        )


def _build_models(
    entries: pa.Table, languages: list[list[str]]
) -> list[dict[str, CharacterModel]]:
    def build_model(set_id: int, lang: str) -> CharacterModel:
        return CharacterModel.from_entries(
            entries.filter((pc.field("set") == set_id) & (pc.field("lang") == lang))
        )

    return [
        {lang: build_model(set_id, lang) for lang in set_languages}
        for set_id, set_languages in enumerate(languages)
    ]


def hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points. Leading zeros do not affect the hash."""
    multipliers = (
        mix64(np.arange(code_points.shape[1], 0, -1).astype(np.uint64) * GOLDEN_GAMMA)
        | 1
    )
    keys = np.zeros(len(code_points), np.uint64)
    for column, multiplier in zip(code_points.T, multipliers, strict=True):
        keys += column * multiplier
    return keys


def _backoff_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the hash keys of each n-gram suffix and its context, from lowest to highest order."""
    suffixes = [ngrams[:, start:] for start in reversed(range(ngrams.shape[1]))]
    return np.array(
        [[hash_ngrams(suffix), hash_ngrams(suffix[:, :-1])] for suffix in suffixes]
    )


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the surprisal in bits of each n-gram's last character given its context."""
    lookup_keys = _backoff_keys(ngrams)
    unique_indices, key_ids = factorize(lookup_keys.ravel())
    for model in models:
        entry_indices = lookup_indices(model.keys, lookup_keys.ravel()[unique_indices])
        discounted_probs = model.shares[entry_indices]
        backoff_weights = model.leftovers[entry_indices]
        probabilities = np.full(len(ngrams), 1 / N_CODE_POINTS)
        for ngram_ids, context_ids in key_ids.reshape(lookup_keys.shape):
            probabilities = (
                discounted_probs[ngram_ids]
                + backoff_weights[context_ids] * probabilities
            )
        yield -np.log2(probabilities)


def count_ngrams(docs: DataFrame, order: int, *group_cols: str) -> DataFrame:
    """Return the count `n` of each `gram` of `order` characters in `text`, grouped by the non-null `group_cols`."""
    rows = docs.select(*group_cols, "text")
    keys = [*group_cols, "gram"]

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return summed.rename_columns([*keys, "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in slice_text_batches(batches):
            groups = (
                pa.table(batch)
                .group_by(list(group_cols), use_threads=False)
                .aggregate([("text", "list")])
            )
            for group_index, texts in enumerate(groups["text_list"]):
                ngrams, ngram_ids = NormalizedText(texts.values, order).grams()
                ngram_strings = pa.array(
                    np.ascontiguousarray(ngrams).view(f"<U{order}").ravel(), pa.string()
                )
                group_keys = groups.select(group_cols).take(
                    np.full(len(ngrams), group_index)
                )
                pending.append(
                    group_keys.append_column("gram", ngram_strings).append_column(
                        "n", [np.bincount(ngram_ids.values)]
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_NGRAMS:
                yield from merge_counts(pending).to_batches()
                pending = []
        if pending:
            yield from merge_counts(pending).to_batches()

    schema = rows.select(*group_cols).schema[:].add("gram", "string").add("n", "long")
    return (
        rows.mapInArrow(count_partition, schema)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )


def estimate_models(counts: DataFrame, order: int) -> DataFrame:
    """Estimate one model per `lang` from `counts`, which has one count `n` per language and highest-order `gram`.

    Returns a materialized DataFrame with the `key`, `share` and `leftover` of every n-gram and context per `lang`.
    """
    suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(order - 1)), lambda start: F.substr("gram", start)
    )
    distinct_suffixes = counts.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", F.substr("gram", F.lit(2)).alias("gram")
    ).agg(F.count("*").alias("n"))
    ngrams = (
        counts.select("lang", "gram", "n")
        .unionByName(continuation_counts)
        .withColumn("order", F.length("gram"))
    )
    context = F.left("gram", F.col("order") - 1)
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("lang", context)
    ngrams = materialize(
        ngrams.withColumn("context_total", F.sum("n").over(context_window))
    )

    n_singletons = F.count_if(F.col("n") == 1) + 1
    n_doubletons = F.count_if(F.col("n") == 2) + 1
    discount = (n_singletons / (n_singletons + 2 * n_doubletons)).alias("discount")
    with_discounts = ngrams.join(
        ngrams.groupBy("lang", "order").agg(discount), ["lang", "order"]
    )
    discounted_probs = with_discounts.select(
        "lang", "gram", F.expr("(n - discount) / context_total").alias("share")
    )
    backoff_weight = F.expr("count(*) * max(discount / context_total)").alias(
        "leftover"
    )
    backoff_weights = with_discounts.groupBy("lang", context.alias("gram")).agg(
        backoff_weight
    )

    def hash_strings(strings: pa.Array) -> pa.Array:
        padded = "".join(
            ngram.rjust(order, "\0") for ngram in strings.to_pylist()
        ).encode("utf-32-le")
        return pa.array(
            hash_ngrams(np.frombuffer(padded, "<u4").reshape(-1, order)).view(np.int64)
        )

    entries = discounted_probs.join(backoff_weights, ["lang", "gram"], "full").select(
        "lang",
        make_text_udf(hash_strings, "bigint")("gram").alias("key"),
        F.coalesce("share", F.lit(0)).cast("float").alias("share"),
        F.coalesce("leftover", F.lit(1)).cast("float").alias("leftover"),
    )
    return materialize(entries)
