"""Mix sources to target weights: whole epochs first, then a quality-weighted sample for the remaining fraction.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed key divided by its
quality, and each source's documents are selected in key order until its budget is met.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.columns import finite_or_null, seeded_hash
from holdfast.llm.arrays import to_struct_array
from holdfast.llm.frames import join_lookup_table, temp_column_name, with_struct_fields
from holdfast.llm.text import TokenizedText, in_ascii_range, make_text_udf
from holdfast.operators.ordering import compute_running_totals
from holdfast.runtime import materialize

_QUALITY_FLOOR = 1e-9

_NEXT_WORD_PATTERN = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add `size`, the word count of `text`, and a heuristic `quality`: the squared fraction of non-symbol word bytes.

    Both are 0 for null or empty text. A token count or a classifier score can be used in their place.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = TokenizedText(texts)
        data = words.bytes.values
        n_non_symbol = words.count_bytes(
            (data >= 0x80)
            | in_ascii_range(data | 0x20, "a", "z")
            | in_ascii_range(data, "0", "9")
        )
        n_bytes = np.maximum(words.count_bytes(words.in_word), 1)
        return to_struct_array(
            size=words.counts, quality=np.square(n_non_symbol / n_bytes)
        )

    return with_struct_fields(
        docs,
        make_text_udf(compute_metrics, "struct<size: bigint, quality: double>")("text"),
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code-point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = compute_running_totals(
        sources, [F.asc_nulls_last("source")], {"source_no": F.lit(1)}
    ).rows
    cycle_index = ((F.col("source_no") - 1) % len(weight_cycle)).cast("int")
    return materialize(
        numbered.select(
            "source",
            F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias(
                "weight"
            ),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    cut_last: bool = False,
) -> DataFrame:
    """Compute how many times each row appears in the mix, based on its `doc_id`, `source`, `size` and `quality`.

    Adds `source_size`, the source's `target` (see `compute_source_targets`), the amount `taken` from the row, and
    `n_copies`, the number of full copies in that amount. With `cut_last`, the last sampled document is truncated to the
    remaining budget, so the source meets its target up to rounding. Otherwise it is included in full if that brings the
    source closer to its target, for an error of at most half a document. Duplicate rows all count and are included,
    truncated or excluded together.

    A null source is treated as a regular source. Rows without a positive size are never sampled, and rows without a
    positive quality are sampled last. The result depends only on the rows and `seed`. `docs` is scanned twice, but only
    sizes and keys are sorted, since one cutoff key per source determines the outcome for every row. Existing result
    columns are overwritten. Empty input returns no rows.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    sampling_key = _sampling_key(seed)
    key_sizes = materialize(
        docs.groupBy("source", sampling_key.alias("key")).agg(F.sum(size).alias("size"))
    )
    source_sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(source_sizes, weights, budget_fraction, max_epochs)

    # Compute running totals across all sources, so that a heavily skewed source is still partitioned evenly.
    sources = compute_running_totals(
        targets, ["source"], {"source_end": F.col("source_size")}
    ).rows
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget_end = (
        F.col("source_end") - (full_epochs + 1) * F.col("source_size") + F.col("target")
    )
    sources = materialize(
        sources.select(
            "source", "source_size", "target", budget_end.alias("budget_end")
        )
    )
    cumulative_sizes = compute_running_totals(
        key_sizes.where("size > 0"), ["source", "key"], {"end": F.col("size")}
    ).rows
    with_budget = join_lookup_table(
        cumulative_sizes,
        sources.select("source", "budget_end"),
        "source",
        salt_by=["key"],
    )
    needed_fraction = F.least(
        (F.col("budget_end") - F.col("end")) / F.col("size") + 1, F.lit(1.0)
    )
    cutoff_col = temp_column_name("cutoff")
    last_fraction_col = temp_column_name("last_share")
    sampled_by_source = with_budget.where("end - size < budget_end").groupBy("source")
    sampled_fraction = (
        needed_fraction if cut_last else (needed_fraction > 0.5).cast("double")
    )
    cutoffs = sampled_by_source.agg(
        F.max("key").alias(cutoff_col), F.min(sampled_fraction).alias(last_fraction_col)
    )

    sampling_plan = materialize(
        _full_join_on_source(sources.drop("budget_end"), cutoffs)
    )
    partial_size = F.round(F.col(last_fraction_col) * size).cast("bigint")
    taken = full_epochs * size + F.when(sampling_key < F.col(cutoff_col), size).when(
        sampling_key == F.col(cutoff_col), partial_size
    ).otherwise(0)
    n_copies = F.coalesce(F.floor(F.try_divide(taken, size)), F.lit(0))
    docs_with_plan = join_lookup_table(
        docs, sampling_plan, "source", salt_by=["doc_id", "size"]
    )
    return docs_with_plan.withColumns({"n_copies": n_copies, "taken": taken}).drop(
        cutoff_col, last_fraction_col
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate `budget_fraction` of the total `source_size` across sources by `weight`, as each source's `target`.

    Targets are capped at `max_epochs` times the source size. Any excess is redistributed by weight until no cap is
    exceeded (water-filling), so all uncapped sources get the same amount per unit of weight. A source without a
    positive weight gets a target of 0, and a source listed more than once uses its largest weight.
    """
    if budget_fraction < 0 or max_epochs < 1:
        raise SettingsError(
            "the budget must not be negative, and at least one epoch must be allowed"
        )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    sources = _full_join_on_source(
        source_sizes,
        weights.select(
            "source", finite_or_null("weight").cast("double").alias("weight")
        ),
    )
    sources = materialize(
        sources.dropna(subset="source_size").withColumn(
            "weight", F.greatest(weight, F.lit(0.0))
        )
    )

    # Cap the sources that saturate first and give the rest to the others. The correct split maximizes target per weight.
    sum_exprs = {"caps": cap, "weights": weight, "sizes": F.col("source_size")}
    running_totals = compute_running_totals(
        sources, [F.try_divide(cap, weight).asc_nulls_last(), "source"], sum_exprs
    )
    remaining_budget = budget_fraction * running_totals.total("sizes") - (
        F.col("caps") - cap
    )
    budget_per_weight = F.try_divide(
        remaining_budget, running_totals.total("weights") - (F.col("weights") - weight)
    )
    target_per_weight = (
        running_totals.rows.where(weight > 0).agg(F.max(budget_per_weight)).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        F.least(cap, weight * target_per_weight).alias("target"),
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `n_copies` times, adding a 1-based `epoch`."""
    return mixed.where("n_copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "n_copies"))
    )


def build_mixed_texts(mixed: DataFrame) -> DataFrame:
    """Expand a mix like `explode_epochs`, for mixes built with `cut_last` whose `size` is the word count of `text`.

    A truncated document gets one extra row, in the epoch after its full copies, containing only the sampled words.
    """
    n_words = F.try_mod("taken", "size").cast("int")
    epoch = F.col("epoch")
    epochs = F.sequence(F.lit(1), F.col("n_copies") + (n_words > 0).cast("int"))
    truncated_text = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(_NEXT_WORD_PATTERN), 0), 1, n_words),
        "",
    )
    exploded = mixed.where("taken > 0").withColumn("epoch", F.explode(epochs))
    return exploded.withColumn(
        "text",
        F.when(epoch > F.col("n_copies"), truncated_text).otherwise(F.col("text")),
    )


def _sampling_key(seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(
        seeded_hash(seed, "mix", "doc_id", "size", "quality"), 12
    )
    quality = F.greatest(
        finite_or_null("quality").cast("double"), F.lit(_QUALITY_FLOOR)
    )
    return -F.log((hash_bits + 0.5) / 2.0**52) / quality


def _full_join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per `source` in either table, including null, with the columns of both."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.groupBy("source").agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != "source")
    )
