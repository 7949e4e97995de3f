"""Audit the overlap between corpus filters by counting what each removes under every possible filter order.

A filter that runs late appears to do little, because earlier filters have already removed its documents. The texts are
scanned once, reducing each document to a bitmask of the filters it fails. All orders are derived from the mask counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.columns import constant, sum_or_zero
from holdfast.llm.text_tries import flag_exact_duplicates

# Seven filters already give 5,040 permutations.
MAX_FILTERS = 7


def standard_filters(
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 3,
    symbol_pattern: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Return failure conditions on `text`: A short, B repetitive, C uppercase-heavy, D symbols. Null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words, n_distinct = (
        F.size(array_col).cast("bigint")
        for array_col in (words, F.array_distinct(words))
    )
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    return {
        "A": n_words < min_words,
        "B": 100 * n_distinct < min_distinct_percent * n_words,
        "C": 100 * n_uppercase > max_uppercase_percent * F.length(text).cast("bigint"),
        "D": text.rlike(symbol_pattern),
    }


def audit_filters(
    docs: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, Column],
    copy_filter: str = "E",
    part: str = "lang",
) -> DataFrame:
    """Return the `count_removals_by_order` metrics, with one row per `part`, `filter_order` and `step`.

    `filters` maps a single-letter name to a failure condition; a null result passes. An additional filter, named by
    `copy_filter`, fails the duplicates found by `flag_exact_duplicates` across all `part` groups, even if their
    originals are filtered out.

    A null `part` is grouped with the empty string. Every row is counted, including duplicate rows, and texts are not
    truncated. A document is good or toxic if any of its rows in `labels_df` has `quality` or `toxic` equal to 1, and
    neither if it has no label or id. Extra columns are ignored, and empty input returns no rows.
    """
    filter_names = [*filters, copy_filter]
    if (
        len(filter_names) > MAX_FILTERS
        or len(set(filter_names)) < len(filter_names)
        or any(len(name) != 1 for name in filter_names)
    ):
        raise SettingsError(
            f"an audit takes up to {MAX_FILTERS} filters, each named by a letter of its own"
        )
    failure_bits = (
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    )
    part_col = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    flagged_df = flag_exact_duplicates(
        docs.select(
            "doc_id", "text", part_col, sum(failure_bits, F.lit(0)).alias("mask")
        )
    )

    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    mask = (F.col("mask") + F.col("is_copy").cast("int") * (1 << len(filters))).alias(
        "mask"
    )
    by_mask = flagged_df.join(doc_labels_df, "doc_id", "left").groupBy("part", mask)
    count_exprs = (
        F.count("*").alias("n"),
        F.count_if("good").alias("n_good"),
        F.count_if("toxic").alias("n_toxic"),
    )
    return count_removals_by_order(by_mask.agg(*count_exprs), filter_names)


def count_removals_by_order(
    mask_counts_df: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Simulate every filter order on the `n`, `n_good` and `n_toxic` counts per `part` and `mask`; bit i is filter i.

    At each step, `removed` counts the documents that this filter is the first to drop, including `good_lost` and
    `toxic_lost`, and `kept` counts those remaining. `redundant` counts failures already dropped by an earlier filter,
    and `unique_fails` counts documents that fail only this filter. `shapley` sums the filter's removals over all
    orders; divide it by the number of orders to get the filter's Shapley value.
    """
    bit_by_filter = {name: 1 << i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bit_by_filter[name],
            "earlier": sum(map(bit_by_filter.get, order[:i])),
        }
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    ]
    exploded_df = mask_counts_df.select(
        "*",
        F.inline(
            constant(
                steps,
                "array<struct<filter_order: string, step: int, own: int, earlier: int>>",
            )
        ),
    )
    fails_current = F.expr("(mask & own) <> 0")
    fails_earlier = F.expr("(mask & earlier) <> 0")

    def sum_if(condition: Column, count_col: str = "n") -> Column:
        return sum_or_zero(F.when(condition, F.col(count_col)))

    totals_df = exploded_df.groupBy("part", "filter_order", "step", "own").agg(
        sum_if(~fails_current & ~fails_earlier).alias("kept"),
        sum_if(fails_current & ~fails_earlier).alias("removed"),
        sum_if(fails_current & fails_earlier).alias("redundant"),
        sum_if(F.expr("mask = own")).alias("unique_fails"),
        sum_if(fails_current & ~fails_earlier, "n_good").alias("good_lost"),
        sum_if(fails_current & ~fails_earlier, "n_toxic").alias("toxic_lost"),
    )
    return totals_df.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
    ).drop("own")
