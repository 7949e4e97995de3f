"""Exact, distributed running totals, ranks and quantiles.

A window over a whole table, or over one of a few large groups, runs in a single task. These operators split
the rows into similarly sized range buckets, apply the window within each bucket, and add the totals of the
preceding buckets as offsets. Only those totals, one row per bucket and group, are collected to the driver, so the
`within` columns must have low cardinality (labels, score names, draws) and no nulls.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.columns import unpivot_columns
from holdfast.runtime import create_literal_df, materialize, choose_num_partitions

BUCKET_COLUMN = "_slice"

# Largest k that uses Spark's bounded top-k; larger values use a distributed sort.
MAX_TOP_K = 10_000

# A value is common if it appears in at least 1 in this many rows, which also caps the common values per column.
_MAX_COMMON_VALUES = 5_000

_MIN_ROWS_PER_TASK = 3_000

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningTotals:
    """Rows with their running totals, and the grand totals of each group."""

    rows: DataFrame
    grand_totals: Mapping[tuple, Mapping[str, float]]

    def total(self, measure: str, *group_key: object) -> float:
        """Return the grand total of `measure` for a group, or 0 if the group has no rows."""
        return (
            self.grand_totals[group_key][measure]
            if group_key in self.grand_totals
            else 0
        )


def assign_range_buckets(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by `order_by` into evenly sized buckets and store the bucket ID in `BUCKET_COLUMN`.

    Tied rows share a bucket, so the sort key should be unique. Spark resamples the boundaries on each
    evaluation, so the result must be materialized if it is read more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BUCKET_COLUMN, F.spark_partition_id()
    )


def repartition_by_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Repartition `assign_range_buckets` output so a per-bucket window does not hash several buckets to one task."""
    return bucketed_df.repartitionById(
        _get_shuffle_partitions(bucketed_df), BUCKET_COLUMN
    )


def compute_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> RunningTotals:
    """Add an inclusive running total of each measure per group; `order_by` must be a unique sort key."""
    return _accumulate_across_buckets(
        materialize(assign_range_buckets(df, [*within, *order_by])),
        order_by,
        measures,
        within,
    )


def assign_shuffled_positions(
    df: DataFrame, hash_col: Column, key_col: str, within: Sequence[str] = ()
) -> RunningTotals:
    """Add a 1-based `position` per group, ordered by the 64-bit hash `hash_col` and then by `key_col`.

    The hash is uniformly distributed, so its leading bits serve as bucket IDs without sampling or materialization.
    """
    n_bits = _get_shuffle_partitions(df).bit_length() + 1
    bucketed_df = df.withColumn(BUCKET_COLUMN, F.shiftright(hash_col, 64 - n_bits))
    return _accumulate_across_buckets(
        bucketed_df, [hash_col, key_col], {"position": F.lit(1)}, within
    )


def get_top_k(
    df: DataFrame, order_by: SortOrder, k: int, **measures: Column
) -> DataFrame:
    """Return the first `k` rows by a unique sort key, with a 1-based `priority_no` and each measure's running total."""
    measures = {"priority_no": F.lit(1), **measures}
    if k > MAX_TOP_K:
        return compute_running_totals(df, order_by, measures).rows.where(
            F.col("priority_no") <= k
        )
    window = _cumulative_window(Window.orderBy(*order_by))
    top_k_df = df.orderBy(*order_by).limit(k)
    return top_k_df.withColumns(
        {name: F.sum(measure).over(window) for name, measure in measures.items()}
    )


def compute_quantile_edges(
    df: DataFrame, value_col: str, group_col: str, n_bins: int
) -> dict[str, list[float]]:
    """Compute the exact inner edges of `n_bins` equal-frequency bins per group.

    Edge k is the value at 0-based index floor(k (n - 1) / n_bins) in ascending order. Used as the upper bound of a
    right-closed bin, it splits the rows the same way as the interpolated quantile.
    """
    counts_df = df.groupBy(group_col, value_col).count()
    cumulative_counts = compute_running_totals(
        counts_df, [value_col], {"n_up_to": F.col("count")}, within=[group_col]
    )
    edge_indices = [
        (name, k * (cumulative_counts.total("n_up_to", name) - 1) // n_bins)
        for (name,) in cumulative_counts.grand_totals
        for k in range(1, n_bins)
    ]
    indices_df = create_literal_df(
        df.sparkSession, edge_indices, f"{group_col} string, place bigint"
    )
    edges_df = cumulative_counts.rows.join(F.broadcast(indices_df), group_col).where(
        "place < n_up_to AND place >= n_up_to - count"
    )
    edges = defaultdict(list)
    for name, edge in sorted(edges_df.select(group_col, value_col).collect()):
        edges[name].append(edge)
    return dict(edges)


def compute_centred_ranks(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's rank minus the mean rank per unique `key_col`; ties get their average rank.

    Ranks are computed per distinct value and joined back, so `df` is read several times. Common values would
    skew that join, but their number is bounded, so they use a broadcast join instead.
    """
    join_keys = ["measure", "value"]
    unpivoted_df = df.select(
        key_col, unpivot_columns({name: F.col(name) for name in columns}, *join_keys)
    )
    cumulative_counts = compute_running_totals(
        unpivoted_df.groupBy(*join_keys).count(),
        ["value"],
        {"n_up_to": F.col("count")},
        within=["measure"],
    )
    n_rows = cumulative_counts.total("n_up_to", columns[0])
    ranks_df = cumulative_counts.rows.withColumn(
        "rank", F.col("n_up_to") - (F.col("count") + n_rows) / 2
    )
    common_ranks_df = F.broadcast(
        ranks_df.where(F.col("count") >= n_rows / _MAX_COMMON_VALUES).select(
            *join_keys, "rank"
        )
    )
    rare_values_df = unpivoted_df.join(common_ranks_df, join_keys, "left_anti").join(
        ranks_df.select(*join_keys, "rank"), join_keys
    )
    return (
        unpivoted_df.join(common_ranks_df, join_keys)
        .unionByName(rare_values_df)
        .groupBy(key_col)
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, F.col("rank"))).alias(name)
                for name in columns
            )
        )
    )


def _accumulate_across_buckets(
    bucketed_df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    within: Sequence[str],
) -> RunningTotals:
    spark = bucketed_df.sparkSession
    bucket_keys = [*within, BUCKET_COLUMN]
    sum_exprs = (F.sum(measure).alias(f"_{name}") for name, measure in measures.items())
    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        *sum_exprs, F.count("*").alias("_n_rows")
    )
    bucket_totals = sorted(bucket_totals_df.collect())
    n_rows = sum(row["_n_rows"] for row in bucket_totals)
    n_partitions = choose_num_partitions(spark, n_rows, _MIN_ROWS_PER_TASK)

    # Offset each bucket by its group's preceding totals, and assign it a partition so that row counts are balanced.
    offsets = []
    grand_totals = {}
    n_preceding_rows = 0
    for row in bucket_totals:
        group_totals = grand_totals.setdefault(
            row[: len(within)], dict.fromkeys(measures, 0)
        )
        partition_id = n_partitions * (n_preceding_rows + row["_n_rows"] // 2) // n_rows
        offsets.append((*row[: len(bucket_keys)], *group_totals.values(), partition_id))
        n_preceding_rows += row["_n_rows"]
        for name in measures:
            group_totals[name] += row[f"_{name}"]
    offsets_df = create_literal_df(
        spark, offsets, bucket_totals_df.schema[:-1].add("_task", "integer")
    )

    bucket_window = _cumulative_window(
        Window.partitionBy("_task", *bucket_keys).orderBy(*order_by)
    )
    running_totals = (
        (F.col(f"_{name}") + F.sum(measure).over(bucket_window)).alias(name)
        for name, measure in measures.items()
    )
    repartitioned_df = bucketed_df.join(
        F.broadcast(offsets_df), bucket_keys
    ).repartitionById(n_partitions, "_task")
    return RunningTotals(
        repartitioned_df.select(
            *bucketed_df.drop(BUCKET_COLUMN).columns, *running_totals
        ),
        grand_totals,
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
