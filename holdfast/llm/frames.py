"""Join, aggregation and broadcast helpers that tolerate heavily skewed keys."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.runtime import materialize, new_scratch_path

# Lookup tables up to this size are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 64 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name(prefix: str) -> str:
    """Return a random temporary column name to avoid collisions with input columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name("fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to the single-column `keys_df`, broadcasting it if small enough to avoid a shuffle."""
    (key,) = keys_df.columns
    return rows.join(
        F.broadcast(keys_df) if _fits_broadcast(keys_df, key) else keys_df,
        key,
        "left_semi",
    )


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate identical rows. Unique rows skip the shuffle if the duplicate hashes are small enough to broadcast."""
    key = temp_column_name("key")
    row_hash = F.xxhash64(*rows.columns)
    duplicate_hashes_df = materialize(
        rows.groupBy(row_hash.alias(key)).count().where("count > 1").select(key)
    )
    if not _fits_broadcast(duplicate_hashes_df, key):
        return rows.distinct()
    unique_df, duplicates_df = (
        rows.join(F.broadcast(duplicate_hashes_df), row_hash == F.col(key), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Left-join a materialized `lookup_df` with one row per `key`, overwriting columns with the same names.

    The join is null-safe, and unmatched rows get nulls. A small lookup table is broadcast. Otherwise, each key's rows
    are salted across all tasks by a hash of `salt_by`, and its lookup row is replicated for each salt in use.
    """
    lookup_key = temp_column_name("key")
    salt = temp_column_name("salt")
    lookup_salt = temp_column_name("salt")
    rows = rows.drop(*(name for name in lookup_df.columns if name != key))
    lookup_df = lookup_df.withColumnRenamed(key, lookup_key)
    join_condition = F.col(key).eqNullSafe(F.col(lookup_key))
    if _fits_broadcast(lookup_df, lookup_key):
        return rows.join(F.broadcast(lookup_df), join_condition, "left").drop(
            lookup_key
        )
    salted_df = rows.withColumn(salt, _salt(rows, salt_by))
    replicated_df = (
        salted_df.select(key, F.col(salt).alias(lookup_salt))
        .distinct()
        .join(lookup_df, join_condition)
        .drop(key)
    )
    return salted_df.join(
        replicated_df, join_condition & (F.col(salt) == F.col(lookup_salt)), "left"
    ).drop(lookup_key, salt, lookup_salt)


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: Sequence[str],
    **aggregations: tuple[Callable[[Any], Column], Column | str],
) -> DataFrame:
    """Add aggregates over all rows with the same non-null `key`, each given as (`F.sum`, `F.min` or `F.max`, column).

    Unlike a plain window over `key`, this sends only one partial aggregate per salt to a key's partition. `rows` is
    scanned twice.
    """
    salt = temp_column_name("salt")
    salted_df = rows.withColumn(salt, _salt(rows, salt_by))
    partial_df = salted_df.groupBy(key, salt).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted_df.join(partial_df.withColumns(final_aggs), [key, salt]).drop(salt)


def write_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Write `rows` to shared storage as bucketed Parquet, so that joins and aggregations on `key` avoid a shuffle.

    The write does not shuffle either, so each task should hold few keys. Using several buckets per shuffle partition
    makes hot keys less likely to share a bucket. The table is only registered in the catalog temporarily.
    """
    spark = rows.sparkSession
    table_name = f"holdfast{temp_column_name('buckets')}"
    n_buckets = min(
        4 * get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class pickled by value, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any) -> None:
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def _fits_broadcast(df: DataFrame, key: str) -> bool:
    """Return whether `df` is small enough to broadcast, assuming all columns other than `key` are fixed-width."""
    row_bytes = F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0)) + 8 * (
        len(df.columns) + 1
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _salt(rows: DataFrame, columns: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*columns), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
