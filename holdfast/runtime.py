"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import SettingsError

_MAX_ROWS_PER_TASK = 1_000_000

# A high-cardinality aggregation holds nearly all its rows in memory; this many order lines take a few hundred MB.
MAX_GROUPED_ROWS = 500_000

# An aggregation task may exceed MAX_GROUPED_ROWS by this factor if that avoids map-side shuffle buffering.
_MAX_STRETCH = 4

# Rows sampled per full task, and the sample count that marks a hot key (about a quarter of a task's rows).
_SAMPLED_PER_TASK = 100
_SAMPLED_IF_CROWDED = 25

_folder_lock = threading.Lock()


def session_builder(app_name: str = "holdfast") -> SparkSession.Builder:
    """Return a builder with the recommended config; the caller or spark-submit sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Each stage allocates a full block to broadcast its task binary; tree training runs thousands of stages.
            "spark.broadcast.blockSize": "256k",
            "spark.checkpoint.compress": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        }
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch outputs, which every executor must be able to access.

    Uses `spark.checkpoint.dir`. Only a local session may leave it unset, in which case a temporary
    directory is created and removed at process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="holdfast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/holdfast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores before expensive per-row work.

    A table that already has enough partitions is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def choose_num_partitions(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Choose a partition count for CPU-bound work.

    Uses one partition per `min_rows` rows up to the core count, but always at least two, and enough to stay within
    `_MAX_ROWS_PER_TASK`.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        2, min(n_cores, n_rows // min_rows), math.ceil(n_rows / _MAX_ROWS_PER_TASK)
    )


def count_and_find_hot_keys(rows: DataFrame, key: Column) -> tuple[int, list[Any]]:
    """Return the exact row count and the hot keys, computed in a single pass.

    A hot key is a value of `key` whose rows would fill much of an aggregation task; there are at most about four per
    task. They are detected by sampling, so use them only to mitigate skew.
    """
    sampled_key = F.when(F.rand(0) < _SAMPLED_PER_TASK / MAX_GROUPED_ROWS, key)
    key_counts = rows.select(sampled_key.alias("key")).groupBy("key").count()
    hot_keys_expr = F.collect_list(
        F.when(F.col("count") >= _SAMPLED_IF_CROWDED, F.col("key"))
    )
    ((n_rows, hot_keys),) = key_counts.agg(F.sum("count"), hot_keys_expr).collect()
    return n_rows or 0, hot_keys


def dealt_by(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition up to `n_rows` rows by `keys` into partitions of about `MAX_GROUPED_ROWS` rows.

    An aggregation whose grouping keys include `keys` then needs no further shuffle, and its memory use is independent
    of input file size and the session's shuffle partitions. Input that fits in one task is not repartitioned.
    """
    return (
        rows.repartition(_grouping_tasks(rows, n_rows), *keys)
        if n_rows > MAX_GROUPED_ROWS
        else rows
    )


def repartition_by_key_range(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Like `dealt_by`, but range-partition so that partial aggregation on the leading keys also reduces shuffle size.

    A large group of the leading keys is split across partitions. Spark scans `rows` twice, so materialize it first.
    """
    return (
        rows.repartitionByRange(_grouping_tasks(rows, n_rows), *keys)
        if n_rows > MAX_GROUPED_ROWS
        else rows
    )


def _grouping_tasks(rows: DataFrame, n_rows: int) -> int:
    """Return the task count for `MAX_GROUPED_ROWS` rows each, capped at the shuffle bypass threshold where feasible.

    Above that threshold, each map task buffers all its rows in memory to sort them by partition. One split of highly
    compressed Parquet can then take gigabytes, and any rows that spill are written to disk twice.
    """
    sc = rows.sparkSession.sparkContext
    n_cores = sc.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / (n_cores * MAX_GROUPED_ROWS))
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        n_cores <= bypass_threshold
        and n_rows <= bypass_threshold * _MAX_STRETCH * MAX_GROUPED_ROWS
    ):
        return min(n_tasks, bypass_threshold)
    return n_tasks


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that the optimizer knows its size and no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    with ThreadPoolExecutor(max_workers=at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
