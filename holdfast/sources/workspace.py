"""Versioned storage for a run's tables, CSV reports and models.

Every write goes to a new `version=N` directory and is committed by writing its manifest last.
An interrupted job leaves the previous version current, readers never see partial data, and nothing is
deleted or overwritten in place. Only one job at a time may write to a workspace.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.errors import InputError
from holdfast.runtime import create_literal_df, new_scratch_path
from holdfast.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_manifest.json"
_VERSION = "version"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class VersionedOutput:
    """A named output stored as numbered versions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._folder = HadoopDirectory(spark, root)
        self._seen = 0

    def manifest(self) -> dict[str, Any]:
        """Return the manifest of the latest committed version, or an empty dict if there is none."""
        for version in range(self._newest_started(), 0, -1):
            if self._is_done(version):
                return self._folder.read_json(f"{_VERSION}={version}/{_MANIFEST_FILE}")
        return {}

    def required_manifest(self) -> dict[str, Any]:
        """Return the latest manifest, raising `InputError` if no version has been committed."""
        manifest = self.manifest()
        if not manifest:
            raise InputError(f"nothing finished is stored at {self.root}")
        return manifest

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed, in which case a replay must be skipped."""
        return self.manifest().get("batch_no", -1) >= batch_id

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self.manifest().get(_VERSION, 0)

    def path(self) -> str:
        """Return the directory of the latest committed version."""
        return self._path_of(self.required_manifest()[_VERSION])

    def publish(
        self,
        write_fn: Callable[[str], dict[str, Any] | None] | None = None,
        **metadata: Any,
    ) -> None:
        """Write a new version with `write_fn`, then commit a manifest with `metadata` and any entries it returns."""
        version = self._newest_started() + 1
        if write_fn:
            metadata |= write_fn(self._path_of(version)) or {}
            log.info("wrote %s", self._path_of(version))
        self._folder.write_json(
            f"{_VERSION}={version}/{_MANIFEST_FILE}", {_VERSION: version, **metadata}
        )

    def _newest_started(self) -> int:
        """Return the highest version number, committed or not.

        A stream adds a version per batch, so the directory is listed once and then only probed for new versions.
        """
        prefix = f"{_VERSION}="
        latest_version = self._seen or max(
            map(int, self._folder.names_after(prefix)), default=0
        )
        while self._folder.holds(f"{prefix}{latest_version + 1}"):
            latest_version += 1
        self._seen = latest_version
        return latest_version

    def _path_of(self, version: int) -> str:
        return f"{self.root}/{_VERSION}={version}"

    def _is_done(self, version: int) -> bool:
        return self._folder.holds(f"{_VERSION}={version}/{_MANIFEST_FILE}")

    def _read_parquet(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.required_manifest()["schema"])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )


class CsvReport(VersionedOutput):
    """A CSV report with a header. Nulls are written as empty fields."""

    def write(
        self, summary_df: DataFrame, *order_by: Column | str, hide: Sequence[str] = ()
    ) -> DataFrame:
        """Log a summary and replace the report with a single sorted file.

        The summary is collected to the driver, so its size must not grow with the data. Columns in `hide` are used
        only for sorting. Returns the collected rows as a DataFrame to avoid recomputation.
        """
        if order_by:
            summary_df = summary_df.repartition(1).sortWithinPartitions(*order_by)
        report_df = summary_df.drop(*hide)
        rows = report_df.collect()
        preview = pd.DataFrame(rows, columns=report_df.columns).to_string(
            index=False, max_rows=40, na_rep=""
        )
        log.info("%s\n%s", self.root.rpartition("/")[2], preview)
        materialized_df = create_literal_df(self.spark, rows, report_df.schema)
        self.write_parts(materialized_df.coalesce(1))
        return materialized_df

    def write_parts(self, rows: DataFrame) -> None:
        """Replace the report with one part file per task. Suitable for reports of any size."""
        self.publish(
            rows.write.options(**_CSV_OPTIONS).csv, schema=rows.schema.jsonValue()
        )

    def read(self) -> DataFrame:
        """Read the current report with its original schema."""
        schema = StructType.fromJson(self.required_manifest()["schema"])
        return (
            self.spark.read.options(multiLine=True, **_CSV_OPTIONS)
            .schema(schema)
            .csv(self.path())
        )


class SnapshotTable(VersionedOutput):
    """A Parquet table where each version is a full snapshot."""

    def replace(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Replace the table with `rows` and return the stored snapshot."""
        self.publish(rows.write.parquet, schema=rows.schema.jsonValue(), **metadata)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read_parquet([self.path()])


class PartitionSpec(NamedTuple):
    """Hive-style `name=value` partitioning on a non-null integer. Files are sorted by `order` for data skipping."""

    name: str
    value: Column
    order: str

    def write(self, rows: DataFrame, path: str, rebalance: bool = True) -> None:
        """Write partitioned Parquet. Rebalancing gives small partitions one file and splits large ones across tasks."""
        keyed_df = rows.withColumn(self.name, self.value)
        output_df = keyed_df.hint("rebalance", self.name) if rebalance else keyed_df
        output_df.sortWithinPartitions(self.name, self.order).write.partitionBy(
            self.name
        ).parquet(path)


class AppendOnlyTable(VersionedOutput):
    """An append-only Parquet table. Each batch is a version, and the table is the union of all committed versions."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: PartitionSpec | None = None
    ) -> None:
        super().__init__(spark, root)
        self._partition_by = partition_by

    def append(self, rows: DataFrame, rebalance: bool = True, **metadata: Any) -> None:
        """Append `rows` atomically. `rebalance` is unnecessary if they are already range-partitioned to match the table."""
        partition_spec = self._partition_by
        write_fn = (
            partial(partition_spec.write, rows, rebalance=rebalance)
            if partition_spec
            else rows.write.parquet
        )
        self.publish(write_fn, schema=rows.schema.jsonValue(), **metadata)

    def read(
        self,
        partitions: Iterable[int] | None = None,
        after: int = 0,
        up_to: float = math.inf,
    ) -> DataFrame:
        """Read the partitions and versions selected by `folders`."""
        return self._read_parquet(self.folders(partitions, after, up_to))

    def folders(
        self,
        partitions: Iterable[int] | None = None,
        after: int = 0,
        up_to: float = math.inf,
    ) -> list[str]:
        """List the directories for `partitions` (default: all) in committed versions where `after < version <= up_to`."""
        pattern = f"{_VERSION}=*"
        if self._partition_by:
            partition_glob = (
                "*"
                if partitions is None
                else f"{{{','.join(map(str, set(partitions)))}}}"
            )
            pattern += f"/{self._partition_by.name}={partition_glob}"
        version_by_path = {
            path: int(path.split("/")[0].removeprefix(f"{_VERSION}="))
            for path in self._folder.glob(pattern)
        }
        selected_versions = {
            version
            for version in set(version_by_path.values())
            if after < version <= up_to and self._is_done(version)
        }
        return [
            f"{self.root}/{path}"
            for path, version in version_by_path.items()
            if version in selected_versions
        ]


class PartitionedTable(VersionedOutput):
    """A Parquet table where each version replaces whole partitions and leaves the others untouched."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: PartitionSpec
    ) -> None:
        super().__init__(spark, root)
        self._partition_by = partition_by

    def replace(
        self, rows: DataFrame, partitions: set[int] | None = None, **metadata: Any
    ) -> None:
        """Replace the given `partitions` (default: the whole table) with `rows`."""
        current_versions = {} if partitions is None else self.partition_versions()
        retained_versions = {
            value: version
            for value, version in current_versions.items()
            if int(value) not in partitions
        }
        version = self._newest_started() + 1

        def write_partitions(path: str) -> dict[str, Any]:
            self._partition_by.write(rows, path)
            written_versions = dict.fromkeys(
                HadoopDirectory(self.spark, path).names_after(
                    f"{self._partition_by.name}="
                ),
                version,
            )
            if conflicting_partitions := sorted(
                written_versions.keys() & retained_versions.keys()
            ):
                raise ValueError(
                    f"rows fell into the partitions {conflicting_partitions} of {self.root}, which were to be kept"
                )
            return {"partitions": retained_versions | written_versions}

        self.publish(write_partitions, schema=rows.schema.jsonValue(), **metadata)

    def read(self, partitions: set[int] | None = None) -> DataFrame:
        """Read the given `partitions` (default: all), each from its latest version."""
        partition_column = self._partition_by.name
        current_versions = self.partition_versions()
        selected_partitions = (
            value
            for value in current_versions
            if partitions is None or int(value) in partitions
        )
        return self._read_parquet(
            [
                f"{self._path_of(current_versions[value])}/{partition_column}={value}"
                for value in selected_partitions
            ]
        )

    def partition_versions(self) -> dict[str, int]:
        """Map each non-empty partition to the version that last wrote it."""
        return self.manifest().get("partitions", {})


class Workspace:
    """The root directory for all outputs of a batch run or stream."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """If `root` is omitted, use a new directory under `spark.checkpoint.dir`."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/tables/{name}")

    def batch_table(
        self, name: str, partition_by: PartitionSpec | None = None
    ) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.root}/tables/{name}", partition_by)

    def partitioned_table(
        self, name: str, partition_by: PartitionSpec
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/tables/{name}", partition_by)

    def report(self, name: str) -> CsvReport:
        return CsvReport(self.spark, f"{self.root}/reports/{name}")

    def model(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root}/models/{name}")

    def stage_record(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root}/stages/{name}")

    def journal(self, name: str) -> str:
        return f"{self.root}/journals/{name}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"
