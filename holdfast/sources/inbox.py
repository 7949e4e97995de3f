"""Read branch extracts from the landing directory.

Spark's file readers silently skip empty files and names that start with an underscore or a dot. Every file must be
accounted for, so tasks list and read the directory directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import InputError
from holdfast.runtime import materialize
from holdfast.sources.files import HadoopDirectory

_LISTING_SCHEMA = "file_name string, received_at timestamp_ntz"

# Suffixes of Hadoop checksum files and in-progress copies.
_IGNORED_SUFFIXES = (".crc", "._COPYING_")


def read_extract_folder(
    spark: SparkSession, landing_dir: str, processed_files_df: DataFrame | None = None
) -> DataFrame:
    """Read a directory's top-level files, including hidden ones, as an `extract_files` table with UTC timestamps.

    The directory is listed once, so files that arrive later are picked up by the next run. Files whose `file_name`
    is in `processed_files_df` are not opened.
    """
    if not HadoopDirectory(spark, landing_dir).exists():
        raise InputError(f"input not found: {landing_dir}")
    uri = HadoopDirectory(spark, landing_dir).arrow_uri()

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        entries = fs.get_file_info(FileSelector(path))
        file_entries = [
            entry
            for entry in entries
            if entry.is_file and not entry.base_name.endswith(_IGNORED_SUFFIXES)
        ]
        file_names = pa.array([entry.base_name for entry in file_entries], pa.string())
        modified_times = pa.array(
            [entry.mtime_ns // 1000 for entry in file_entries], pa.timestamp("us")
        )
        yield pa.record_batch({"file_name": file_names, "received_at": modified_times})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, file_name in enumerate(batch["file_name"].to_pylist()):
                with fs.open_input_file(f"{path}/{file_name}") as file:
                    text = file.read().decode(errors="replace")
                yield batch.slice(row_index, 1).append_column(
                    "csv_text", pa.array([text])
                )

    listing_df = materialize(
        spark.range(1, numPartitions=1).mapInArrow(list_files, _LISTING_SCHEMA)
    )
    new_files_df = (
        listing_df
        if processed_files_df is None
        else listing_df.join(
            processed_files_df.select("file_name"), "file_name", "left_anti"
        )
    )
    repartitioned_df = new_files_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned_df.mapInArrow(
        read_files, f"{_LISTING_SCHEMA}, csv_text string"
    )
