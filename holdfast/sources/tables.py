"""Readers that validate required columns up front, since Spark would fill missing columns with nulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import InputError
from holdfast.sources.schemas import (
    ORDER_LINE_SCHEMA,
    RAW_HEADERS,
    REQUIRED_FEATURES,
    TABLE_SCHEMAS,
    to_ddl,
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under `data_dir`, either a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet or CSV data from `path` with the schema declared for `table_name`."""
    schema = TABLE_SCHEMAS[table_name]
    raw_df = _load_path(_create_reader(spark, path), path)
    _require_columns(raw_df.columns, schema, path)
    if _is_csv(path):
        return raw_df.select(
            *(F.col(column).cast(data_type) for column, data_type in schema.items())
        )
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, validating the required columns and keeping any additional ones."""
    features_df = _load_path(spark.read.format("parquet"), path)
    _require_columns(features_df.columns, REQUIRED_FEATURES, path)
    return features_df


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, max_files_per_batch: int = 2000
) -> DataFrame:
    """Read a table from `data_dir` as a Parquet file stream with its declared schema."""
    schema = read_table(spark, data_dir, table_name).schema
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(pattern)
    )


def read_order_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union order-line inputs into the eight typed business columns, without deduplicating.

    Paths ending in `.csv` or `.csv.gz` are read as CSV with a header, all others as Parquet. A malformed value
    fails the read. For untrusted branch files, `holdfast.sources.extracts` quarantines such lines instead.
    """
    if not paths:
        raise InputError("no order-line input was given")
    return reduce(DataFrame.unionByName, (_read_sheet(spark, path) for path in paths))


def normalize_columns(df: DataFrame, source: str = "the sheet") -> DataFrame:
    """Rename and cast the business columns to the order-line schema, dropping all other columns."""
    source_types = dict(df.dtypes)
    columns = []
    for name, header in _resolve_headers(df.columns, source).items():
        column = F.col(f"`{header}`")
        if ORDER_LINE_SCHEMA[name] == "bigint" and source_types[header] == "string":
            # Spreadsheets export integer columns with missing values as floats, e.g. 12345.0.
            column = F.regexp_replace(column, r"\.0$", "")
        columns.append(column.cast(ORDER_LINE_SCHEMA[name]).alias(name))
    return df.select(*columns)


def _read_sheet(spark: SparkSession, path: str) -> DataFrame:
    raw_df = _load_path(_create_reader(spark, path), path)
    if _is_csv(path):
        return normalize_columns(raw_df, path)
    read_schema = {
        header: ORDER_LINE_SCHEMA[name]
        for name, header in _resolve_headers(raw_df.columns, path).items()
    }
    return spark.read.schema(to_ddl(read_schema)).parquet(path).toDF(*ORDER_LINE_SCHEMA)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith((".csv", ".csv.gz"))


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a Parquet or strict CSV reader for `path`.

    Text fields may span lines, so each CSV file is read by a single task. Split large inputs into multiple files.
    """
    if not _is_csv(path):
        return spark.read.format("parquet")
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.format("csv").options(
        header=True, escape='"', multiLine=True, **strict_options
    )


def _resolve_headers(source_columns: Sequence[str], source: str) -> dict[str, str]:
    """Map each business column to the first source column matching its standard name or raw header."""
    headers = {
        name: [header for header in source_columns if header in (name, raw)]
        for name, raw in RAW_HEADERS.items()
    }
    _require_columns(
        [name for name, matches in headers.items() if matches],
        ORDER_LINE_SCHEMA,
        source,
    )
    return {name: matches[0] for name, matches in headers.items()}


def _load_path(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"input not found: {path}") from error
        raise


def _require_columns(
    source_columns: Sequence[str], required_columns: Iterable[str], source: str
) -> None:
    missing_columns = [name for name in required_columns if name not in source_columns]
    if missing_columns:
        raise InputError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )
