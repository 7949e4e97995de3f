"""Parse and validate branch CSV extracts, which may have differing headers and malformed lines.

Spark's CSV reader applies one header to all files and parses broken quoting permissively. This module
maps each file to the declared order-line schema using its own header, and quarantines invalid lines
with a reason instead of repairing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import constant
from holdfast.sources.schemas import ORDER_LINE_SCHEMA, RAW_HEADERS

_LINES_PER_CHUNK = 1000

# Possessive quantifiers avoid backtracking and recursion on long text fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_WELL_FORMED_LINE_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|[^",]*+),)++\z'

# Required format of non-empty fields, by data type.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+(\.0)?\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def check_headers(files_df: DataFrame) -> DataFrame:
    """Check that each file's header contains all business columns and record their positions.

    Adds `accepted`, `missing_columns`, `n_extra_columns`, `n_columns` and `positions`, a struct with
    each business column's 1-based index, or 0 if it is missing.
    """
    header = F.substring_index(_normalize_line_endings(), "\n", 1)
    header_mapping = constant(
        {raw: name for name, raw in RAW_HEADERS.items()}, "map<string, string>"
    )
    column_names = F.transform(
        _split_fields(F.col("header")),
        lambda name: F.coalesce(header_mapping[name], name),
    )
    headers_df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(files_df, header=header), names=column_names
    )

    missing_columns = F.array_except(F.lit(list(ORDER_LINE_SCHEMA)), "names")
    n_columns = F.when(F.col("header") == "", 0).otherwise(F.size("names"))
    return headers_df.select(
        *files_df.columns,
        (F.size(missing_columns) == 0).alias("accepted"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        (n_columns - len(ORDER_LINE_SCHEMA) + F.size(missing_columns)).alias(
            "n_extra_columns"
        ),
        n_columns.alias("n_columns"),
        F.struct(
            *(
                F.array_position("names", name).cast("int").alias(name)
                for name in ORDER_LINE_SCHEMA
            )
        ).alias("positions"),
    )


def parse_lines(checked_files_df: DataFrame) -> DataFrame:
    """Parse the files accepted by `check_headers` into one row per non-empty data line.

    Returns `file_name`, `line_no` and the typed business columns, plus `reason` and `raw_line`, which are
    null unless the line is invalid. Lines are repartitioned in chunks so that a large file is parsed by
    multiple tasks.
    """
    lines_df = (
        checked_files_df.where("accepted")
        .select(
            "file_name",
            "n_columns",
            "positions",
            F.posexplode(_split_lines()).alias("offset", "raw_line"),
        )
        .where("offset > 0 AND raw_line != ''")
        .repartition("file_name", F.expr(f"offset DIV {_LINES_PER_CHUNK}"))
    )
    split_df = _with_columns_evaluated_once(
        lines_df, fields=_split_fields(F.col("raw_line"))
    )
    text_df = _with_columns_evaluated_once(
        split_df,
        **{
            f"{name}_text": F.get("fields", F.col("positions")[name] - 1)
            for name in ORDER_LINE_SCHEMA
        },
    )
    typed_df = _with_columns_evaluated_once(
        text_df,
        **{
            name: _cast_field(F.col(f"{name}_text"), ORDER_LINE_SCHEMA[name])
            for name in ORDER_LINE_SCHEMA
        },
    )

    line = F.col("raw_line")
    reason = F.when(
        line.contains('"')
        & ~F.concat(line, F.lit(",")).rlike(_WELL_FORMED_LINE_PATTERN),
        "broken quoting",
    )
    reason = reason.when(F.size("fields") != F.col("n_columns"), "wrong field count")
    for name in ORDER_LINE_SCHEMA:
        reason = reason.when(
            F.col(name).isNull() & (F.col(f"{name}_text") != ""), f"invalid {name}"
        )
    return typed_df.withColumn("reason", reason).select(
        "file_name",
        (F.col("offset") + 1).alias("line_no"),
        *ORDER_LINE_SCHEMA,
        "reason",
        F.when(F.col("reason").isNotNull(), line).alias("raw_line"),
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines from `parse_lines` with their source file name."""
    return parsed_df.where("reason IS NULL").select("file_name", *ORDER_LINE_SCHEMA)


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines from `parse_lines` with their raw text and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "raw_line"
    )


def build_file_audit(
    checked_files_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count the total, loaded and quarantined data lines for each file."""
    n_data_lines = F.size(F.array_remove(_split_lines(), "")) - (
        F.col("n_columns") > 0
    ).cast("long")
    line_counts_df = checked_files_df.select(
        "file_name",
        "received_at",
        "accepted",
        "missing_columns",
        n_data_lines.alias("n_data_lines"),
    )
    quarantine_counts_df = quarantined_df.groupBy("file_name").agg(
        F.count("*").alias("n_quarantined")
    )
    n_quarantined = F.coalesce("n_quarantined", F.lit(0))
    return line_counts_df.join(quarantine_counts_df, "file_name", "left").select(
        *line_counts_df.columns,
        F.when(F.col("accepted"), F.col("n_data_lines") - n_quarantined)
        .otherwise(0)
        .alias("n_loaded"),
        n_quarantined.alias("n_quarantined"),
    )


def _normalize_line_endings() -> Column:
    return F.replace("csv_text", F.lit("\r\n"), F.lit("\n"))


def _split_lines() -> Column:
    return F.split(_normalize_line_endings(), "\n")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Most lines have no quotes and skip regex extraction."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or malformed."""
    if data_type == "string":
        return F.when(text != "", text)
    normalized_text = F.substring_index(text, ".", 1) if data_type == "bigint" else text
    return F.when(
        text.rlike(_TYPE_PATTERNS[data_type]), normalized_text.try_cast(data_type)
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that filters do not re-evaluate them at each reference."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
