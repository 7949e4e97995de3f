"""Tests for reading order lines and extracts. All CSV data, valid or malformed, is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import NumberFormatException

from holdfast.errors import InputError
from holdfast.sources import extracts, inbox, tables
from holdfast.sources.schemas import ORDER_LINE_SCHEMA, RAW_HEADERS
from tests.awkward_data import HEADER
from tests.support import make_order_line, make_order_lines_df

TYPED_ROW = ("0017", "007", "LAMP", 2, datetime(2011, 1, 2, 3, 4, 5), 1.5, 12, "Home")


@pytest.fixture(scope="module")
def checked_files(spark, awkward_dir):
    return extracts.check_headers(
        tables.read_table(spark, awkward_dir, "extract_files")
    )


def test_unions_csv_and_parquet_sheets_with_standard_column_names(spark, tmp_path):
    csv_path = tmp_path / "year_1.csv"
    parquet_path = str(tmp_path / "year_2")
    csv_path.write_text(
        f'Till,{HEADER}\nT1,0017,007,"a ""b""\nc",2,2011-01-02 03:04:05,1.5,12.0,Home\nT1,C1,,,,,,,\n'
    )
    make_order_lines_df(spark, make_order_line(), make_order_line()).withColumnsRenamed(
        RAW_HEADERS
    ).write.parquet(parquet_path)
    combined_df = tables.read_order_lines(spark, [str(csv_path), parquet_path])
    assert dict(combined_df.dtypes) == ORDER_LINE_SCHEMA
    expected = [
        (*TYPED_ROW[:2], 'a "b"\nc', *TYPED_ROW[3:]),
        ("C1", *[None] * 7),
        make_order_line(),
        make_order_line(),
    ]
    assert Counter(map(tuple, combined_df.collect())) == Counter(expected)


def test_reads_playbook_from_csv(spark, tmp_path):
    (tmp_path / "playbook.csv").write_text(
        'recommended_action,risk_tercile,clv_tercile\n"Call, then write",Low,High\n'
    )
    playbook_df = tables.read_with_schema(
        spark, str(tmp_path / "playbook.csv"), "retention_playbook"
    )
    assert playbook_df.collect() == [("High", "Low", "Call, then write")]


def test_malformed_sheet_value_raises(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        f"{HEADER}\n1,A,LAMP,two,2011-01-02 03:04:05,1.5,12,Home\n"
    )
    with pytest.raises(NumberFormatException):
        tables.read_order_lines(spark, [str(tmp_path / "sheet.csv")]).collect()


def test_missing_inputs_and_columns_raise_descriptive_errors(spark, tmp_path):
    make_order_lines_df(spark, make_order_line()).drop(
        "price", "country"
    ).write.parquet(str(tmp_path / "order_lines.parquet"))
    with pytest.raises(InputError, match="lacks required columns: price, country$"):
        tables.read_order_lines(spark, [str(tmp_path / "order_lines.parquet")])
    with pytest.raises(InputError, match="price, country, sheet_name, loaded_at"):
        tables.stream_table(spark, str(tmp_path), "order_lines")
    with pytest.raises(InputError, match="input not found: .*extract_files.parquet"):
        tables.read_table(spark, str(tmp_path), "extract_files")
    with pytest.raises(InputError, match="input not found"):
        inbox.read_extract_folder(spark, str(tmp_path / "nowhere"))


def test_headers_must_match_exactly_but_in_any_order(checked_files):
    actual = (
        checked_files.orderBy("file_name")
        .select("accepted", "missing_columns", "n_extra_columns")
        .collect()
    )
    all_columns = ",".join(ORDER_LINE_SCHEMA)
    assert list(map(tuple, actual))[:8] == [
        (False, all_columns, 0),
        (False, all_columns, 0),
        (True, "", 0),
        (False, "country", 1),
        (False, all_columns, 8),
        (False, "price", 1),
        (True, "", 0),
        (True, "", 3),
    ]


def test_each_data_line_is_loaded_or_quarantined_with_reason(checked_files):
    parsed_df = extracts.parse_lines(
        checked_files.where("file_name IN ('branch_6.csv', 'branch_7.csv')")
    )
    parsed_df = parsed_df.orderBy("file_name", "line_no")
    assert [
        tuple(row[1:]) for row in extracts.get_valid_lines(parsed_df).collect()
    ] == [
        TYPED_ROW,
        TYPED_ROW,
        (*TYPED_ROW[:7], "Home\r"),
        ("1", "2", 'say "hi" \\', 0, None, None, None, "A, B"),
        (None,) * 8,
    ]
    assert [
        (row.line_no, row.reason)
        for row in extracts.get_quarantined_lines(parsed_df).collect()
    ] == [
        (5, "invalid quantity"),
        (6, "wrong field count"),
        (7, "wrong field count"),
        (8, "wrong field count"),
    ]


def test_rejects_values_in_unsupported_formats(checked_files):
    parsed_rows = extracts.parse_lines(
        checked_files.where("file_name = 'branch_8.csv'")
    ).collect()
    expected_counts = {
        "broken quoting": 4,
        "invalid quantity": 7,
        "invalid price": 4,
        "invalid invoice_date": 8,
        None: 7,
    }
    assert Counter(row.reason for row in parsed_rows) == expected_counts
    assert {row.description for row in parsed_rows if not row.reason} == {
        "LAMP",
        '"',
        'x",' * 9000,
    }
