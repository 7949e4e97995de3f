from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from holdfast.operators import cleaning
from holdfast.settings import CleaningSettings
from tests.support import make_order_line, make_order_lines_df


def collect_invoices(lines_df):
    return sorted((row.invoice for row in lines_df.collect()), key=str)


def test_deduplication_removes_only_exact_duplicates(spark):
    lines_df = make_order_lines_df(
        spark,
        make_order_line("1"),
        make_order_line("1"),
        make_order_line("2", country=None),
        make_order_line("2", country=None),
        make_order_line("2", country=""),
        make_order_line("3"),
    )
    assert collect_invoices(cleaning.distinct_lines(lines_df)) == ["1", "2", "2", "3"]
    assert sorted(
        row.n_copies for row in cleaning.deduplicate_with_counts(lines_df).collect()
    ) == [1, 1, 2, 2]


def test_cancellation_split_is_disjoint_and_complete(spark):
    lines_df = make_order_lines_df(
        spark,
        *map(make_order_line, ["500", "C501", "c502", " C503", "", None]),
        make_order_line("C504", customer_id=None),
    )
    assert collect_invoices(cleaning.get_cancellation_lines(lines_df)) == [
        "C501",
        "C504",
    ]
    assert collect_invoices(
        cleaning.apply_cleaning_through("cancellations", lines_df, CleaningSettings())
    ) == ["", " C503", "500", None, "c502"]


def test_clean_lines_keeps_only_product_sales_to_known_customers(spark):
    valid_cases = [
        {"stock_code": code} for code in ("post", "POST ", "xgift_0001", None)
    ] + [{"invoice_date": None}]
    invalid_cases = [
        {"stock_code": code} for code in ("POST", "m", "BANK CHARGES", "GiFt_0001_20")
    ]
    invalid_cases += [
        {"price": price} for price in (0.0, -1.0, math.nan, math.inf, None)
    ]
    invalid_cases += [{"quantity": 0}, {"quantity": None}, {"customer_id": None}]
    lines_df = make_order_lines_df(
        spark,
        *(make_order_line("keep", **overrides) for overrides in valid_cases),
        *(make_order_line("drop", **overrides) for overrides in invalid_cases),
    )
    assert collect_invoices(cleaning.clean_lines(lines_df, CleaningSettings())) == [
        "keep"
    ] * len(valid_cases)


@pytest.mark.parametrize(
    ("rules", "left"),
    [
        (CleaningSettings(("it's",), r"fee\d|x\\y"), ["POST"]),
        (CleaningSettings((), ""), ["FEE1", "POST", "it's", "x\\y"]),
    ],
)
def test_non_product_codes_are_configurable(spark, rules, left):
    lines_df = make_order_lines_df(
        spark,
        *(
            make_order_line(code, stock_code=code)
            for code in ("POST", "it's", "FEE1", "x\\y")
        ),
    )
    assert collect_invoices(cleaning.clean_lines(lines_df, rules)) == left


def test_transaction_uses_earliest_timestamp_and_country(spark):
    lines_df = make_order_lines_df(
        spark,
        make_order_line("9", "2011-01-01 09:00", country=None, quantity=2),
        make_order_line("9", "2011-01-01 10:00", country="North", stock_code="B2"),
        make_order_line("9", "2011-01-01 10:00", country="East", stock_code=None),
        make_order_line("9", None, country="Abroad"),
        make_order_line("9", None, customer_id=2, country=None),
        make_order_line(None),
    )
    assert sorted(
        map(
            tuple,
            cleaning.build_transactions(
                cleaning.clean_lines(lines_df, CleaningSettings())
            ).collect(),
        )
    ) == [
        (1, "9", datetime(2011, 1, 1, 9), 50.0, 5, 2, "East"),
        (2, "9", None, 10.0, 1, 1, None),
    ]


def test_audit_attributes_removed_line_to_first_matching_step(spark):
    invalid_fields = {"customer_id": None, "stock_code": "POST", "price": 0.0}
    lines_df = make_order_lines_df(
        spark,
        make_order_line("C1", **invalid_fields),
        make_order_line("C1", **invalid_fields),
        make_order_line("2", **invalid_fields),
        make_order_line("3"),
    )
    for clean_df in (None, cleaning.clean_lines(lines_df, CleaningSettings())):
        audit_rows = cleaning.cleaning_audit(
            lines_df, CleaningSettings(), clean_df
        ).collect()
        assert [row.rows_removed for row in audit_rows] == [1, 1, 1, 0, 0]
        assert [row.too_few_duplicates for row in audit_rows] == [
            True,
            False,
            False,
            False,
            False,
        ]
