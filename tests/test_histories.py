from __future__ import annotations

from datetime import date, datetime

import pytest

from holdfast.errors import ValidationError
from holdfast.operators import rfm
from holdfast.runtime import create_literal_df
from holdfast.settings import WindowSettings

WINDOWS = WindowSettings(cutoff=date(2011, 4, 1), holdout_end=date(2011, 5, 1))


def purchases(spark, *rows):
    parsed_rows = [
        (customer_id, timestamp and datetime.fromisoformat(timestamp), float(revenue))
        for customer_id, timestamp, revenue in rows
    ]
    return create_literal_df(
        spark,
        parsed_rows,
        "customer_id bigint, invoice_date timestamp_ntz, revenue double",
    )


def collect_summaries(transactions_df):
    rows = (
        rfm.build_customer_histories(transactions_df, WINDOWS)
        .select(*rfm.SUMMARY_COLUMNS, "churned")
        .collect()
    )
    return {row.customer_id: tuple(row[1:]) for row in rows}


def test_rfm_summaries_count_repeat_purchase_days(spark):
    transactions_df = purchases(
        spark,
        (1, "2011-01-01", 50),
        (2, "2011-02-01", 30),
        (2, "2011-02-01 15:00", 20),
        (2, "2011-03-01", 40),
        (3, "2011-01-10", 10),
        (3, "2011-02-10", 20),
        (3, "2011-03-10", 30),
        (3, "2011-04-20", 999),
        (4, "2011-04-15", 5),
        (5, None, 5),
    )
    assert collect_summaries(transactions_df) == {
        1: (0, 0, 90, 0.0, False, 1),
        2: (1, 28, 59, 40.0, True, 1),
        3: (2, 59, 81, 25.0, False, 0),
    }


def test_windows_end_at_midnight_inclusive(spark):
    transactions_df = purchases(
        spark,
        (1, "2011-04-01 00:00", 1),
        (1, "2011-04-01 12:00", 1),
        (2, "2011-04-01 00:00", 1),
        (2, "2011-05-01 00:00", 1),
        (3, "2011-04-01 00:00", 1),
        (3, "2011-05-01 00:00:01", 1),
    )
    summary_at_cutoff = (0, 0, 0, 0.0, True)
    assert collect_summaries(transactions_df) == {
        1: (*summary_at_cutoff, 0),
        2: (*summary_at_cutoff, 0),
        3: (*summary_at_cutoff, 1),
    }


def test_monetary_value_keeps_precision_after_large_first_order(spark):
    assert (
        collect_summaries(
            purchases(spark, (1, "2011-01-01", 1e17), (1, "2011-01-02", 0.01))
        )[1][3]
        == 0.01
    )


def test_empty_holdout_raises_validation_error(spark):
    with pytest.raises(ValidationError, match="2011-04-01 to 2011-05-01"):
        rfm.require_holdout(
            purchases(spark, (1, "2011-04-01", 1), (1, "2011-05-02", 1)), WINDOWS
        )
    rfm.require_holdout(purchases(spark, (1, "2011-05-01", 1)), WINDOWS)


def test_age_validation_error_reports_count_and_lowest_ids(spark):
    schema = "customer_id bigint, recency bigint, t bigint"
    rfm.require_consistent_ages(create_literal_df(spark, [(1, 5, 5)], schema))
    with pytest.raises(ValidationError, match="for 7 customers, such as 7,8,9,10,11$"):
        rfm.require_consistent_ages(
            create_literal_df(
                spark, [(customer_id, 6, 5) for customer_id in range(13, 6, -1)], schema
            )
        )
