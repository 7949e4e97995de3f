from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.operators import cleaning, features, rfm
from holdfast.runtime import create_literal_df
from holdfast.settings import CleaningSettings, FeatureSettings, WindowSettings
from tests.support import make_order_line, make_order_lines_df

CUTOFF = date(2011, 6, 9)


def make_activity(spark, *lines):
    raw_df = make_order_lines_df(spark, *lines)
    clean_df = cleaning.clean_lines(raw_df, CleaningSettings())
    return features.ActivityTables(
        clean_df,
        cleaning.get_cancellation_lines(raw_df),
        cleaning.build_transactions(clean_df),
    )


def collect_features(spark, *lines, markets=("Home",)):
    activity = make_activity(spark, *lines).as_of(CUTOFF)
    customers_df = rfm.build_customer_histories(
        activity.transactions, WindowSettings()
    ).select(*rfm.SUMMARY_COLUMNS, F.lit(1.0).alias("p_alive"))
    features_df = features.join_features(
        customers_df, activity, CUTOFF, markets, FeatureSettings(n_markets=2)
    )
    return {row.customer_id: row for row in features_df.collect()}


def test_leakage_check_accepts_cutoff_and_rejects_later_rows(spark):
    make_activity(
        spark, make_order_line(when="2011-06-01"), make_order_line("2", "2011-06-09")
    ).require_no_leakage(CUTOFF)
    leaky_activity = make_activity(
        spark,
        make_order_line(when="2011-06-01"),
        make_order_line("C2", "2011-06-09 00:01"),
        make_order_line("C3", "2011-06-10"),
    )
    with pytest.raises(
        ValidationError, match="2 in cancellations, the latest at 2011-06-10 00:00:00"
    ):
        leaky_activity.require_no_leakage(CUTOFF)


def test_post_cutoff_lines_do_not_leak_into_features(spark):
    pre_cutoff_lines = [
        make_order_line("1", "2011-01-01"),
        make_order_line("2", "2011-05-01", stock_code="B2"),
        make_order_line("C3", "2011-05-02", quantity=-1),
    ]
    post_cutoff_lines = [
        make_order_line("4", "2011-06-09 12:00", country="Away", stock_code="C4"),
        make_order_line("C5", "2011-07-01", quantity=-9),
    ]
    assert collect_features(spark, *pre_cutoff_lines) == collect_features(
        spark, *pre_cutoff_lines, *post_cutoff_lines
    )


def test_short_histories_use_default_feature_values(spark):
    rows = collect_features(
        spark,
        make_order_line(
            "1", "2011-06-09 00:00", customer_id=1, stock_code=None, country=None
        ),
        make_order_line("2", "2011-02-01", customer_id=2),
        make_order_line("3", "2011-03-01", customer_id=2),
        make_order_line("4", "2011-03-10 12:00", customer_id=3),
    )
    new_customer = rows[1]
    assert (
        new_customer.t,
        new_customer.recency_ratio,
        new_customer.purchase_rate,
        new_customer.std_order_value,
    ) == (0, 0, 0, 0)
    assert (
        new_customer.avg_interpurchase_days,
        new_customer.std_interpurchase_days,
    ) == (-1, -1)
    assert (
        new_customer.n_distinct_stock_codes,
        new_customer.herfindahl_index,
        new_customer.country_other,
    ) == (0, 0, 1)
    assert (
        rows[2].avg_interpurchase_days,
        rows[2].std_interpurchase_days,
        rows[2].revenue_trend_90d,
    ) == (28, -1, 0)
    # A first purchase at noon 91 calendar days before the cutoff gives a tenure of only 90 full days.
    assert rows[3].revenue_trend_90d == 1


def test_refunds_include_fees_and_may_exceed_revenue(spark):
    refunds = [
        make_order_line("C2", quantity=-1),
        make_order_line("C2", quantity=-2, stock_code="POST"),
        make_order_line("C3", quantity=None),
    ]
    (row,) = collect_features(
        spark,
        make_order_line("1"),
        *refunds,
        make_order_line("C4", customer_id=2, quantity=-1),
    ).values()
    assert (row.n_cancelled_orders, row.cancelled_value, row.cancelled_value_share) == (
        2,
        30,
        3,
    )
    assert row.mean_order_value == 10


def test_country_is_one_hot_encoded_using_given_markets(spark):
    lines = [
        make_order_line("1", country="Zed"),
        make_order_line("2", country="Away"),
        make_order_line("3", customer_id=2, country="Home"),
    ]
    rows = collect_features(spark, *lines, markets=["Zed", "Away"])
    assert [
        (row.country_1, row.country_2, row.country_other) for row in (rows[1], rows[2])
    ] == [(0, 1, 0), (0, 0, 1)]


def test_missing_numeric_values_are_counted_and_filled_with_zero(spark):
    rows = [(1, None, float("nan"), True), (2, 3, -1.0, False)]
    df = create_literal_df(spark, rows, "id bigint, a int, b double, c boolean")
    assert features.count_missing(df) == 2
    assert list(map(tuple, features.fill_missing(df).collect())) == [
        (1, 0, 0.0, True),
        (2, 3, -1.0, False),
    ]
