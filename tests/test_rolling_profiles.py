"""Churn features for multiple cut-offs are built in one scan of the order lines and match the per-cut-off results."""

from __future__ import annotations

from datetime import date

import pytest

from holdfast.errors import ValidationError
from holdfast.operators import features, rfm
from holdfast.plans import stages
from holdfast.plans.rescoring import build_profiles_at_cutoff
from holdfast.plans.walk_forward import run_walk_forward
from holdfast.settings import DEFAULTS
from holdfast.sources.workspace import Workspace
from tests.support import (
    make_order_line,
    make_order_lines_df,
    get_physical_plan,
    has_wide_partial_aggregation,
)

CUTOFFS = [date(2011, 3, 11), date(2011, 6, 9)]


@pytest.fixture(scope="module")
def loaded(spark):
    """Load order lines at and just after both cut-offs. The first cut-off also starts the second's trend window."""
    lines_df = make_order_lines_df(
        spark,
        make_order_line("1", "2011-01-01 10:00"),
        make_order_line("1", "2011-04-01 10:00", stock_code="B2", price=3.5),
        make_order_line("2", "2011-03-11 00:00", country="Away", quantity=2),
        make_order_line("3", "2011-03-11 00:01", country="Away", stock_code=None),
        make_order_line("4", "2011-06-09 00:00", country=None),
        make_order_line("5", "2011-06-09 12:00", stock_code="C4"),
        make_order_line("6", None),
        make_order_line(None, "2011-02-01 09:00", stock_code="D5"),
        make_order_line("7", "2011-05-01 09:00", customer_id=2, country=None),
        make_order_line("8", "2011-07-01 09:00", customer_id=3),
        *(
            make_order_line(f"C{month}", f"2011-0{month}-09", quantity=-month)
            for month in range(1, 8)
        ),
    )
    workspace = Workspace(spark)
    stages.run_load_stage(lines_df, workspace, DEFAULTS)
    return workspace


def rolling_profiles(activity):
    snapshots_df = rfm.build_rolling_histories(
        activity.transactions, CUTOFFS, DEFAULTS.windows
    ).drop("churned")
    return features.build_rolling_profiles(
        snapshots_df, activity, CUTOFFS, DEFAULTS.features
    )


def count_line_scans(plans):
    return sum("sum(line_revenue" in plan for plan in plans)


def test_leakage_check_rejects_rows_after_their_cutoff(loaded, monkeypatch):
    activity = stages.read_activity_tables(loaded).as_of(max(CUTOFFS))
    monkeypatch.setattr(features, "up_to", lambda df, _cutoff: df)
    with pytest.raises(
        ValidationError, match="dated after their cut-off: 3 in cancellations"
    ):
        rolling_profiles(activity)


def test_backtest_aggregates_order_lines_once_for_all_cutoffs(
    loaded, workspace, stored_plans
):
    assert (
        run_walk_forward(
            stages.read_activity_tables(loaded), CUTOFFS, workspace, DEFAULTS
        ).count()
        == 3
    )
    assert count_line_scans(stored_plans) == 1


def test_rescoring_profiles_count_products_without_wide_partial_aggregation(
    loaded, small_tasks
):
    profiles_df = build_profiles_at_cutoff(
        stages.read_activity_tables(loaded), DEFAULTS.windows, DEFAULTS.features
    )
    assert (
        features.CUTOFF not in profiles_df.columns
        and not has_wide_partial_aggregation(get_physical_plan(profiles_df))
    )
    actual_df = profiles_df.select("customer_id", "n_distinct_stock_codes", "churned")
    assert sorted(actual_df.collect()) == [(1, 3, 0), (2, 1, 1)]
