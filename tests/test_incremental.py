"""Tests that incremental merges and streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

import pytest

from holdfast.plans import incremental
from holdfast.queries import histories_sql, inputs_sql, loading_sql, streams_sql
from holdfast.queries.inputs import STORED_MODEL
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table, stream_table
from holdfast.sources.workspace import VersionedOutput
from holdfast.streaming import jobs
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    make_order_line,
    make_order_lines_df,
    write_table,
)


@contextmanager
def fail_before_commit(table: str):
    """Inject and expect a failure after `table`'s data files are written but before its manifest is committed."""
    original_publish = VersionedOutput.publish

    def publish_or_fail(output, write=None, **kwargs):
        def write_then_fail(path):
            write(path)
            raise RuntimeError("stopped on purpose")

        original_publish(
            output,
            write_then_fail if output.root.endswith(f"/{table}") else write,
            **kwargs,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedOutput, "publish", publish_or_fail)
        yield


def run_stream_with_restart(spark, data_dir, table_name, rows, start_query, stop_at):
    """Stream the rows in three micro-batches, failing the second before `stop_at` commits and then restarting."""

    def run_stream():
        jobs.run_available_now(
            start_query(
                stream_table(spark, str(data_dir), table_name, max_files_per_batch=1)
            )
        )

    write_table(data_dir, table_name, rows[0::3], part=0)
    run_stream()
    write_table(data_dir, table_name, rows[1::3], part=1)
    write_table(data_dir, table_name, rows[2::3], part=2)
    with fail_before_commit(stop_at):
        run_stream()
    run_stream()


@contextmanager
def corrupt_files(files):
    """Temporarily corrupt the files so that any job reading them fails, and yield the affected table names."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in original_contents:
        file.write_bytes(b"x" * 100)
    yield {file.parents[2].name for file in original_contents}
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_merge_rewrites_only_affected_month_partitions(spark, workspace):
    transactions = incremental.TransactionTable(workspace, DEFAULTS.cleaning)
    transactions.merge(
        make_order_lines_df(
            spark,
            make_order_line("1"),
            make_order_line("2", "2011-02-01"),
            make_order_line("3", None),
            make_order_line("4", None),
        ),
        1,
    )
    backdated_line = make_order_line("2", "2009-12-31", stock_code="B2", country="Away")
    late_lines_df = make_order_lines_df(
        spark, make_order_line("1"), backdated_line, make_order_line("3", "2011-03-01")
    )
    transactions.merge(late_lines_df, 2)
    transactions.merge(late_lines_df, 3)
    assert transactions.table.partition_versions() == {
        "201101": 1,
        "200912": 2,
        "201103": 2,
        "0": 2,
    }
    _, updated_row, *other_rows = transactions.read().orderBy("invoice").collect()
    assert (updated_row.invoice_date.year, *updated_row[3:]) == (
        2009,
        20.0,
        2,
        2,
        "Away",
        1,
        2,
    )
    assert [(row.invoice, row.revenue) for row in other_rows] == [
        ("3", 20.0),
        ("4", 10.0),
    ]


def test_deduplication_reads_only_month_partitions_in_batch(spark, workspace, tmp_path):
    line_table = incremental.OrderLineTable(workspace, "lines")
    line_table.add(
        make_order_lines_df(
            spark,
            make_order_line(when="2010-01-05"),
            make_order_line(when="2010-02-05"),
            make_order_line(when=None),
        )
    )
    with corrupt_files(tmp_path.rglob("month=201001/*.parquet")) as corrupted_tables:
        line_table.add(
            make_order_lines_df(
                spark,
                make_order_line(when="2010-02-05"),
                make_order_line(when="2010-02-06"),
                make_order_line(when=None),
            )
        )
    assert corrupted_tables == {"lines"} and [
        row.invoice_date.day for row in line_table.table.read(after=1).collect()
    ] == [6]


def test_large_daily_batch_prunes_unaffected_partitions(spark, workspace, tmp_path):
    summaries = incremental.CustomerSummaryTable(workspace, DEFAULTS)
    customers = incremental.CustomerActivityTable(
        workspace, DEFAULTS, STORED_MODEL.purchases, date(2011, 12, 9)
    )

    def make_invoices(first_invoice_no, day, **overrides):
        return [
            make_order_line(
                str(invoice_no), day, customer_id=invoice_no % 500, **overrides
            )
            for invoice_no in range(first_invoice_no, first_invoice_no + 2000)
        ]

    def merge(*lines):
        summaries.transactions.merge(make_order_lines_df(spark, *lines), 1)
        customers.merge(make_order_lines_df(spark, *lines))

    lapsed_customer_line = make_order_line(
        "9000", "2010-01-04", customer_id=incremental.IDS_PER_RANGE
    )
    merge(
        lapsed_customer_line,
        *make_invoices(10_000, "2010-01-05"),
        *make_invoices(12_000, "2010-02-05"),
    )
    summaries.roll_forward(date(2010, 2, 6))
    with corrupt_files(
        [
            *tmp_path.rglob("month=201001/*.parquet"),
            *tmp_path.rglob("id_range=1/*.parquet"),
        ]
    ) as corrupted_tables:
        merge(*make_invoices(13_000, "2010-02-06", price=5.0))
    assert corrupted_tables > {
        "delivered_lines",
        "merged_transactions",
        "customer_activity_days",
        "customer_activity",
    }
    with corrupt_files(tmp_path.rglob("merged_transactions/*/month=201001/*.parquet")):
        updated_summaries_df = summaries.roll_forward(date(2010, 2, 7))

    assert dict(summaries.transactions.read().groupBy("revenue").count().collect()) == {
        10: 3001,
        15: 1000,
        5: 1000,
    }
    for df in (updated_summaries_df, customers.read()):
        rfm_counts_df = df.groupBy("frequency", "recency", "monetary_value").count()
        assert sorted(rfm_counts_df.collect()) == [(0, 0, 0, 1), (2, 32, 30, 500)]


def test_late_arriving_line_can_remove_last_purchase_day(spark, workspace):
    summaries = incremental.CustomerSummaryTable(workspace, DEFAULTS)
    summaries.transactions.merge(
        make_order_lines_df(
            spark,
            make_order_line("1", "2011-02-01"),
            make_order_line("2", "2011-03-01"),
        ),
        1,
    )
    assert summaries.roll_forward(date(2011, 5, 1)).first()[1:5] == (1, 28, 89, 10.0)
    summaries.transactions.merge(
        make_order_lines_df(spark, make_order_line("2", "2011-01-31")), 2
    )
    with fail_before_commit("customer_summaries"):
        summaries.roll_forward(date(2011, 5, 1))
    assert summaries.roll_forward(date(2011, 5, 2)).first()[1:5] == (1, 1, 91, 10.0)


@pytest.mark.parametrize(
    ("stop_at", "max_broadcast"),
    [("delivered_lines", 10**6), ("merged_transactions", 0)],
)
def test_failed_merge_completes_on_retry(
    spark, workspace, awkward_dir, many_slices, monkeypatch, stop_at, max_broadcast
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", max_broadcast)
    lines_df = read_table(spark, awkward_dir, "order_lines")
    first_batch_df, second_batch_df, third_batch_df = incremental.split_into_batches(
        lines_df, [date(2010, 12, 10), date(2011, 6, 10)]
    )
    transactions = incremental.TransactionTable(workspace, DEFAULTS.cleaning)
    transactions.merge(first_batch_df, 1)
    with fail_before_commit(stop_at):
        transactions.merge(second_batch_df, 2)
    transactions.merge(second_batch_df, 2)
    transactions.merge(third_batch_df, 3)
    assert_matches_sql(
        transactions.read(), loading_sql.TRANSACTIONS_UPSERT, awkward_dir
    )


def test_summaries_update_when_cutoff_changes_without_new_data(
    spark, workspace, awkward_dir
):
    summaries = incremental.CustomerSummaryTable(workspace, DEFAULTS)
    summaries.transactions.merge(read_table(spark, awkward_dir, "order_lines"), 1)
    for other_cutoff in (date(2011, 3, 11), date(2011, 12, 9)):
        summaries.roll_forward(other_cutoff)
        assert_matches_sql(
            summaries.roll_forward(date(2011, 6, 9)),
            histories_sql.RFM_SUMMARY,
            awkward_dir,
        )
    summaries.roll_forward(date(2011, 6, 9))
    assert summaries.table.version() == 4


def test_customer_activity_is_rebuilt_when_cutoff_changes(
    spark, workspace, awkward_dir
):
    lines_df = read_table(spark, awkward_dir, "order_lines")
    for cutoff, batch_df in {
        date(2010, 6, 1): lines_df,
        date(2011, 12, 9): make_order_lines_df(spark),
    }.items():
        customers = incremental.CustomerActivityTable(
            workspace, DEFAULTS, STORED_MODEL.purchases, cutoff
        )
        customers.merge(batch_df)
    assert_matches_sql(customers.read(), streams_sql.STREAM_CUSTOMER_RFM, awkward_dir)


def test_streaming_lines_are_routed_exactly_once(spark, workspace, tmp_path):
    def start_query(lines_df):
        return jobs.route_lines(lines_df, workspace, DEFAULTS.cleaning)

    run_stream_with_restart(
        spark,
        tmp_path,
        "order_lines",
        awkward_data.order_lines(),
        start_query,
        stop_at="streamed_cancellations",
    )
    clean_table, cancellations_table = jobs.get_routed_ledgers(workspace)
    assert_matches_sql(clean_table.read(), inputs_sql.CLEAN_ORDER_LINES, tmp_path)
    assert_matches_sql(
        cancellations_table.read(), loading_sql.SPLIT_CANCELLATIONS, tmp_path
    )


def test_streaming_daily_totals_aggregate_late_lines_by_event_date(
    spark, workspace, tmp_path
):
    totals = incremental.DailyTotalsTable(workspace, DEFAULTS.cleaning)

    def start_query(lines_df):
        return jobs.track_daily_totals(lines_df, workspace, totals)

    run_stream_with_restart(
        spark,
        tmp_path,
        "order_lines",
        awkward_data.order_lines(),
        start_query,
        stop_at="daily_totals",
    )
    assert_matches_sql(
        totals.table.read(), streams_sql.STREAM_DAILY_PURCHASES, tmp_path
    )


@pytest.mark.parametrize("stop_at", ["customer_activity_days", "customer_activity"])
def test_streaming_summaries_update_first_purchase_day_from_late_lines(
    spark, workspace, tmp_path, stop_at
):
    customers = incremental.CustomerActivityTable(
        workspace, DEFAULTS, STORED_MODEL.purchases, date(2011, 12, 9)
    )

    def start_query(lines_df):
        return jobs.track_customers(lines_df, workspace, customers)

    run_stream_with_restart(
        spark, tmp_path, "order_lines", awkward_data.order_lines(), start_query, stop_at
    )
    assert_matches_sql(customers.read(), streams_sql.STREAM_CUSTOMER_RFM, tmp_path)


def test_streaming_shortlist_replaces_entries_with_higher_ranked_customers(
    spark, workspace, tmp_path
):
    write_table(tmp_path, "customer_values", awkward_data.customer_values())

    def start_query(risk_scores_df):
        customer_values_df = read_table(spark, str(tmp_path), "customer_values")
        return jobs.track_shortlist(
            risk_scores_df, customer_values_df, workspace, DEFAULTS.campaign
        )

    run_stream_with_restart(
        spark,
        tmp_path,
        "risk_scores",
        awkward_data.risk_scores(),
        start_query,
        stop_at="shortlist",
    )
    assert_matches_sql(
        workspace.table("shortlist").read(),
        streams_sql.STREAM_BUDGET_SHORTLIST,
        tmp_path,
    )
    assert workspace.table("shortlist").has_batch(2) and not workspace.table(
        "shortlist"
    ).has_batch(3)
