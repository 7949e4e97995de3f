"""Tests that large inputs are repartitioned to a bounded partition size before aggregation, without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.operators import cleaning
from holdfast.queries import (
    features,
    features_sql,
    histories,
    histories_sql,
    inputs,
    inputs_sql,
    loading_sql,
    streams,
    streams_sql,
)
from holdfast.settings import DEFAULTS
from holdfast.sources.schemas import ORDER_LINE_SCHEMA
from holdfast.sources.tables import table_path
from tests import awkward_data, test_plans
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    has_wide_partial_aggregation,
)

QUERIES = {
    streams.stream_clean_lines: streams_sql.STREAM_CLEAN_LINES,
    streams.stream_daily_purchases: streams_sql.STREAM_DAILY_PURCHASES,
    histories.rfm_roll_forward: histories_sql.RFM_ROLL_FORWARD,
    features.leakage_guard: features_sql.LEAKAGE_GUARD,
    streams.stream_customer_rfm: streams_sql.STREAM_CUSTOMER_RFM,
    inputs.clean_order_lines: inputs_sql.CLEAN_ORDER_LINES,
}


@pytest.mark.parametrize("query", QUERIES)
def test_lines_are_repartitioned_before_aggregation(
    spark, awkward_dir, small_tasks, stored_plans, query
):
    result_df = query(spark, awkward_dir)
    assert not any(
        map(has_wide_partial_aggregation, [*stored_plans, get_physical_plan(result_df)])
    )
    assert_matches_sql(result_df, QUERIES[query], awkward_dir)


@pytest.mark.parametrize(
    "shared", [["customer_id"], ["customer_id", "invoice"], list(ORDER_LINE_SCHEMA)]
)
def test_hot_key_causes_no_shuffle_skew_after_repartitioning(
    spark, many_slices, monkeypatch, shared
):
    monkeypatch.setattr(runtime, "MAX_GROUPED_ROWS", test_plans.N_ROWS // 8)
    test_plans.test_half_of_all_lines_in_one_group_overload_no_task(
        spark, many_slices, shared
    )


def test_rfm_labels_job_repartitions_lines_before_aggregation(
    spark, awkward_dir, small_tasks, stored_plans
):
    assert_matches_sql(
        histories.rfm_labels_job(spark, awkward_dir),
        histories_sql.RFM_LABELS_JOB,
        awkward_dir,
    )
    assert stored_plans and not any(map(has_wide_partial_aggregation, stored_plans))


def test_deduplication_partition_sizes_are_bounded(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_GROUPED_ROWS", 2000)
    partition_sizes_df = (
        inputs.clean_order_lines(spark, sample_dir)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2 * 2000


UNBUFFERED_QUERIES = [
    streams.stream_clean_lines,
    streams.stream_daily_purchases,
    histories.rfm_roll_forward,
    features.leakage_guard,
    streams.stream_customer_rfm,
    inputs.clean_order_lines,
]

LEDGER_QUERIES = [
    streams.stream_clean_lines,
    streams.stream_daily_purchases,
    histories.rfm_roll_forward,
    streams.stream_customer_rfm,
]


def max_repartition_count(*plans: str) -> int:
    return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", "\n".join(plans))))


@pytest.mark.parametrize("deal", [runtime.dealt_by, runtime.repartition_by_key_range])
def test_partition_count_is_capped_at_shuffle_bypass_threshold_up_to_row_limit(
    spark, deal
):
    def get_partition_count(n_rows):
        return max_repartition_count(
            get_physical_plan(deal(spark.range(10), n_rows, "id"))
        )

    assert (
        get_partition_count(5_000_000)
        < get_partition_count(110_000_000)
        == get_partition_count(400_000_000)
        == 200
    )
    assert get_partition_count(400_000_001) > 800


@pytest.mark.parametrize("query", UNBUFFERED_QUERIES)
def test_queries_avoid_map_side_shuffle_buffering(
    spark, awkward_dir, stored_plans, monkeypatch, query
):
    n_batches = 2 if query is histories.rfm_roll_forward else 1
    monkeypatch.setattr(
        runtime, "MAX_GROUPED_ROWS", len(awkward_data.order_lines()) / n_batches / 600
    )
    result_df = query(spark, awkward_dir)
    assert max_repartition_count(*stored_plans, get_physical_plan(result_df)) == 200
    assert_matches_sql(result_df, QUERIES[query], awkward_dir)


@pytest.mark.parametrize("query", LEDGER_QUERIES)
def test_revenue_is_derived_after_deduplication(
    spark, awkward_dir, stored_plans, query
):
    query(spark, awkward_dir)
    aggregate_nodes = [
        node
        for plan in stored_plans
        for node in plan.splitlines()
        if "Aggregate(keys=[invoice#" in node
    ]
    assert aggregate_nodes and not any(
        "max(line_revenue" in node for node in aggregate_nodes
    )


def test_audit_does_not_reshuffle_precomputed_lines(spark, awkward_dir, monkeypatch):
    lines_df = inputs.order_lines(spark, awkward_dir)
    rules = DEFAULTS.cleaning
    precomputed_dfs = (
        cleaning.clean_lines(lines_df, rules),
        cleaning.get_cancellation_lines(lines_df),
    )
    repartition_inputs = []
    monkeypatch.setattr(
        cleaning, "with_copies_together", lambda df: repartition_inputs.append(df) or df
    )
    assert_matches_sql(
        cleaning.cleaning_audit(lines_df, rules, *precomputed_dfs),
        loading_sql.CLEANING_AUDIT,
        awkward_dir,
    )
    (remaining_df,) = repartition_inputs
    assert remaining_df.where(
        cleaning.is_sale(rules) | cleaning.is_cancellation()
    ).isEmpty()


SKEW_PRONE_QUERIES = [
    features.leakage_guard,
    inputs.clean_order_lines,
]


@pytest.fixture
def crowded_dir(spark, tmp_path):
    """Write skewed synthetic lines, duplicated across two sheets; half share one customer, invoice and timestamp."""
    lines_df = spark.range(0, 8000, 1, 2).selectExpr(
        "id DIV 4000 AS sheet", "id % 4000 AS n"
    )
    lines_df.withColumn("booking", F.expr("n % 2 * n")).selectExpr(
        "concat(if(booking % 3 = 1, 'C', ''), booking) AS invoice",
        "if(n % 11 = 0, 'POST', 'A') AS stock_code",
        "string(NULL) AS description",
        "1 + n % 13 AS quantity",
        "CASE n WHEN 2 THEN if(sheet = 0, 0D, double('-0.0')) WHEN 4 THEN double('NaN') ELSE n / 4 END AS price",
        "TIMESTAMP_NTZ '2010-01-01' + make_dt_interval(int(booking % 700)) AS invoice_date",
        "nullif(booking % 7, 1) AS customer_id",
        "'Norhaven' AS country",
        "string(sheet) AS sheet_name",
        "TIMESTAMP_NTZ '2012-01-01' AS loaded_at",
    ).write.parquet(table_path(tmp_path, "order_lines"))
    return str(tmp_path)


@pytest.mark.parametrize("query", SKEW_PRONE_QUERIES)
def test_skewed_invoice_is_split_across_partitions(
    spark, crowded_dir, stored_plans, monkeypatch, query
):
    repartitioned_dfs = []
    monkeypatch.setattr(runtime, "MAX_GROUPED_ROWS", 1000)
    monkeypatch.setattr(
        cleaning,
        "dealt_by",
        lambda *args: repartitioned_dfs.append(runtime.dealt_by(*args))
        or repartitioned_dfs[-1],
    )
    result_df = query(spark, crowded_dir)
    assert (
        max(
            size
            for df in repartitioned_dfs
            for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2 * 1000
    )
    assert not any(
        map(has_wide_partial_aggregation, [*stored_plans, get_physical_plan(result_df)])
    )
    assert_matches_sql(result_df, QUERIES[query], crowded_dir)
