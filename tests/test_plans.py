"""Tests for the physical plan properties that let jobs scale to large or skewed data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from holdfast.operators import cleaning, features, metrics, ordering, rfm
from holdfast.queries import budget, histories, inputs, value
from holdfast.queries import features as feature_queries
from holdfast.settings import DEFAULTS
from holdfast.sources.schemas import ORDER_LINE_SCHEMA

N_ROWS = 60_000


def get_formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle under an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec":
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from shuffle_partition_sizes(child)


def assert_no_shuffle_skew(df) -> None:
    """Assert that every shuffle partition is under 1/5 of the largest shuffle's total size (an even split is 1/8)."""
    df.collect()
    shuffles = list(shuffle_partition_sizes(df._jdf.queryExecution().executedPlan()))
    assert max(map(max, shuffles)) < max(map(sum, shuffles)) / 5


@pytest.mark.parametrize(
    "shared",
    [["customer_id"], ["customer_id", "invoice"], list(ORDER_LINE_SCHEMA)],
    ids=["customer", "invoice", "copies"],
)
def test_half_of_all_lines_in_one_group_overload_no_task(spark, many_slices, shared):
    column_exprs = {
        "invoice": "string(n DIV 3)",
        "stock_code": "string(n % 4001)",
        "description": "md5(string(n))",
        "quantity": "1 + n % 7",
        "invoice_date": "TIMESTAMP_NTZ '2010-01-01' + make_dt_interval(int(n DIV 3 % 700))",
        "price": "double(1 + n % 997) / 100",
        "customer_id": "n DIV 3 % 5003",
        "country": "string(n % 11)",
    }
    id_exprs = {
        name: "if(id % 2 = 0, 0, id)" if name in shared else "id"
        for name in ORDER_LINE_SCHEMA
    }
    lines_df = spark.range(0, N_ROWS, 1, 4).withColumns(
        {
            name: F.expr(re.sub(r"\bn\b", id_exprs[name], sql))
            for name, sql in column_exprs.items()
        }
    )
    clean_df = cleaning.clean_lines(lines_df, DEFAULTS.cleaning)
    transactions_df = cleaning.build_transactions(clean_df)
    customers_df = rfm.build_customer_histories(
        transactions_df, DEFAULTS.windows
    ).withColumn("p_alive", F.lit(1.0))
    activity = features.ActivityTables(clean_df, clean_df, transactions_df)
    assert_no_shuffle_skew(
        features.join_features(
            customers_df, activity, DEFAULTS.windows.cutoff, ["0"], DEFAULTS.features
        )
    )


def test_tied_scores_cause_no_shuffle_skew(spark, many_slices):
    scores_df = spark.range(0, N_ROWS, 1, 4).selectExpr(
        "id",
        "'model' AS name",
        "if(id % 2 = 0, 0.5D, sin(id)) AS score",
        "int(id % 3 = 0) AS churned",
    )
    assert_no_shuffle_skew(metrics.roc_auc(scores_df, ["name"]))
    assert_no_shuffle_skew(ordering.compute_centred_ranks(scores_df, "id", ["score"]))
    assert_no_shuffle_skew(ordering.get_top_k(scores_df, ["score", "id"], N_ROWS // 2))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_formatted_plan(feature_queries.revenue_trend(spark, small_dir))
    for pushed_filter in (
        "IsNotNull(customer_id)",
        "GreaterThan(price,0.0)",
        "LessThanOrEqual(invoice_date,2011-06-09",
    ):
        assert pushed_filter in plan
    assert "sheet_name" not in plan
    assert "monetary_value" not in get_formatted_plan(
        value.expected_purchases(spark, small_dir)
    )


def test_invoice_aggregation_does_not_sort_order_lines(spark, small_dir):
    plan_nodes = (
        inputs.transactions(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    sort_inputs = [
        child
        for node, child in pairwise(plan_nodes)
        if "Sort [" in node and "Exchange" not in child
    ]
    invoice_aggregate_pattern = (
        r"Aggregate\(keys?=\[customer_id#\w+, invoice#\w+(, country#\w+)?\]"
    )
    assert sort_inputs and all(
        re.search(invoice_aggregate_pattern, node) for node in sort_inputs
    )
    assert "Join" not in get_formatted_plan(histories.rfm_summary(spark, small_dir))


def test_scoring_has_no_shuffle_and_one_python_udf_node(spark, small_dir):
    assert "Exchange" not in get_formatted_plan(
        value.customer_lifetime_value(spark, small_dir)
    )
    assert (
        len(
            re.findall(
                r"\) ArrowEvalPython",
                get_formatted_plan(budget.no_classifier_shortlist(spark, small_dir)),
            )
        )
        == 1
    )


def test_multiple_cutoffs_add_no_shuffles(spark, small_dir):
    single_cutoff_df = histories.rfm_summary(spark, small_dir)
    multi_cutoff_df = histories.rolling_cutoff_snapshots(spark, small_dir)
    assert get_formatted_plan(multi_cutoff_df).count("Exchange") == get_formatted_plan(
        single_cutoff_df
    ).count("Exchange")
