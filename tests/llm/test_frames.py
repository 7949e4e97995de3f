from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.frames import join_lookup_table, with_group_totals
from holdfast.runtime import create_literal_df
from tests.support import assert_same_rows


@pytest.mark.parametrize("plan", ["many_slices", "no_broadcasts"])
def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, request, plan):
    request.getfixturevalue(plan)
    keys = ["hot"] * 50 + [None, "absent", "cold"]
    df = create_literal_df(
        spark,
        ((i, key, "stale") for i, key in enumerate(keys)),
        "id int, key string, value string",
    )
    lookup = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    actual = join_lookup_table(
        df,
        create_literal_df(spark, lookup.items(), "key string, value int"),
        "key",
        salt_by=["id"],
    )
    assert_same_rows(
        actual.collect(), [(i, key, lookup.get(key)) for i, key in enumerate(keys)]
    )


def test_group_totals_distribute_skewed_key_across_partitions(spark, many_slices):
    df = spark.range(0, 3000, 1, 2).withColumn("key", F.expr("if(id < 2000, 0, id)"))
    totals_df = with_group_totals(
        df, "key", ["id"], n=(F.sum, F.lit(1)), last=(F.max, "id")
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert actual.groupby("n")["last"].min().to_dict() == {1: 2000, 2000: 1999}
    assert len(actual) == 3000 and actual.task.value_counts().max() < 1000


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 900),
        (400, 500),
    ]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges, "node bigint, root bigint").coalesce(2)
        ).collect()
    )
    assert actual == dict.fromkeys(range(-19, 40), -20) | dict.fromkeys(
        [500, *range(401, 450)], 400
    )
