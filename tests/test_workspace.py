from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.errors import InputError, SettingsError
from holdfast.runtime import create_literal_df
from holdfast.sources.workspace import PartitionSpec
from tests.support import make_order_line, make_order_lines_df


def make_key_text_df(spark, *rows):
    return create_literal_df(spark, rows, "key int, text string")


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_table_round_trip_preserves_rows_and_schema(spark, workspace):
    for df in (
        make_order_lines_df(
            spark, make_order_line(), make_order_line(None, None, quantity=None)
        ),
        make_order_lines_df(spark),
    ):
        stored_df = workspace.table("lines").replace(df)
        assert stored_df.dtypes == df.dtypes and set(stored_df.collect()) == set(
            df.collect()
        )


def partition_by_tens():
    return PartitionSpec("tens", F.expr("key DIV 10"), order="key")


def test_appended_batches_are_readable_as_plain_parquet(spark, workspace):
    table = workspace.batch_table("pairs", partition_by_tens())
    for batch in ([(1, "a"), (11, "b")], [], [(12, "c"), (21, "d")]):
        table.append(make_key_text_df(spark, *batch))
    assert content(table) == sorted(
        spark.read.parquet(table.root).select("key", "text").collect()
    )
    assert sorted(table.read([1, 7]).collect()) == [(11, "b"), (12, "c")]
    assert (table.read([1], after=1).collect(), table.read([1], up_to=2).collect()) == (
        [(12, "c")],
        [(11, "b")],
    )
    assert table.read([]).collect() == table.folders(after=1, up_to=2) == []


def test_interrupted_write_is_not_visible_to_readers(spark, workspace):
    def write_and_fail(path):
        make_key_text_df(spark, (0, "partial")).write.parquet(path)
        raise KeyboardInterrupt

    table = workspace.batch_table("pairs")
    with pytest.raises(KeyboardInterrupt):
        table.publish(write_and_fail)
    with pytest.raises(InputError, match="nothing finished"):
        table.read()
    table.append(make_key_text_df(spark, (1, "a")))
    with pytest.raises(KeyboardInterrupt):
        table.publish(write_and_fail)
    table.append(make_key_text_df(spark, (2, "b")))
    assert content(table) == [(1, "a"), (2, "b")]


def test_replace_overwrites_only_specified_partitions(spark, workspace):
    table = workspace.partitioned_table("pairs", partition_by_tens())
    table.replace(make_key_text_df(spark, (1, "a"), (11, "a"), (12, "a"), (21, "a")))
    initial_df = table.read()
    table.replace(make_key_text_df(spark, (13, "b"), (31, "b")), {1, 2, 3})
    with pytest.raises(ValueError, match="were to be kept"):
        table.replace(make_key_text_df(spark, (2, "stray")), {1})
    assert (
        content(table) == [(1, "a"), (13, "b"), (31, "b")] and initial_df.count() == 4
    )
    assert (
        table.partition_versions() == {"0": 1, "1": 2, "3": 2}
        and len(table.read({1, 2}).inputFiles()) == 1
    )
    table.replace(make_key_text_df(spark))
    assert content(table) == []


def test_report_is_written_as_single_sorted_standard_csv(spark, workspace):
    report = workspace.report("notes")
    special_text = ' say "hi", café \\ \nbye '
    report.write(make_key_text_df(spark, (9, "outdated")))
    report.write(
        make_key_text_df(spark, (2, None), (1, special_text)).repartition(3), "key"
    )
    (csv_path,) = Path(report.path()).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["key", "text"],
            ["1", special_text],
            ["2", ""],
        ]
    assert content(report) == [(1, special_text), (2, None)]


def mock_session_without_checkpoints(master, configured_dir):
    """Return a mock SparkSession, since tests cannot start a real one on a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        runtime.get_checkpoint_dir(
            mock_session_without_checkpoints("yarn", "hdfs:///shared")
        )
        == "hdfs:///shared"
    )
    assert Path(
        runtime.get_checkpoint_dir(mock_session_without_checkpoints("local[2]", None))
    ).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_session_without_checkpoints("yarn", None))
