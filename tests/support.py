"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.runtime import create_literal_df
from holdfast.settings import EvaluationConfig, SearchSpace, Settings, TrainingConfig
from holdfast.sources.schemas import ORDER_LINE_SCHEMA, TABLE_SCHEMAS, to_ddl
from holdfast.sources.tables import table_path

# A small hyperparameter search for tests that focus on the surrounding stage logic.
FAST_SETTINGS = Settings(
    training=TrainingConfig(
        n_folds=3,
        n_candidates=2,
        max_trees=4,
        search_space=SearchSpace(max_depth=(2, 3)),
    ),
    evaluation=EvaluationConfig(n_resamples=200),
)

# Force multiple partitions and shuffle joins even on small inputs.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_order_line(
    invoice: str | None = "1", when: str | None = "2011-01-01 10:00", **changes: object
) -> tuple:
    """Build an order line from valid sale defaults and the given business column overrides."""
    values = {
        "invoice": invoice,
        "stock_code": "A1",
        "description": "LAMP",
        "quantity": 1,
        "invoice_date": when and datetime.fromisoformat(when),
        "price": 10.0,
        "customer_id": 1,
        "country": "Home",
    }
    return tuple((values | changes).values())


def make_order_lines_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return create_literal_df(spark, lines, to_ddl(ORDER_LINE_SCHEMA))


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], part: int | None = None
) -> None:
    """Write an input table as a single Parquet file, or add a numbered part file if `part` is given."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    path = Path(table_path(str(data_dir), name))
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def run_sql(
    sql: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column types and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        schema = [
            (name, dtype.lower())
            for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
        ]
        return [
            (name, _SQL_TYPES.get(dtype, dtype)) for name, dtype in schema
        ], connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_wide_partial_aggregation(plan: str) -> bool:
    """Return whether the plan shuffles by product, implying that scan tasks first group all their rows in memory."""
    return any(
        "Exchange hashpartitioning" in node and "stock_code" in node
        for node in plan.splitlines()
    )


def pairwise_auc(scores: Sequence[float], churned: Sequence[int]) -> float:
    """Compute AUC by comparing the scores of every pair of churned and retained customers."""
    scores = np.asarray(scores, float)
    churned = np.asarray(churned) == 1
    return float((np.sign(scores[churned, None] - scores[~churned]).mean() + 1) / 2)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    return exact_keys, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
