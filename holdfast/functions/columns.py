"""Column expressions used throughout the library."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*columns: Column | str) -> Column:
    """Return true where every column is finite. NaN fails the check because Spark orders it above infinity."""
    return reduce(and_, (F.abs(column) < math.inf for column in columns))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def midnight(day: date | Column) -> Column:
    """Return 00:00 on `day` as a TIMESTAMP_NTZ, independent of the session time zone."""
    return (
        day.cast("timestamp_ntz")
        if isinstance(day, Column)
        else F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def seeded_hash(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a deterministic, pseudo-random 64-bit hash of the arguments.

    Unlike `rand`, it is stable across repartitioning and task retries. `namespace` keeps different uses of
    the same seed independent.
    """
    return F.xxhash64(F.xxhash64(F.lit(f"{namespace}:{seed}")), *keys)


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds, so the generated code does not grow with its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unpivot_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Generate one row per entry of `columns`, with its key in `name_col` and its value as a double in `value_col`."""
    entries = (
        F.struct(F.lit(key).alias(name_col), column.cast("double").alias(value_col))
        for key, column in columns.items()
    )
    return F.inline(F.array(*entries))


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's right-closed bin: the number of `edges` strictly below it."""
    return sum(((F.col(column) > edge).cast("int") for edge in edges), F.lit(0))
