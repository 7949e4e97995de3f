"""Grouping for reports that must list every group, even the empty ones."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from holdfast.runtime import create_literal_df


def group_by_with_empty_groups(rows: DataFrame, **keys: Iterable) -> GroupedData:
    """Group by `keys`, including every combination of their listed values even if it has no rows.

    Each group gets one placeholder row that is null in all non-key columns, so count a non-key column rather than `*`.
    """
    schema = StructType([rows.schema[key] for key in keys])
    placeholders = create_literal_df(
        rows.sparkSession, product(*keys.values()), schema
    ).coalesce(1)
    return rows.unionByName(placeholders, allowMissingColumns=True).groupBy(*keys)
