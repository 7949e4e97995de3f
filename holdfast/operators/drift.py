"""Measure feature distribution drift using fixed-size quantile sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import constant, is_finite, unpivot_columns


def compute_quantile_sketches(
    df: DataFrame, columns: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute the count `n`, `mean` and m evenly spaced `quantiles` of the finite values of each `feature` with any.

    With rank error e, the quantiles approximate the distribution to within 1/(2m) + e. Both m and e are chosen to keep
    the error in the distance between two sketches below `max_error`, regardless of clustering or ties.
    Input rows are not shuffled.
    """
    m = math.ceil(2 / max_error)
    probabilities = constant([(i + 0.5) / m for i in range(m)], "array<double>")
    unpivoted_df = df.select(
        unpivot_columns({name: F.col(name) for name in columns}, "feature", "value")
    ).where(is_finite("value"))
    return unpivoted_df.groupBy("feature").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", probabilities, accuracy=5 * m).alias("quantiles"),
    )


def compute_ks_distances(
    sketches: DataFrame, baseline: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `distance` from `baseline` for each group and `feature`.

    This is the maximum absolute difference between the two empirical CDFs. `baseline` must have one row per feature.
    """
    keys = [*by, "feature"]
    joined_df = sketches.join(
        baseline.select("feature", F.col("quantiles").alias("baseline")), "feature"
    )
    stacked_df = joined_df.selectExpr(
        *keys,
        "size(quantiles) AS m",
        "stack(2, 1, quantiles, -1, baseline) AS (sign, own)",
    )
    cdf_steps = stacked_df.select(*keys, "m", "sign", F.explode("own").alias("value"))
    # An ordered window defaults to a RANGE frame, which includes all rows tied with the current row.
    cdf_diff = F.sum("sign").over(Window.partitionBy(*keys).orderBy("value")) / F.col(
        "m"
    )
    return (
        cdf_steps.withColumn("gap", F.abs(cdf_diff))
        .groupBy(*keys)
        .agg(F.max("gap").alias("distance"))
    )
