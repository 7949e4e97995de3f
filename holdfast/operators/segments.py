"""Customer segmentation by value and churn risk: quantile bands, segment summaries and hexbin density."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import bin_index, unpivot_columns
from holdfast.operators.ordering import compute_quantile_edges

BAND_COLUMN_BY_SCORE = {"clv_12m": "clv_tercile", "p_churn": "risk_tercile"}
SEGMENT_COLUMNS = tuple(BAND_COLUMN_BY_SCORE.values())
FALLBACK_ACTION = "Review manually"


def with_bands(scored_df: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Add each customer's value and risk bands, using exact quantiles as cut points.

    Tied values share a band, so bands can be uneven or empty; `ntile` would split ties arbitrarily.
    """
    unpivoted_df = scored_df.select(
        unpivot_columns(
            {name: F.col(name) for name in BAND_COLUMN_BY_SCORE}, "measure", "value"
        )
    )
    edges = compute_quantile_edges(unpivoted_df, "value", "measure", len(bands))
    band_labels = F.lit(list(bands))
    return scored_df.withColumns(
        {
            band_col: band_labels[bin_index(measure, edges.get(measure, []))]
            for measure, band_col in BAND_COLUMN_BY_SCORE.items()
        }
    )


def segment_order(bands: Sequence[str]) -> list[Column]:
    """Return sort keys that order segments from the lowest bands to the highest."""
    return [
        F.array_position(F.lit(list(bands)), F.col(band_col))
        for band_col in SEGMENT_COLUMNS
    ]


def approximate_cut_points(
    scored_df: DataFrame, n_bands: int, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the `with_bands` cut points in one pass without sorting, with rank error at most 1/`accuracy`."""
    probabilities = [cut_no / n_bands for cut_no in range(1, n_bands)]
    quantiles_df = scored_df.agg(
        F.count("*").alias("n_customers"),
        *(
            F.percentile_approx(measure, probabilities, accuracy).alias(measure)
            for measure in BAND_COLUMN_BY_SCORE
        ),
    )
    cut_points = (
        F.struct(
            F.lit(measure).alias("measure_name"),
            F.lit(index + 1).alias("cut_no"),
            "n_customers",
            F.get(measure, index).alias("cut_value"),
        )
        for measure in BAND_COLUMN_BY_SCORE
        for index in range(len(probabilities))
    )
    return quantiles_df.select(F.inline(F.array(*cut_points)))


def segment_summary(banded_df: DataFrame, playbook_df: DataFrame | None) -> DataFrame:
    """Return the size, mean value, mean risk and playbook action for each non-empty segment."""
    summary_df = banded_df.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("n_customers"),
        F.avg("clv_12m").alias("mean_clv"),
        F.avg("p_churn").alias("mean_p_churn"),
    )
    if playbook_df is None:
        return summary_df.withColumn("recommended_action", F.lit(FALLBACK_ACTION))
    actions_df = playbook_df.select(*SEGMENT_COLUMNS, "recommended_action")
    return summary_df.join(actions_df, list(SEGMENT_COLUMNS), "left").fillna(
        FALLBACK_ACTION, "recommended_action"
    )


def compute_hexbin_density(scored_df: DataFrame, n_bins_x: int = 40) -> DataFrame:
    """Count customers per hexagonal bin of churn risk against log CLV, with CLV clipped to a minimum of 1.

    Hexagon centres lie on two grids offset by half a cell on both axes; each customer is assigned to the nearest
    centre. `cell_x` and `cell_y` are in half-cell units, so both are even on one grid and odd on the other.
    """
    n_bins_y = int(n_bins_x / math.sqrt(3))
    points_df = scored_df.select(
        F.col("p_churn").alias("x"),
        F.log10(F.greatest("clv_12m", F.lit(1.0))).alias("y"),
    )
    extent = points_df.agg(
        F.min("x"), F.max("x") - F.min("x"), F.min("y"), F.max("y") - F.min("y")
    ).first()
    x_min, width, y_min, height = (bound or 0.0 for bound in extent)

    scaled_df = points_df.select(
        (n_bins_x * (F.col("x") - x_min) / (width or 1.0)).alias("u"),
        (n_bins_y * (F.col("y") - y_min) / (height or 1.0)).alias("w"),
    )
    u, w = F.col("u"), F.col("w")
    base_centre = (F.floor(u + 0.5), F.floor(w + 0.5))
    offset_centre = (F.least(F.floor(u), F.lit(n_bins_x - 1)) + 0.5, F.floor(w) + 0.5)

    def squared_distance(centre: tuple[Column, Column]) -> Column:
        dx, dy = u - centre[0], w - centre[1]
        return dx * dx + 3 * (dy * dy)

    is_base_closer = squared_distance(base_centre) < squared_distance(offset_centre)
    cell_cols = (
        (2 * F.when(is_base_closer, base_centre[axis]).otherwise(offset_centre[axis]))
        .cast("int")
        .alias(name)
        for axis, name in enumerate(("cell_x", "cell_y"))
    )
    return (
        scaled_df.groupBy(*cell_cols)
        .count()
        .select(
            "cell_x",
            "cell_y",
            (x_min + F.col("cell_x") / (2 * n_bins_x) * width).alias("centre_p_churn"),
            F.pow(10.0, y_min + F.col("cell_y") / (2 * n_bins_y) * height).alias(
                "centre_clv"
            ),
            F.col("count").alias("n_customers"),
        )
    )
