"""Isotonic calibration: fit a non-decreasing mapping from a score to the observed churn rate."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import is_finite
from holdfast.operators.sampling import TRAIN

_INPUT, _OUTPUT = "_uncalibrated", "_calibrated"


def fit_calibrator(labelled_df: DataFrame, score_col: str) -> IsotonicRegressionModel:
    """Fit a least-squares isotonic regression of `churned` on `score_col`, weighting all rows equally.

    Rows are pre-aggregated by score to avoid skew: MLlib would hold all rows with the same score in one task.
    """
    churn_rates = labelled_df.groupBy(F.col(score_col).alias(_INPUT)).agg(
        F.avg("churned").alias("churn_rate"), F.count("*").cast("double").alias("n")
    )
    estimator = IsotonicRegression(
        featuresCol=_INPUT, labelCol="churn_rate", weightCol="n", predictionCol=_OUTPUT
    )
    return estimator.fit(churn_rates)


def apply_calibrator(
    df: DataFrame, calibrator: IsotonicRegressionModel, score_col: str, output_col: str
) -> DataFrame:
    """Add the calibrated score as `output_col`, interpolated linearly within the fitted range and clamped outside."""
    calibrated_df = calibrator.transform(df.withColumn(_INPUT, F.col(score_col)))
    return calibrated_df.withColumn(
        output_col, F.least(F.col(_OUTPUT), F.lit(1.0))
    ).drop(_INPUT, _OUTPUT)


def recalibrate(scored_df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Return the rows with a finite score, calibrated on the training fold; the output is null if it is empty."""
    valid_df = scored_df.where(is_finite(score_col))
    train_df = valid_df.where(F.col("fold") == TRAIN)
    if train_df.isEmpty():
        return valid_df.withColumn(output_col, F.lit(None).cast("double"))
    return apply_calibrator(
        valid_df, fit_calibrator(train_df, score_col), score_col, output_col
    )
