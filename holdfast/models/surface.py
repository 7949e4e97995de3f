"""Evaluate a model's log-likelihood over all customers in Spark, for many parameter vectors per pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.functions.columns import constant
from holdfast.models.likelihoods import Likelihood
from holdfast.runtime import materialize, spread

GLOBAL_SEGMENT = "all"

# Limit on segments times distinct purchase counts. Counts are days, so only a high-cardinality segment column nears it.
_MAX_HISTOGRAM_ROWS = 1_000_000


@dataclass(frozen=True)
class SegmentStats:
    """Driver-side segment statistics: the customer count `n` per purchase count `x`, and the mean of `scale`."""

    x: np.ndarray
    n: np.ndarray
    mean_scale: float

    @property
    def size(self) -> int:
        return int(self.n.sum())


@dataclass(frozen=True)
class LikelihoodEvaluation:
    """The log-likelihood at one point, with its derivatives with respect to the untransformed parameters."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


class LikelihoodSurface:
    """Likelihood evaluator over each segment's valid customers. Identical histories are stored as one weighted row."""

    def __init__(
        self,
        likelihood: Likelihood,
        histories_df: DataFrame,
        segment: str | None = None,
    ) -> None:
        """`segment` names a non-null string column. If omitted, all customers belong to `GLOBAL_SEGMENT`."""
        self.likelihood = likelihood
        keys = (
            F.col(source).cast("double").alias(name)
            for name, source in likelihood.columns.items()
        )
        self._rows = materialize(
            histories_df.where(likelihood.usable())
            .groupBy(
                (F.col(segment) if segment else F.lit(GLOBAL_SEGMENT)).alias("segment"),
                *keys,
            )
            .agg(F.count("*").alias("n"))
            .withColumn("scale", F.expr(likelihood.scale))
        )
        self.populations = self._count_populations()
        self._steps = [
            [F.expr(f"{sql} AS {name}") for name, sql in step.items()]
            for step in likelihood.steps
        ]
        terms = (
            likelihood.value,
            *likelihood.gradient.values(),
            *likelihood.hessian.values(),
        )
        self._sums = [
            F.expr(f"sum(n * ({term})) AS total_{i}") for i, term in enumerate(terms)
        ]

    def starting_points(self, segment: str) -> np.ndarray:
        """Return initial parameter vectors for the segment, most typical first."""
        stats = self.populations[segment]
        return self.likelihood.starting_points(
            stats.x @ stats.n / stats.size, stats.mean_scale
        )

    def values(self, points: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood, summed over all segments, at each of many points in a single pass."""
        likelihood = self.likelihood

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(points))
            for batch in batches:
                columns = {name: batch[name].to_numpy() for name in batch.column_names}
                sums += [
                    (likelihood.batch_value(point, columns) * columns["n"]).sum()
                    for point in points
                ]
            yield pa.record_batch({"point": np.arange(len(points)), "total": sums})

        partials_df = (
            spread(self._rows)
            .drop("segment")
            .mapInArrow(compute_partial_sums, "point long, total double")
        )
        totals = np.array(
            [
                total
                for _, total in sorted(
                    partials_df.groupBy("point").sum("total").collect()
                )
            ]
        )
        for stats in self.populations.values():
            totals += likelihood.count_value(points.T[:, :, None], stats.x) @ stats.n
        return totals

    def readings(
        self, points_by_segment: Mapping[str, np.ndarray]
    ) -> dict[str, list[LikelihoodEvaluation]]:
        """Compute the log-likelihood, gradient and Hessian at a few points per segment in a single pass."""
        names = self.likelihood.parameters
        point_structs = {
            segment: [
                {"point": i, **dict(zip(names, point, strict=True))}
                for i, point in enumerate(points.tolist())
            ]
            for segment, points in points_by_segment.items()
        }
        fields = ", ".join(f"{name}: double" for name in names)
        # Only this literal changes between passes, so Spark compiles the generated code once.
        points_col = constant(
            point_structs, f"map<string, array<struct<point: int, {fields}>>>"
        )[F.col("segment")]
        df = self._rows.select("*", F.inline(points_col))
        for step in self._steps:
            df = df.select("*", *step)
        totals = {
            row[:2]: row[2:]
            for row in df.groupBy("segment", "point").agg(*self._sums).collect()
        }
        return {
            segment: [
                self._reading(segment, point, totals[segment, i])
                for i, point in enumerate(points)
            ]
            for segment, points in points_by_segment.items()
        }

    def _count_populations(self) -> dict[str, SegmentStats]:
        histogram_df = self._rows.groupBy("segment", "x").agg(
            F.sum("n"), F.sum(F.col("n") * F.col("scale"))
        )
        rows = histogram_df.coalesce(1).take(_MAX_HISTOGRAM_ROWS + 1)
        if len(rows) > _MAX_HISTOGRAM_ROWS:
            raise ValidationError(
                "too many segments or distinct frequencies to fit; is frequency a count of days?"
            )
        bins_by_segment = {}
        for segment, *bin_values in sorted(rows):
            bins_by_segment.setdefault(segment, []).append(bin_values)
        columns = {
            segment: np.array(bins, dtype=float).T
            for segment, bins in bins_by_segment.items()
        }
        return {
            segment: SegmentStats(x, n, scale.sum() / n.sum())
            for segment, (x, n, scale) in columns.items()
        }

    def _reading(
        self, segment: str, point: np.ndarray, totals: tuple[float, ...]
    ) -> LikelihoodEvaluation:
        likelihood = self.likelihood
        stats = self.populations[segment]
        param_index = likelihood.parameters.index
        totals_iter = iter(totals)
        value = next(totals_iter) + likelihood.count_value(point, stats.x) @ stats.n
        gradient, hessian = likelihood.count_derivatives(point, stats.x, stats.n)
        for name in likelihood.gradient:
            gradient[param_index(name)] += next(totals_iter)
        for row_param, column_param in likelihood.hessian:
            row = param_index(row_param)
            column = param_index(column_param)
            hessian[row, column] = hessian[column, row] = hessian[row, column] + next(
                totals_iter
            )
        return LikelihoodEvaluation(point, float(value), gradient, hessian)
