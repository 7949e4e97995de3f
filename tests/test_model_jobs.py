"""Tests for the drift report, which relies on a saved model pipeline."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from holdfast.operators.drift import compute_quantile_sketches, compute_ks_distances
from holdfast.operators.features import get_feature_names
from holdfast.plans import monitoring, stages
from holdfast.plans.rescoring import build_profiles_at_cutoff
from holdfast.queries import features_sql, inputs
from holdfast.settings import (
    DEFAULTS,
    Settings,
    TrainingConfig,
    TreeParams,
    WindowSettings,
)
from tests.support import assert_matches_sql, run_sql

SMALL_SETTINGS = Settings(
    training=TrainingConfig(n_folds=2, trees=TreeParams(n_trees=4))
)


def max_share_difference(sample_a, sample_b):
    points = np.concatenate([sample_a, sample_b])
    ecdfs = (
        np.searchsorted(np.sort(values), points, "right") / len(values)
        for values in (sample_a, sample_b)
    )
    return np.abs(np.subtract(*ecdfs)).max()


def test_approximate_ks_distances_are_within_tolerance_with_ties(spark):
    rng = np.random.default_rng(2)

    def make_sample(n_rows, shift):
        spiked_values = np.where(
            rng.random(n_rows) < 0.4 - shift, -1, rng.lognormal(0, 3, n_rows)
        )
        columns = {
            "smooth": rng.normal(shift, 1, n_rows),
            "spiked": spiked_values,
            "flag": rng.random(n_rows) < 0.1 + shift,
        }
        return pd.DataFrame({**columns, "same": 7, "apart": shift})

    samples = make_sample(30_000, 0.0), make_sample(20_000, 0.05)
    baseline_sketches, current_sketches = (
        compute_quantile_sketches(spark.createDataFrame(sample), list(sample))
        for sample in samples
    )
    expected = {
        name: max_share_difference(*(sample[name].astype(float) for sample in samples))
        for name in samples[0]
    }
    assert dict(
        compute_ks_distances(current_sketches, baseline_sketches, by=[]).collect()
    ) == pytest.approx(expected, abs=0.002)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    run = inputs.create_run(spark, small_dir)
    run.load()
    return run.workspace


def test_drift_report_matches_saved_pipeline_features_and_scores(loaded, small_dir):
    pipeline_model = monitoring.train_risk_pipeline(
        loaded, inputs.STORED_MODEL.purchases, SMALL_SETTINGS
    )
    cutoff = date(2011, 12, 9)
    assert (
        pipeline_model.uid == PipelineModel.load(loaded.model("risk_chain").path()).uid
    )
    baseline_df, current_df = (
        pipeline_model.transform(
            build_profiles_at_cutoff(
                stages.read_activity_tables(loaded), windows, SMALL_SETTINGS.features
            )
        )
        for windows in (
            SMALL_SETTINGS.windows,
            SMALL_SETTINGS.windows.unlabelled_at(cutoff),
        )
    )
    columns, _ = run_sql(features_sql.FEATURE_TABLE_JOB, small_dir)
    assert_matches_sql(
        baseline_df.select(*dict(columns)), features_sql.FEATURE_TABLE_JOB, small_dir
    )

    snapshots = {
        SMALL_SETTINGS.windows.cutoff: baseline_df.toPandas(),
        cutoff: current_df.toPandas(),
    }
    report_rows = monitoring.report_drift(
        pipeline_model, [cutoff], loaded, SMALL_SETTINGS
    ).collect()
    baseline_pdf = snapshots[SMALL_SETTINGS.windows.cutoff]
    assert [row[:2] for row in report_rows] == [
        (cutoff_date, name)
        for cutoff_date in snapshots
        for name in sorted(get_feature_names(5))
    ]
    for row in report_rows:
        snapshot_pdf = snapshots[row.cutoff_date]
        assert row.n_customers == len(snapshot_pdf)
        for name, (mean, distance) in ((row.feature, row[3:5]), ("p_churn", row[5:7])):
            assert mean == pytest.approx(snapshot_pdf[name].mean())
            assert distance == pytest.approx(
                max_share_difference(
                    snapshot_pdf[name] * 1.0, baseline_pdf[name] * 1.0
                ),
                abs=0.002,
            )


def test_drift_statistics_are_null_without_customers_or_fitted_trees(loaded, caplog):
    early_cutoff_settings = replace(
        DEFAULTS, windows=WindowSettings(date(2001, 1, 1), date(2001, 7, 1))
    )
    pipeline_model = monitoring.train_risk_pipeline(
        loaded, inputs.STORED_MODEL.purchases, early_cutoff_settings
    )
    report_df = monitoring.report_drift(
        pipeline_model, [date(2011, 1, 1)], loaded, early_cutoff_settings
    )
    baseline_row, current_row = report_df.where("feature = 't'").collect()
    assert (
        baseline_row[2:] == (0, None, None, None, None)
        and "no trees were fitted" in caplog.text
    )
    assert (
        current_row.n_customers > 0
        and current_row.mean_value > 0
        and current_row[4:] == (None, None, None)
    )
