"""Walk-forward backtest: retrain the models at each cut-off and evaluate them on the holdout that follows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ml import MarketEncoderModel
from holdfast.models import fitting
from holdfast.models.churn import TrainingSet
from holdfast.models.forecasts import with_holdout_forecast
from holdfast.models.likelihoods import (
    PURCHASE_LIKELIHOOD,
    SPEND_LIKELIHOOD,
    Likelihood,
)
from holdfast.models.surface import LikelihoodSurface
from holdfast.models.value import PurchaseModel, SpendModel
from holdfast.operators import features, metrics, rfm
from holdfast.plans.rescoring import materialize_rolling_profiles
from holdfast.runtime import run_concurrently, create_literal_df, materialize
from holdfast.settings import Settings, WindowSettings
from holdfast.sources.workspace import Workspace

_FORECAST_SCHEMA = (
    "cutoff_date date, customer_id bigint, predicted_purchases double, actual_purchases bigint, "
    "predicted_revenue double, actual_revenue double, p_churn double, churned int, "
    "r double, alpha double, a double, b double, p double, q double, v double, "
    "days_since_last_purchase bigint, training_churn_rate double"
)

# Score columns for the recency and constant baselines (the last two columns of the forecast schema).
BASELINES = ("days_since_last_purchase", "training_churn_rate")


def run_walk_forward(
    activity: features.ActivityTables,
    cutoffs: Sequence[date],
    workspace: Workspace,
    settings: Settings,
) -> DataFrame:
    """Write and return `backtest_forecasts`: forecasts, actuals and fitted parameters per cut-off and customer.

    The holdout length comes from `settings`. The churn model is trained on the snapshot from one holdout earlier,
    whose label window ends at the cut-off; `p_churn` is null if there is too little data to fill the folds. Spend
    columns are null for cut-offs with no repeat buyers. Metrics per cut-off are written to the `backtest_value` and
    `backtest_churn` reports.
    """
    spark = workspace.spark
    backtest = _WalkForwardBacktest(activity, cutoffs, settings)
    tasks = (
        partial(backtest.forecasts_at, cutoff)
        for cutoff in cutoffs
        if cutoff in backtest.purchases
    )
    empty_df = create_literal_df(spark, [], _FORECAST_SCHEMA)
    forecast_dfs = (
        df.select(*empty_df.columns)
        for df in run_concurrently(spark, *tasks, at_most=4)
    )
    forecasts = workspace.table("backtest_forecasts").replace(
        reduce(DataFrame.union, forecast_dfs, empty_df)
    )
    run_concurrently(
        spark,
        lambda: workspace.report("backtest_value").write(
            _compute_value_errors(forecasts), "cutoff_date"
        ),
        lambda: workspace.report("backtest_churn").write(
            _compute_churn_metrics(forecasts), "cutoff_date", "model"
        ),
    )
    return forecasts


class _WalkForwardBacktest:
    """Holds customer profiles for all cut-offs and training dates, and value models fitted in shared passes."""

    def __init__(
        self,
        activity: features.ActivityTables,
        cutoffs: Sequence[date],
        settings: Settings,
    ) -> None:
        self._activity = activity
        self._settings = settings
        self._holdout = timedelta(settings.windows.holdout_days)
        dates = [*cutoffs, *(cutoff - self._holdout for cutoff in cutoffs)]
        self._snapshots = materialize(
            rfm.build_rolling_histories(activity.transactions, dates, settings.windows)
        )
        self.purchases, self._spend, self._profiles = run_concurrently(
            self._snapshots.sparkSession,
            lambda: _fit_by_date(PURCHASE_LIKELIHOOD, self._snapshots),
            lambda: _fit_by_date(
                SPEND_LIKELIHOOD,
                self._snapshots.where(F.col("cutoff_date").isin(*cutoffs)),
            ),
            lambda: materialize_rolling_profiles(
                self._snapshots, activity, dates, settings.features
            ),
        )

    def forecasts_at(self, cutoff: date) -> DataFrame:
        purchase_params = self.purchases[cutoff]
        spend_params = self._spend.get(cutoff)
        forecast = with_holdout_forecast(
            self._churn_scores_at(cutoff),
            PurchaseModel(**purchase_params),
            self._holdout.days,
        )
        predicted_purchases = F.col("predicted_purchases_holdout")
        column_values = {
            **purchase_params,
            **(spend_params or dict.fromkeys(SPEND_LIKELIHOOD.parameters)),
            "predicted_purchases": predicted_purchases,
            "predicted_revenue": (
                predicted_purchases * SpendModel(**spend_params).expected_value()
                if spend_params
                else None
            ),
        }
        purchase_days = rfm.aggregate_purchase_days(
            self._activity.transactions, WindowSettings(cutoff, cutoff + self._holdout)
        )
        holdout_by_customer = purchase_days.where(
            F.col("window_name") == rfm.HOLDOUT
        ).groupBy("customer_id")
        actuals = holdout_by_customer.agg(
            F.count("*").alias("actual_purchases"),
            F.sum("revenue").alias("actual_revenue"),
        )
        forecast_with_actuals = forecast.join(actuals, "customer_id", "left").fillna(
            0, ["actual_purchases", "actual_revenue"]
        )
        double_columns = {
            name: F.lit(value).cast("double") for name, value in column_values.items()
        }
        return materialize(
            forecast_with_actuals.withColumns(
                {"cutoff_date": F.lit(cutoff), **double_columns}
            )
        )

    def _churn_scores_at(self, cutoff: date) -> DataFrame:
        settings = self._settings
        cutoff_activity = self._activity.as_of(cutoff)
        label_window = WindowSettings(
            cutoff - self._holdout, cutoff, settings.windows.new_cohort_days
        )
        examples, markets = self._training_examples(cutoff_activity, label_window)
        training_set = TrainingSet(
            examples, settings.training, settings.seed, with_test_set=False
        )

        scoring_features = self._features(cutoff, markets)
        if training_set.fills_folds:
            scored = training_set.fit_calibrated(settings.training.trees).score(
                scoring_features
            )
        else:
            scored = scoring_features.withColumn("p_churn", F.lit(None).cast("double"))
        churn_rate = (
            F.lit(training_set.rows.agg(F.avg("churned")).first()[0])
            .cast("double")
            .alias("training_churn_rate")
        )
        return scored.select(
            "customer_id",
            *rfm.RFM_COLUMNS,
            "p_churn",
            "churned",
            "days_since_last_purchase",
            churn_rate,
        )

    def _training_examples(
        self, cutoff_activity: features.ActivityTables, label_window: WindowSettings
    ) -> tuple[DataFrame, list[str]]:
        """Return the labelled features and the top markets as of the start of `label_window`.

        Labels come from `cutoff_activity`, which, like the profiles, has passed the leakage check for rows after
        the cut-off.
        """
        training_activity = cutoff_activity.as_of(label_window.cutoff)
        markets = features.get_top_markets(
            training_activity.transactions, self._settings.features.n_markets
        )
        labels = rfm.build_customer_histories(
            cutoff_activity.transactions, label_window
        ).select("customer_id", "churned")
        training_features = self._features(label_window.cutoff, markets).drop("churned")
        return materialize(training_features.join(labels, "customer_id")), markets

    def _features(self, snapshot_date: date, markets: list[str]) -> DataFrame:
        p_alive = (
            PurchaseModel(**self.purchases[snapshot_date]).probability_alive()
            if snapshot_date in self.purchases
            else F.lit(1.0)
        )
        profiles = self._profiles.where(
            F.col("cutoff_date") == snapshot_date
        ).withColumn("p_alive", p_alive)
        n_markets = self._settings.features.n_markets
        encoded = MarketEncoderModel(markets=markets, numMarkets=n_markets).transform(
            profiles
        )
        return features.fill_missing(
            encoded.select(
                "customer_id", *features.get_feature_names(n_markets), "churned"
            )
        )


def _fit_by_date(
    likelihood: Likelihood, snapshots: DataFrame
) -> dict[date, Mapping[str, float]]:
    surface = LikelihoodSurface(
        likelihood,
        snapshots.withColumn("day", F.col("cutoff_date").cast("string")),
        segment="day",
    )
    return {
        date.fromisoformat(day): fit.estimates
        for day, fit in fitting.maximise_likelihood(surface).items()
    }


def _compute_value_errors(forecasts: DataFrame) -> DataFrame:
    errors = {
        name: F.col(f"predicted_{name}") - F.col(f"actual_{name}")
        for name in ("purchases", "revenue")
    }
    return forecasts.groupBy("cutoff_date").agg(
        F.count("*").alias("n_customers"),
        *(F.avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()),
        *(
            F.sqrt(F.avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
    )


def _compute_churn_metrics(forecasts: DataFrame) -> DataFrame:
    group_keys = ["cutoff_date", "model"]
    score_columns = dict(
        zip(
            ("boosted_calibrated", "recency", "majority"),
            map(F.col, ("p_churn", *BASELINES)),
            strict=True,
        )
    )
    scores = metrics.unpivot_scores(
        forecasts, score_columns, "cutoff_date", name="model"
    )
    brier_scores = metrics.brier_score(
        scores.where("model <> 'recency'"), group_keys
    ).select(*group_keys, "brier")
    return metrics.roc_auc(scores, group_keys).join(brier_scores, group_keys, "left")
