"""Tests that evaluate the learned forecast on holdout months."""

from __future__ import annotations

from datetime import date

import pytest

from railtally.jobs.forecast import forecast_inputs
from railtally.operators.relational import with_columns, create_local_df
from railtally.plans import learned_forecast
from railtally.plans.forecast import forecast_baseline
from railtally.plans.learned_forecast import forecast_with_intervals, predict_holdout
from railtally.queries.forecasts import (
    forecast_next_month,
    learned_forecast_holdout,
    learned_next_month_forecast,
)
from railtally.runtime import checkpoint
from railtally.schemas import ROUTE_COLUMNS
from railtally.sources.published import PublishedTable
from railtally.sources.store import RawStore
from tests.builders import make_route_row, write_store
from tests.comparing import assert_same_frames


def test_predictions_have_no_leakage_from_target_or_later_months(spark, sample_store):
    observed, target = forecast_inputs(RawStore(spark, sample_store))
    changed = "month_start >= '2025-06-01'"
    altered = with_columns(
        observed, late=f"IF({changed}, ran, late)", ran=f"IF({changed}, 2 * ran, ran)"
    )

    def predict_through_june(series):
        predictions = predict_holdout(series, target).filter(
            "month_start <= '2025-06-01'"
        )
        return predictions.select(*ROUTE_COLUMNS, "month_start", "predicted_rate")

    assert_same_frames(predict_through_june(altered), predict_through_june(observed))


@pytest.fixture(scope="module")
def observed(spark, data_dir):
    return checkpoint(forecast_inputs(RawStore(spark, str(data_dir / "sf0.1")))[0])


def evaluate_forecast(observed, month: str) -> tuple[float, float]:
    """Forecast `month` from earlier months and return the interval coverage and error relative to the baseline."""
    target = observed.sparkSession.range(1).selectExpr(
        f"DATE '{month}-01' AS target_month"
    )
    train_df, holdout_df = (
        observed.filter(f"month_start {op} '{month}-01'") for op in "<="
    )

    forecasts = forecast_with_intervals(train_df, target).join(
        forecast_baseline(train_df, target), list(ROUTE_COLUMNS)
    )
    route_count, coverage, error_ratio = (
        with_columns(
            forecasts.join(holdout_df, list(ROUTE_COLUMNS)), actual="1 - late / ran"
        )
        .selectExpr(
            "count(*)",
            "avg(int(actual BETWEEN low_rate AND high_rate))",
            "sum(ran * abs(predicted_rate - actual)) / sum(ran * abs(forecast_rate - actual))",
        )
        .first()
    )
    assert route_count >= 500
    return coverage, error_ratio


def test_interval_coverage_is_about_80_percent_on_holdout_month(observed):
    coverage, error_ratio = evaluate_forecast(observed, "2025-12")

    assert 0.7 <= coverage <= 0.9 and error_ratio < 1


@pytest.mark.parametrize(
    "month", ["2022-04", "2024-01", "2024-02", "2024-07", "2025-07"]
)
def test_forecast_is_robust_to_seasonal_anomalies(observed, month):
    coverage, error_ratio = evaluate_forecast(observed, month)

    assert 0.65 <= coverage <= 0.92 and error_ratio <= 1.1


def test_weights_move_further_from_prior_with_more_examples(spark):
    def fit_lag_1_weight(num_examples: int) -> float:
        """Fit the lag-1 weight on negatively autocorrelated rates, with adjacent routes alternating out of phase."""
        rows = [
            (
                "National",
                "AVALE",
                str(route),
                date(2024, month, 1),
                300,
                30 + 30 * ((route + month) % 2),
            )
            for route in range(num_examples // 5)
            for month in range(1, 7)
        ]
        schema = f"{' string, '.join(ROUTE_COLUMNS)} string, month_start date, ran bigint, late bigint"
        weighted_df = learned_forecast._with_sample_weights(
            create_local_df(spark, rows, schema)
        )
        seasonality = learned_forecast.fit_seasonality(weighted_df)
        model = learned_forecast.fit_model(
            learned_forecast.build_examples(weighted_df, seasonality)
        )
        return model.weights[learned_forecast.FEATURES.index("drift_1")]

    assert (
        fit_lag_1_weight(50) + 0.1
        < fit_lag_1_weight(10)
        < learned_forecast.PRIOR_WEIGHTS["drift_1"]
    )


def test_every_observed_route_in_messy_store_has_ordered_interval_bounds(
    spark, messy_store, tmp_path
):
    forecasts = learned_next_month_forecast(spark, messy_store, str(tmp_path))

    key_columns = [*ROUTE_COLUMNS, "target_month"]
    assert_same_frames(
        forecasts.select(key_columns),
        forecast_next_month(spark, messy_store).select(key_columns),
    )
    assert all(
        0 <= row.low_rate <= row.predicted_rate <= row.high_rate <= 1
        for row in forecasts.collect()
    )
    assert_same_frames(
        PublishedTable(spark, f"{tmp_path}/forecast_punctuality").read(), forecasts
    )


def test_predicts_from_one_prior_month_without_training_examples(spark, tmp_path):
    store_dir = write_store(
        tmp_path,
        route_monthly=[make_route_row(date=f"2024-0{month}") for month in (1, 2, 3)],
    )

    (prediction,) = learned_forecast_holdout(spark, store_dir).collect()
    (forecast,) = learned_next_month_forecast(spark, store_dir).collect()

    assert prediction.predicted_rate == pytest.approx(76 / 96)
    assert forecast.months_observed == 2, "March is disrupted"
    assert forecast.predicted_rate == pytest.approx(76 / 96, abs=1e-4)
