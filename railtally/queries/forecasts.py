"""Next-month punctuality forecasts for each route, from a baseline and a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs.forecast import evaluate_forecast, forecast_inputs, publish_forecast
from railtally.plans.forecast import backtest, forecast_baseline
from railtally.runtime import new_scratch_path
from railtally.sources.store import RawStore


def forecast_next_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Forecast each route's punctuality from up to three of its most recent undisrupted months."""
    return forecast_baseline(*forecast_inputs(RawStore(spark, store_dir)))


def forecast_backtest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Backtest the three-month baseline over all history and return its error by service and month."""
    observed, _ = forecast_inputs(RawStore(spark, store_dir))
    return backtest(observed)


def learned_forecast_holdout(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out the last twelve months, return their model and baseline predictions, and write the errors to a table."""
    predictions, _ = evaluate_forecast(
        RawStore(spark, store_dir), output_dir or new_scratch_path(spark, "marts")
    )
    return predictions


def forecast_holdout_error(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the baseline and model errors for each service over the twelve-month holdout."""
    _, errors = evaluate_forecast(
        RawStore(spark, store_dir), output_dir or new_scratch_path(spark, "marts")
    )
    return errors


def learned_next_month_forecast(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all history and publish each route's next-month punctuality forecast with an 80% prediction interval."""
    return publish_forecast(
        RawStore(spark, store_dir), output_dir or new_scratch_path(spark, "marts")
    )
