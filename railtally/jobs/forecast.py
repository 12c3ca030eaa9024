"""Train the forecast model and publish its results alongside the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.plans.forecast import get_forecast_month, build_observations
from railtally.plans.learned_forecast import (
    forecast_with_intervals,
    compute_holdout_errors,
    predict_holdout,
)
from railtally.plans.staging import (
    build_route_panel,
    parse_route_keys,
    filter_complete_keys,
)
from railtally.schemas import ROUTES
from railtally.sources.published import PublishedTable
from railtally.sources.store import RawStore


def forecast_inputs(store: RawStore) -> tuple[DataFrame, DataFrame]:
    """Return the store's observations and the month to forecast. Finding the month only scans the key columns."""
    raw = store.raw(ROUTES)
    observations = build_observations(
        build_route_panel(raw), store.lookup("disrupted_months")
    )
    return observations, get_forecast_month(parse_route_keys(filter_complete_keys(raw)))


def publish_forecast(store: RawStore, marts_dir: str) -> DataFrame:
    """Train on all history and publish next month's forecasts as the table ``forecast_punctuality``."""
    table = PublishedTable(store.spark, f"{marts_dir}/forecast_punctuality")
    return table.replace(forecast_with_intervals(*forecast_inputs(store)))


def evaluate_forecast(store: RawStore, marts_dir: str) -> tuple[DataFrame, DataFrame]:
    """Predict the held-out last year and publish the model and baseline errors as ``forecast_holdout_error``.

    Returns the predictions and the errors.
    """
    predictions = predict_holdout(*forecast_inputs(store))
    errors = PublishedTable(store.spark, f"{marts_dir}/forecast_holdout_error").replace(
        compute_holdout_errors(predictions)
    )
    return predictions, errors
