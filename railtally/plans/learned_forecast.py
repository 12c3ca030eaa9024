"""Regression forecast of the share of late trains.

Each route is modelled as a long-run level, a drift lasting a few months, and seasonality. The model deseasonalizes
past months, fits a linear regression on the level and recent drift, and reapplies the target month's seasonal
factor. Network-wide shocks can break the seasonal pattern; blending with the three-month baseline limits their
impact. Every fitting step is a single aggregation of bounded size over all routes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from railtally.functions.calendar import month_index
from railtally.functions.measures import on_time_rate, weighted_mean
from railtally.operators.relational import aggregate, with_columns
from railtally.plans.forecast import trailing_sum, baseline_forecast_expr
from railtally.plans.metrics import ROUTE_MONTH_WINDOW
from railtally.runtime import broadcast_if_small, checkpoint
from railtally.schemas import ROUTE_COLUMNS

HOLDOUT_MONTHS = 12
INTERVAL_COVERAGE = 0.8

# Train count at which sampling noise and real change contribute about equally to a month's rate.
HALF_WEIGHT_TRAINS = 100
# Drift window sizes, in observations, and the fraction of drift retained per month without an observation.
DRIFT_SPANS = (1, 3, 12)
DRIFT_PERSISTENCE = 0.8
# Typical relative month-to-month change in a route's true late share.
RELATIVE_VOLATILITY = 0.2
# Weight of the three-month baseline in the blended forecast.
BASELINE_BLEND_WEIGHT = 0.4
# The prediction interval is calibrated on out-of-sample errors from this many recent months, using a model fitted
# on earlier data. Each bound is set so that it would have held in this fraction of those months.
CALIBRATION_MONTHS = 24
MONTHS_TO_HOLD = 0.75

# Priors. The ridge penalty shrinks the weights towards these with the strength of about seventy typical examples,
# and each month's error quantiles are shrunk towards their priors with twenty pseudo-observations.
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "level": 1.0,
    "drift_1": 0.4,
    "drift_3": 0.3,
    "drift_12": 0.1,
    "network_drift": 0.0,
}
RIDGE_PENALTY = 0.05
PRIOR_QUANTILES = (-1.28, 0.0, 1.28)
PRIOR_ERRORS = 20
# Scale the intercept feature to a typical drift so that its weight is regularized as strongly as the others.
_CONSTANT = 0.03
# Upper bound on the number of distinct months, given four-digit years.
_MAX_MONTHS = 120_000

FEATURES = tuple(PRIOR_WEIGHTS)


def _clamp(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {low}D), {high}D)"


@dataclass(frozen=True)
class Seasonality:
    """The overall late share (None if it could not be estimated) and a multiplicative factor per calendar month."""

    overall: float | None = None
    factors: tuple[float, ...] = (1.0,) * 12

    @property
    def factor(self) -> str:
        return f"array({', '.join(f'{factor}D' for factor in self.factors)})[month(month_start) - 1]"


@dataclass(frozen=True)
class LatenessModel:
    """Regression weights for ``FEATURES``, and the lower, median and upper error quantiles in units of ``spread``."""

    weights: tuple[float, ...]
    error_quantiles: tuple[float, ...] = PRIOR_QUANTILES

    def with_estimate(self, examples: DataFrame) -> DataFrame:
        """Add the ``expected`` late share and its ``spread``.

        The spread is wider for low train counts, for short histories, and where the regression and baseline disagree.
        """
        terms = " + ".join(
            f"{weight}D * {feature}"
            for weight, feature in zip(self.weights, FEATURES, strict=True)
        )
        blended = f"regressed + {BASELINE_BLEND_WEIGHT}D * (least(1 - baseline_rate, 1) - regressed)"
        estimates = with_columns(
            with_columns(examples, regressed=f"season * ({terms})"),
            expected=_clamp(blended, 0.001, 0.999),
        )
        sampling_variance = "expected * (1 - expected) / usual_ran"
        process_variance = f"pow({RELATIVE_VOLATILITY}D * expected, 2) * (2 - freshness + 1 / months_observed)"
        return with_columns(
            estimates,
            spread=f"sqrt({sampling_variance} + {process_variance} + pow(expected - regressed, 2))",
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the median punctuality, ``predicted_rate``, and the interval from ``low_rate`` to ``high_rate``."""
        names = ("high_rate", "predicted_rate", "low_rate")
        rates = {
            name: _clamp(f"1 - (expected + {quantile}D * spread)", 0, 1)
            for name, quantile in zip(names, self.error_quantiles, strict=True)
        }
        return with_columns(self.with_estimate(examples), **rates)


def _with_sample_weights(observations: DataFrame) -> DataFrame:
    """Add ``late_share`` and its sample weight, ``trust``. Both are at most 1 to limit the effect of corrupt counts."""
    return with_columns(
        observations,
        late_share="least(late, ran) / ran",
        trust=f"ran / (ran + {HALF_WEIGHT_TRAINS})",
    )


def fit_seasonality(weighted: DataFrame) -> Seasonality:
    """Estimate each calendar month's late share relative to the overall share, shrunk towards 1 for sparse data."""
    monthly_totals = aggregate(
        with_columns(weighted, month="month(month_start)"),
        ["month"],
        trust="sum(trust)",
        late="sum(trust * late_share)",
    ).collect()
    if not sum(row.late for row in monthly_totals):
        return Seasonality()
    overall = sum(row.late for row in monthly_totals) / sum(
        row.trust for row in monthly_totals
    )
    factors = {
        row.month: (row.late / overall + 1) / (row.trust + 1) for row in monthly_totals
    }
    # Round to keep the model deterministic regardless of floating-point summation order across tasks.
    return Seasonality(
        round(overall, 6),
        tuple(round(factors.get(month, 1.0), 6) or 1e-6 for month in range(1, 13)),
    )


def build_examples(weighted: DataFrame, seasonality: Seasonality) -> DataFrame:
    """Return rows that have prior observations on their route, with features computed from earlier months only."""
    deseasonalized = with_columns(
        weighted,
        season=seasonality.factor,
        evidence=f"trust * late_share / {seasonality.factor}",
    )
    prior_weight, prior_weighted_sum = (
        (0.5, 0.5 * seasonality.overall)
        if seasonality.overall is not None
        else (0.0, 0.0)
    )
    trailing_sums = {
        f"{column}_{span}": trailing_sum(column, span)
        for span in DRIFT_SPANS
        for column in ("evidence", "trust")
    }
    history = with_columns(
        deseasonalized,
        months_observed=trailing_sum("1L"),
        months_since=f"{month_index()} - lag({month_index()}) OVER ({ROUTE_MONTH_WINDOW})",
        usual_ran=f"{trailing_sum('ran', 3)} / {trailing_sum('1L', 3)}",
        level=f"({trailing_sum('evidence')} + {prior_weighted_sum}D) / ({trailing_sum('trust')} + {prior_weight}D)",
        baseline_rate=baseline_forecast_expr(),
        **trailing_sums,
    )
    decay = f"pow({DRIFT_PERSISTENCE}D, months_since - 1)"
    drift_features = {
        f"drift_{span}": f"{decay} * (evidence_{span} - level * trust_{span}) / {span}"
        for span in DRIFT_SPANS
    }
    examples = with_columns(
        history.filter("months_observed > 0"),
        freshness=decay,
        constant=f"{_CONSTANT}D",
        **drift_features,
    )
    return _with_network_drift(checkpoint(examples.drop(*trailing_sums)))


def _with_network_drift(examples: DataFrame) -> DataFrame:
    """Add the network-wide component of the latest drift, which decays faster than route-specific drift."""
    monthly = aggregate(
        examples,
        ["month_start"],
        excess="sum(evidence - trust * level) / (sum(trust * level) + 1)",
    )
    lagged = with_columns(
        monthly, excess="coalesce(round(lag(excess) OVER (ORDER BY month_start), 6), 0)"
    )
    joined = examples.join(
        broadcast_if_small(checkpoint(lagged), _MAX_MONTHS), "month_start"
    )
    return with_columns(joined, network_drift="level * excess").drop(
        "excess", "evidence"
    )


def fit_model(examples: DataFrame) -> LatenessModel:
    """Fit the weights by ridge regression and calibrate the prediction interval on out-of-sample errors.

    There is no minimum sample size: with fewer examples, both stay closer to their priors.
    """
    columns = (*FEATURES, "(late_share / season)")
    products = ", ".join(
        f"sum(trust * {feature} * {column})"
        for feature in FEATURES
        for column in columns
    )
    monthly_moments = sorted(
        aggregate(examples, ["month_start"], moments=f"array({products})").collect()
    )
    model = _fit_ridge([row.moments for row in monthly_moments])
    if not monthly_moments:
        return model
    calibration_model = _fit_ridge(
        [row.moments for row in monthly_moments[:-CALIBRATION_MONTHS]]
    )
    calibration_set = examples.filter(
        examples["month_start"] >= monthly_moments[-CALIBRATION_MONTHS:][0].month_start
    )
    return replace(
        model,
        error_quantiles=_compute_error_quantiles(
            calibration_model.with_estimate(calibration_set)
        ),
    )


def _fit_ridge(moments: list[list[float]]) -> LatenessModel:
    """Solve the normal equations using each month's summed cross-products of the features and label."""
    sums = np.reshape(moments, (-1, len(FEATURES), len(FEATURES) + 1)).sum(axis=0)
    penalty = RIDGE_PENALTY * np.eye(len(FEATURES))
    weights = np.linalg.solve(
        sums[:, :-1] + penalty, sums[:, -1] + penalty @ list(PRIOR_WEIGHTS.values())
    )
    return LatenessModel(tuple(weights.round(6).tolist()))


def _compute_error_quantiles(estimates: DataFrame) -> tuple[float, ...]:
    """Compute error quantiles from monthly 2,001-bin histograms, which unlike sketches do not depend on partitioning."""
    binned = with_columns(
        estimates,
        error=f"rint(100 * {_clamp('(late_share - expected) / spread', -10, 10)}) / 100",
    )
    histogram = aggregate(binned, ["month_start", "error"], examples="count(*)")
    tail = (1 - INTERVAL_COVERAGE) / 2
    quantiles_expr = f"percentile(error, array({tail}D, 0.5D, {1 - tail}D), examples)"
    _, counts, quantiles = zip(
        *aggregate(
            histogram, ["month_start"], n="sum(examples)", found=quantiles_expr
        ).collect(),
        strict=True,
    )
    counts = np.array(counts)[:, None]
    lower, median, upper = (
        (counts * quantiles + PRIOR_ERRORS * np.array(PRIOR_QUANTILES))
        / (counts + PRIOR_ERRORS)
    ).T
    calibrated = (
        np.quantile(lower, 1 - MONTHS_TO_HOLD),
        median.mean(),
        np.quantile(upper, MONTHS_TO_HOLD),
    )
    return tuple(np.round(calibrated, 6).tolist())


def predict_holdout(
    observations: DataFrame, target: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Fit on data before the last ``holdout_months`` and return model and baseline predictions for those months."""
    holdout_start = target.selectExpr(
        f"add_months(target_month, {-holdout_months})"
    ).scalar()
    weighted = checkpoint(
        _with_sample_weights(observations).withColumn(
            "held_out", observations["month_start"] >= holdout_start
        )
    )
    examples = build_examples(
        weighted, fit_seasonality(weighted.filter("NOT held_out"))
    )
    model = fit_model(examples.filter("NOT held_out"))
    return model.predict(examples.filter("held_out")).selectExpr(
        *ROUTE_COLUMNS,
        "month_start",
        "ran AS trains_ran",
        f"{on_time_rate('late', 'ran')} AS actual_rate",
        "baseline_rate",
        "predicted_rate",
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline per service, weighted by train count."""
    return aggregate(
        predictions,
        ["service"],
        observations="count(*)",
        trains_ran="sum(trains_ran)",
        baseline_error=weighted_mean("abs(baseline_rate - actual_rate)", "trains_ran"),
        model_error=weighted_mean("abs(predicted_rate - actual_rate)", "trains_ran"),
    )


def forecast_with_intervals(observations: DataFrame, target: DataFrame) -> DataFrame:
    """Fit on all observations and forecast every observed route for the month in ``target``."""
    weighted = checkpoint(_with_sample_weights(observations))
    forecast_rows = (
        weighted.select(*ROUTE_COLUMNS)
        .distinct()
        .withColumn("month_start", target.scalar())
    )
    series = weighted.unionByName(forecast_rows, allowMissingColumns=True)
    examples = build_examples(series, fit_seasonality(weighted))
    model = fit_model(examples.filter("ran IS NOT NULL"))
    return model.predict(examples.filter("ran IS NULL")).selectExpr(
        *ROUTE_COLUMNS,
        "month_start AS target_month",
        "months_observed",
        "predicted_rate",
        "low_rate",
        "high_rate",
    )
