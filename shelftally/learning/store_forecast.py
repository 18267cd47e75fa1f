"""Forecast each store's stock value one month ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile,
    when,
)

from shelftally.functions.amounts import sum_amount_or_zero
from shelftally.functions.months import in_months
from shelftally.learning.linear import fit_linear_score
from shelftally.model.star import DerivedModel
from shelftally.operators.periods import month_window
from shelftally.workspace import materialize

_STORE_KEY_COLUMNS = ("account_name", "store_code")
# Each feature is a store's median log value over the lookback window, minus its long-run mean.
_LOOKBACK_WINDOWS = {
    "last_1": -1,
    "last_3": -3,
    "last_5": -5,
    "all": Window.unboundedPreceding,
}
_NUM_REFITS = 2
# Examples with residuals of up to about 10% keep their full weight in a refit.
_RESIDUAL_THRESHOLD = 0.1
# Caps the predicted log deviation from the store's long-run mean, so forecasts stay finite.
_MAX_LOG_CHANGE = 10.0


def forecast_latest_month(model: DerivedModel) -> DataFrame:
    """Return each store's actual value for the latest month and a forecast from earlier months only.

    Values are log-transformed so that small and large stores carry equal weight. A regression over
    all earlier store-months estimates how much of a recent deviation persists. The forecast is zero
    for a store with no stock value in its last two reports.
    """
    model.prepare([*_STORE_KEY_COLUMNS, "stock_cost_value"])
    history_df = materialize(_with_features(model))
    is_latest = in_months(model.months[-1:])
    train_df = history_df.filter(~is_latest & col("label").isNotNull())
    log_forecast = col("level") + _fit_robust_ridge(train_df)
    forecast = when(col("recent_peak") > 0, exp(log_forecast)).otherwise(0.0)
    return history_df.filter(is_latest).select(
        *_STORE_KEY_COLUMNS,
        "month_date",
        "actual_value",
        "previous_value",
        forecast.alias("forecast_value")
    )


def _fit_robust_ridge(train_df: DataFrame) -> Column:
    """Fit an iteratively reweighted ridge regression that downweights outlier months."""
    prediction, weight = lit(0.0), lit(1.0)
    for _ in range(1 + _NUM_REFITS):
        regression = LinearRegression(regParam=0.001, solver="normal")
        score = fit_linear_score(
            regression, train_df.withColumn("weight", weight), list(_LOOKBACK_WINDOWS)
        )
        if score is None:
            break
        prediction = score
        weight = _RESIDUAL_THRESHOLD / greatest(
            F.abs(col("label") - prediction), lit(_RESIDUAL_THRESHOLD)
        )
    return least(greatest(prediction, lit(-_MAX_LOG_CHANGE)), lit(_MAX_LOG_CHANGE))


def _with_features(model: DerivedModel) -> DataFrame:
    """Build the label and lagged features per store-month, excluding each store's first month."""
    monthly_df = (
        model.stock(
            [*_STORE_KEY_COLUMNS, "month_date", "stock_cost_value"], model.months
        )
        .filter(col("store_code").isNotNull())
        .groupBy(*_STORE_KEY_COLUMNS, "month_date")
        .agg(sum_amount_or_zero("stock_cost_value").alias("actual_value"))
    )
    window = month_window(_STORE_KEY_COLUMNS)
    # The log is null for a month with zero value, so the mean and medians ignore that month.
    log_value = log("actual_value")
    baseline = avg(log_value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    medians = {
        name: percentile(log_value, 0.5).over(window.rowsBetween(start, -1))
        for name, start in _LOOKBACK_WINDOWS.items()
    }
    deviations = {
        name: coalesce(median - baseline, lit(0.0)) for name, median in medians.items()
    }
    base_cols = {
        "previous_value": lag("actual_value").over(window),
        "recent_peak": F.max("actual_value").over(window.rowsBetween(-2, -1)),
        "level": baseline,
        "label": log_value - baseline,
    }
    return monthly_df.withColumns(base_cols | deviations).filter(
        col("previous_value").isNotNull()
    )
