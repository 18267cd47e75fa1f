"""Predict dead stock: store-product pairs whose quantity will not change next month."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, exp, lag, log, log1p, when

from shelftally.functions.months import in_months, month_index
from shelftally.learning.linear import fit_linear_score
from shelftally.measures.evaluate import evaluate
from shelftally.model.star import StarModel
from shelftally.operators.periods import month_window
from shelftally.workspace import materialize

# The only inputs to the features of a store-product pair.
_HISTORY_COLUMNS = ("prior_month_qty", "was_dead", "steps_seen", "steps_dead")


def predict_latest_month(model: StarModel) -> DataFrame:
    """Return each pair's actual dead-stock flag and predicted probability for the latest month.

    Trains a logistic regression on all earlier month-to-month transitions. Features use the pair's
    previous quantity and dead-stock history, with no leakage from the latest month. Identical
    transitions are aggregated into one weighted example, so the cost per iteration doesn't grow
    with stock volume. If the training data has only one class, the prediction falls back to the
    pair's historical odds.
    """
    key_cols = ["store_code", model.product_key]
    is_latest = in_months(model.months[-1:])
    holdout_keys = [
        when(is_latest, col(name)).alias(name) for name in (*key_cols, "month_date")
    ]
    counts_df = (
        _build_monthly_transitions(model, key_cols)
        .groupBy(*holdout_keys, *_HISTORY_COLUMNS, "is_dead")
        .count()
    )
    features = _build_features()
    features_df = materialize(counts_df).withColumns(features)

    train_df = features_df.filter(col("month_date").isNull()).withColumns(
        {"label": col("is_dead").cast("double"), "weight": col("count")}
    )
    score = fit_linear_score(
        LogisticRegression(regParam=1e-3), train_df, list(features)
    )
    log_odds = col("past_odds") if score is None else score
    probability = (1 / (1 + exp(-log_odds))).alias("dead_probability")
    latest_df = features_df.filter(is_latest)
    return latest_df.select(
        *key_cols, "month_date", "prior_month_qty", "is_dead", probability
    )


def _build_monthly_transitions(model: StarModel, key_cols: list[str]) -> DataFrame:
    """Return each pair's transitions between consecutive months, with its prior history."""
    monthly_df = evaluate(model, ["total_qty"], [*key_cols, "month_date"]).dropna(
        subset=key_cols
    )
    window = month_window(key_cols)
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    index = month_index("month_date")
    prior_qty = when(
        lag(index).over(window) == index - 1, lag("total_qty").over(window)
    )
    history_cols = {
        "was_dead": lag("is_dead", default=False).over(window),
        "steps_seen": count("*").over(history_window),
        "steps_dead": count_if("is_dead").over(history_window),
    }
    return (
        monthly_df.withColumn("prior_month_qty", prior_qty)
        .filter(col("prior_month_qty").isNotNull())
        .withColumn("is_dead", col("total_qty") == col("prior_month_qty"))
        .withColumns(history_cols)
    )


def _build_features() -> dict[str, Column]:
    qty, was_dead, num_seen, num_dead = (
        col(name).cast("double") for name in _HISTORY_COLUMNS
    )
    return {
        "was_empty": (qty == 0).cast("double"),
        "log_qty": log1p(qty),
        "inverse_qty": 1 / (1 + qty),
        "last_still": was_dead,
        "past_odds": log((num_dead + 1) / (num_seen - num_dead + 3)),
        "log_steps": log1p(num_seen),
    }
