"""Linear models fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelftally.errors import ConvergenceError

MAX_PASSES = 500
# Partial sums are merged in arbitrary order, so round the coefficients to keep scores reproducible.
_DECIMAL_PLACES = 6


def fit_linear_score(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column | None:
    """Fit a linear model and return its score expression, or ``None`` if ``label`` does not vary.

    Each row's ``weight`` is the number of observations it represents. Regularization increases as
    the total weight decreases. Raises ``ConvergenceError`` if the fit doesn't converge.
    """
    total_weight, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return None
    params = {
        estimator.weightCol: "weight",
        estimator.regParam: estimator.getRegParam()
        + round(1 / total_weight, _DECIMAL_PLACES),
        estimator.maxIter: MAX_PASSES,
    }
    feature_vector = array_to_vector(array(*feature_cols)).alias("features")
    model = estimator.fit(train_df.select("label", "weight", feature_vector), params)
    if model.summary.totalIterations >= MAX_PASSES:
        raise ConvergenceError(f"The fit did not converge in {MAX_PASSES} passes")
    score = lit(round(model.intercept, _DECIMAL_PLACES))
    for name, coefficient in zip(feature_cols, model.coefficients.toArray().tolist()):
        score += col(name) * round(coefficient, _DECIMAL_PLACES)
    return score
