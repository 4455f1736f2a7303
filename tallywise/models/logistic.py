"""L2-regularised logistic regression, fitted with MLlib and applied as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from tallywise.errors import ConvergenceError
from tallywise.functions.sqltext import double_array_sql
from tallywise.models.linear import LinearModel

MAX_ITERATIONS = 500
TOLERANCE = 1e-15
SETTLED_SHARE = 1e-12


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> LinearModel:
    """Fit a log-odds model that minimises total log loss plus `penalty` times half the squared L2 norm of the weights."""
    row_count = df.count()
    if not row_count:
        return LinearModel(0.0, [0.0] * len(features))
    training_df = df.select(
        array_to_vector(expr(double_array_sql(features))).alias("features"),
        col(label).alias("label"),
    )
    model = LogisticRegression(
        regParam=penalty / row_count,
        standardization=False,
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(training_df)
    losses = model.summary.objectiveHistory
    if (
        len(losses) > MAX_ITERATIONS
        and losses[-2] - losses[-1] > SETTLED_SHARE * losses[-1]
    ):
        raise ConvergenceError(
            f"The logistic fit was still improving after {MAX_ITERATIONS} iterations."
        )
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def probability(log_odds: Column) -> Column:
    """Convert log-odds to the probability of class 1."""
    return 1 / (1 + exp(-log_odds))
