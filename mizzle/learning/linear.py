"""Linear models fitted to convergence, with one aggregation over the examples per Newton step."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.forecasts import logistic
from mizzle.learning.examples import Examples
from mizzle.learning.models import linear_margin
from mizzle.learning.newton import Search, minimise
from mizzle.schema import FEATURES

TERMS = ("intercept", *FEATURES)


class Objective(NamedTuple):
    """The loss function and L2 regularisation of a linear model."""

    loss: Callable[[Column], tuple[Column, Column, Column]]
    """Maps an example's signed margin to its loss and the first and second derivatives."""
    intercept_penalty: float

    def penalties(self, n_inputs: int) -> list[float]:
        """Return the L2 penalty weights for the intercept and each input."""
        return [self.intercept_penalty, *[1.0] * n_inputs]


def _logistic_loss(margin: Column) -> tuple[Column, Column, Column]:
    error_prob = logistic(-margin)
    loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    return loss, -error_prob, error_prob * (1 - error_prob)


def _squared_hinge_loss(margin: Column) -> tuple[Column, Column, Column]:
    slack = F.greatest(1 - margin, F.lit(0.0))
    return slack * slack, -2 * slack, F.when(margin < 1, 2.0).otherwise(0.0)


LOGISTIC = Objective(_logistic_loss, intercept_penalty=0.0)
SQUARED_HINGE = Objective(_squared_hinge_loss, intercept_penalty=1.0)


def sum_moments(
    df: DataFrame,
    input_cols: Sequence[str],
    objective: Objective,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum the loss, gradient and Hessian at the ``trial`` coefficients as ``moments`` per group."""
    sign = 2 * F.col("target_rain") - 1
    loss, grad, hess = objective.loss(F.col("_margin"))
    terms = ["1", *input_cols]
    sum_exprs = [
        "sum(_loss)",
        *[f"sum(_slope * {x})" for x in terms],
        *[
            f"sum(_bend * {x} * {y})"
            for x, y in combinations_with_replacement(terms, 2)
        ],
    ]
    return (
        df.withColumn("_margin", sign * linear_margin(F.col("trial"), input_cols))
        .withColumns({"_loss": loss, "_slope": sign * grad, "_bend": hess})
        .groupBy(*group_cols)
        .agg(F.expr(f"array({', '.join(sum_exprs)})").alias("moments"))
    )


def fit_linear(examples: Examples, objective: Objective) -> Search:
    """Fit a linear model by minimising ``objective`` over all training examples."""
    input_cols = examples.inputs.names

    def compute_moments(coefficients: Sequence[float]) -> Sequence[float]:
        trial_df = examples.training.withColumn("trial", F.lit(coefficients))
        return sum_moments(trial_df, input_cols, objective).first().moments

    return minimise(compute_moments, objective.penalties(len(input_cols)))
