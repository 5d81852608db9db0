"""Prediction expressions for linear models with coefficients and features in the same row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizzle.schema import FEATURES

COEFFICIENTS = ("intercept", *(f"w_{name}" for name in FEATURES))


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def rain_probability(model: Column) -> Column:
    """Compute rain probability from a ``COEFFICIENTS`` struct, or null if any feature is null."""
    terms = [model[f"w_{name}"] * F.col(name) for name in FEATURES]
    return logistic(sum(terms, model["intercept"]))


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. Nulls are preserved."""
    return (probability > 0.5).cast("int")


def predicted_label(prediction: Column) -> Column:
    """Map a predicted class to the label returned to a station: ``rain`` or ``no rain``."""
    return F.when(prediction == 1, "rain").when(prediction == 0, "no rain")
