"""Arithmetic on the logits and labels of a binary classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, nanvl

from commentmill.schemas import LABEL_VALUES

FLAG_THRESHOLD = 0.45


def is_finite(number: Column) -> Column:
    """Check whether the number is neither NaN nor infinite; null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_binary_label(label: Column) -> Column:
    """Check whether the label is 0 or 1. False for null."""
    return label.isNotNull() & label.isin(*LABEL_VALUES)


def sigmoid(logit: Column) -> Column:
    """Return the probability of label 1, or null for a null or NaN logit."""
    return nanvl(1 / (1 + exp(-logit)), lit(None).cast("double"))


def flag(score: Column, threshold: Column | float = FLAG_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0."""
    return (score > threshold).cast("int")


def bce_loss(logit: Column, label: Column) -> Column:
    """Compute numerically stable binary cross-entropy, which is finite for any finite logit."""
    return greatest(logit, lit(0.0)) - logit * label + log1p(exp(-F.abs(logit)))
