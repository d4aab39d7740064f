"""Scalar expressions: finiteness checks, activations, losses and scaling."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit, log, log1p, nanvl, when

PROBABILITY_CLIP = 1e-7
# Scores equal to this many decimal places are tied, so rankings do not depend on summation order.
TIE_DECIMALS = 9


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    as_double = value.cast("double")
    return when(F.abs(as_double) < math.inf, as_double)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    return finite_or_null(value).isNotNull()


def nan_to_null(value: Column) -> Column:
    return nanvl(value.cast("double"), lit(None))


def total(terms: Iterable[Column]) -> Column:
    """Sum a fixed list of terms, unrolled so that the expression supports codegen."""
    return reduce(add, terms)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def relu(value: Column) -> Column:
    return greatest(value, lit(0.0))


def softplus(value: Column) -> Column:
    """Compute ln(1 + e^x) without overflowing for large x."""
    return relu(value) + log1p(exp(-F.abs(value)))


def binarize(score: Column, threshold: float) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (score > threshold).cast("int")


def log_loss(label: Column, probability: Column) -> Column:
    """Compute per-row binary cross-entropy, clipping the probability away from 0 and 1."""
    clipped = clip(probability, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    return -log(when(label == 1, clipped).otherwise(1 - clipped))


def margin_log_loss(label: Column, margin: Column) -> Column:
    """Compute binary cross-entropy from logits, which requires no clipping."""
    return softplus(when(label == 1, -margin).otherwise(margin))


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Compute (value - low) / (high - low) without clipping. An empty range returns 0; nulls are preserved."""
    if low is None or low == high:
        return when(value.isNotNull(), 0.0)
    return (value.cast("double") - float(low)) / (float(high) - float(low))


def round_for_ranking(score: Column) -> Column:
    return F.round(score, TIE_DECIMALS)
