"""Usability decisions on classifier logits, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def decide(logit: Column, threshold: float = 0.5) -> Column:
    """Class 1 only when ``sigmoid(logit) > threshold``, strictly; null or NaN gives 0.

    The comparison is made on the logit itself, in doubles, so no rounding of the sigmoid can
    turn a small positive logit into a tie.
    """
    if not 0.0 < threshold < 1.0:
        raise ValueError("threshold must lie strictly between 0 and 1")
    cut = math.log(threshold / (1.0 - threshold))
    positive = ~F.isnan(logit) & (logit > F.lit(cut))
    return F.when(F.coalesce(positive, F.lit(False)), 1).otherwise(0)


def blend_logits(logits: list[Column], weights: list[float] | None = None) -> Column:
    """Weighted sum of logits (equal weights by default), taken before any sigmoid."""
    if weights is None:
        weights = [1.0 / len(logits)] * len(logits)
    if len(weights) != len(logits):
        raise ValueError("one weight per logit")
    total = None
    for w, z in zip(weights, logits):
        term = F.lit(float(w)) * z
        total = term if total is None else total + term
    return total


def demote_small(pred: Column, box_w: Column, box_h: Column,
                 min_w: int = 128, min_h: int = 128) -> Column:
    """Class 0 when the box is narrower or lower than the minimum; the box itself stays."""
    for value in (min_w, min_h):
        if isinstance(value, bool) or not isinstance(value, int) or value < 0:
            raise ValueError("minimum box sizes must be non-negative integers")
    return F.when((box_w < min_w) | (box_h < min_h), 0).otherwise(pred)
