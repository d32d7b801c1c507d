"""Tail probabilities as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Coefficients of the rational approximation 7.1.26 of Abramowitz and Stegun, right to 1.5e-7.
_ERFC_SLOPE = 0.3275911
_ERFC_TERMS = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]


def erfc(x: Column) -> Column:
    """Complementary error function of ``x`` >= 0, within 0.00000015."""
    t = 1 / (1 + _ERFC_SLOPE * x)
    series = F.lit(0.0)
    for term in reversed(_ERFC_TERMS):
        series = (series + term) * t
    return series * F.exp(-x * x)


def chi_square_tail(value: Column, degrees: Column, most: int = 11) -> Column:
    """Probability that a chi-square variable exceeds ``value``, within 0.00000015.

    ``degrees`` runs from 1 to ``most``; the result is NULL for others.  Two more degrees add
    one more term to a finite sum, which begins with an exponential for even degrees
    and with ``erfc`` for odd ones.
    """
    half = value / 2
    result = F.lit(None).cast("double")
    for odd in (0, 1):
        total = erfc(F.sqrt(half)) if odd else F.exp(-half)
        for n in range(1 if odd else 2, most + 1, 2):
            result = F.when(degrees == n, total).otherwise(result)
            power = n / 2
            total = total + F.exp(-half) * F.pow(half, F.lit(power)) / math.gamma(power + 1)
    return result
