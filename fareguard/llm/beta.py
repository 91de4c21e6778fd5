"""Beta distribution quantiles as native Spark expressions.

On the log-odds scale, both the density and the CDF are log-concave. Newton's method on the log CDF therefore
converges from any starting point. The CDF is evaluated with the continued fraction in DLMF 8.17.22.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from fareguard.functions.values import logistic

NEWTON_STEPS = 7
CONTINUED_FRACTION_DEPTH = 60


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the quantile at ``probability`` of a beta distribution with positive shape parameters ``a`` and ``b``."""

    def solve(params: Column) -> Column:
        a, b = params["a"], params["b"]
        initial_guess = log(a / b) + NormalDist().inv_cdf(probability) * sqrt(
            1 / (a + 1) + 1 / (b + 1)
        )
        steps = sequence(lit(1), lit(NEWTON_STEPS))
        return aggregate(
            steps,
            initial_guess,
            lambda log_odds, _: _newton_step(log_odds, params, probability),
            logistic,
        )

    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    return _let_bind(
        struct(a.alias("a"), b.alias("b"), log_beta.alias("log_beta")), solve
    )


def _newton_step(log_odds: Column, params: Column, probability: float) -> Column:
    """Apply one Newton step. Above the mean the continued fraction converges slowly, so the upper tail is used."""
    a = params["a"]
    b = params["b"]
    x = logistic(log_odds)
    log_density = (
        -a * _softplus(-log_odds) - b * _softplus(log_odds) - params["log_beta"]
    )
    direct_log_cdf = log_density - log(a * _continued_fraction(a, b, x))
    reflected_cdf = 1 - exp(log_density) / (
        b * _continued_fraction(b, a, logistic(-log_odds))
    )
    log_cdf = when(x < (a + 1) / (a + b + 2), direct_log_cdf).otherwise(
        log(greatest(reflected_cdf, lit(1e-300)))
    )
    return _let_bind(
        log_cdf,
        lambda log_p: log_odds
        - (log_p - math.log(probability)) * exp(log_p - log_density),
    )


def _continued_fraction(a: Column, b: Column, x: Column) -> Column:
    """Evaluate the continued fraction by backward recurrence, starting from the innermost pair of terms."""

    def evaluate(x: Column) -> Column:
        def apply_terms(acc: Column, m: Column) -> Column:
            odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
            return 1 + odd_term / (1 + even_term / acc)

        return aggregate(
            sequence(lit(CONTINUED_FRACTION_DEPTH), lit(0)), lit(1.0), apply_terms
        )

    return _let_bind(x, evaluate)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 for accuracy."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - sum(log(x + i) for i in range(8))
    )


def _softplus(x: Column) -> Column:
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))


def _let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
