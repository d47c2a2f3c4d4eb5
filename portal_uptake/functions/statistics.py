"""Numeric expressions for rates and confidence intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sqrt, when, xxhash64

Z_95 = 1.96


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow or rounding."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def wilson_interval(
    successes: Column, trials: Column, z: float | Column = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval. The lower bound is exactly 0 with no successes, the upper 1 with no failures."""
    centre = (successes + z * z / 2) / (trials + z * z)
    margin = (
        z * sqrt(successes * (1 - successes / trials) + z * z / 4) / (trials + z * z)
    )
    low = when(successes == 0, 0.0).otherwise(centre - margin)
    high = when(successes == trials, 1.0).otherwise(centre + margin)
    return low, high


def t_critical(inverse_dof: Column, z: float = Z_95) -> Column:
    """Approximate the Student's t critical value for the normal quantile ``z``, given 1 / degrees of freedom.

    Uses Fisher's series expansion, accurate to two decimals for four or more degrees of freedom.
    """
    coefficients = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return z + sum(
        coefficient * inverse_dof**power
        for power, coefficient in enumerate(coefficients, start=1)
    )


def random_sort_keys(key: str, seed: int) -> list[Column]:
    """Return sort columns that order unique keys pseudo-randomly. The order is deterministic for a given seed."""
    return [xxhash64(lit(seed), key), col(key)]
