"""Statistical formulas as column expressions."""

from collections.abc import Callable
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    greatest,
    lit,
    log,
    pi,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Sums of squares are safe from overflow up to this magnitude; larger values are downscaled first.
_MAX_SAFE_MAGNITUDE = 2.0**440
_DOWNSCALE_FACTOR = 2.0**-584


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate values into a weighted mean, where each weight is a positive row count."""
    return F.sum(value * weight) / F.sum(weight)


def overflow_safe_aggregate(
    aggregate: Callable[[float], Column], magnitude: Column
) -> Column:
    """Aggregate finite values into a mean or deviation, even if their squares would overflow.

    `aggregate(scale)` computes the statistic on the values times `scale`, and `magnitude` bounds
    each row's absolute value. The scale is a power of two to avoid rounding error.
    """
    needs_scaling = F.max(magnitude) > _MAX_SAFE_MAGNITUDE
    return when(
        needs_scaling, aggregate(_DOWNSCALE_FACTOR) / _DOWNSCALE_FACTOR
    ).otherwise(aggregate(1.0))


def safe_moment(moment: Callable[[Column], Column], value: Column) -> Column:
    """Compute a moment such as `F.avg` or `F.stddev_samp` using `overflow_safe_aggregate`."""
    return overflow_safe_aggregate(lambda scale: moment(value * scale), F.abs(value))


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion; exactly 0 or 1 at the extremes."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    low = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    high = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return low, high


def t_95(inverse_freedom: Column) -> Column:
    """Approximate the two-sided 95% Student's t critical value, given 1 / degrees of freedom.

    Uses the Cornish-Fisher expansion, accurate to within 0.3% for four or more degrees of freedom.
    """
    z, inv_dof = Z_95, inverse_freedom
    coeff1 = (z**3 + z) / 4
    coeff2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    coeff3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    return z + inv_dof * (coeff1 + inv_dof * (coeff2 + inv_dof * coeff3))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving null and NaN."""
    # Spark treats NaN as greater than any number, including infinity.
    return when(value < low, low).when(value.between(high, inf), high).otherwise(value)


def hashed_uniform(*keys: Column) -> Column:
    """Generate a deterministic uniform sample in the open interval (0, 1) by hashing the keys.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def hashed_gamma(shape: Column, *keys: Column) -> Column:
    """Generate an approximate gamma sample for `shape` >= 1, deterministic like `hashed_uniform`.

    Applies the Wilson-Hilferty approximation to a Box-Muller normal sample.
    """
    radius = sqrt(-2 * log(hashed_uniform(*keys, lit(0))))
    normal = radius * cos(2 * pi() * hashed_uniform(*keys, lit(1)))
    cube_root = 1 - 1 / (9 * shape) + normal / sqrt(9 * shape)
    return shape * F.pow(greatest(cube_root, lit(0.0)), 3)
