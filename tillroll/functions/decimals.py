"""Exact decimal rounding of ratios and averages.

Reports round averages and percentages to two places with halves away from
zero.  Spark's decimal division keeps a limited number of digits before the
final ``round``, so a value such as 12.344999...9 could round twice.  These
helpers divide integers instead: for ``n / d`` with ``d > 0`` the rounded
quotient is ``sign(n) * ((2 * |n| + d) div (2 * d))``, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _unscaled(col: Column, scale: int) -> Column:
    """The integer value of a decimal with ``scale`` fraction digits."""
    return (col * F.lit(10 ** scale)).cast(_WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """a div b for non-negative integral decimals, exact: the remainder is removed first."""
    return ((a - a % b) / b).cast(_WIDE)


def _half_away_quotient(n: Column, d: Column) -> Column:
    """round(n / d) with halves away from zero for integral decimals; null when d is 0."""
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    return F.when(d != 0, sign * _floor_div((an * 2 + ad).cast(_WIDE), (ad * 2).cast(_WIDE)))


def round_ratio(num: Column, den: Column, num_scale: int = 2, den_scale: int = 2,
                multiplier: int = 1, out_scale: int = 2,
                out_type: T.DecimalType | None = None) -> Column:
    """round(num / den * multiplier, out_scale), exact, halves away from zero.

    ``num_scale`` and ``den_scale`` are the fraction digits of the inputs (0 for
    counts).  Null when either input is null or the denominator is zero.
    """
    exp = out_scale + den_scale - num_scale
    n = _unscaled(num, num_scale) * F.lit(multiplier)
    if exp >= 0:
        n = n * F.lit(10 ** exp)
        d = _unscaled(den, den_scale)
    else:
        d = _unscaled(den, den_scale) * F.lit(10 ** (-exp))
    q = _half_away_quotient(n.cast(_WIDE), d.cast(_WIDE))
    scaled = q.cast(_WIDE) * F.lit(10 ** -out_scale).cast(T.DecimalType(out_scale + 1, out_scale))
    return scaled.cast(out_type or T.DecimalType(38, out_scale))


def round_mean(total: Column, count: Column, scale: int = 2,
               out_type: T.DecimalType | None = None) -> Column:
    """Average as round(sum / count of non-null values, scale), exact; null for no values."""
    return round_ratio(total, count, num_scale=scale, den_scale=0, out_scale=scale,
                       out_type=out_type)


def margin_pct(gross_profit_sum: Column, revenue_sum: Column,
               out_type: T.DecimalType = T.DecimalType(20, 2)) -> Column:
    """round(sum(gross profit) / sum(revenue) * 100, 2); null when revenue is 0 or null."""
    return round_ratio(gross_profit_sum, revenue_sum, multiplier=100, out_type=out_type)
