"""Numeric rules that keep results reproducible across engines and layouts.

* Integer sums are exact; a mean share is ``double(sum * pct) / (100 * n)``, one
  division at the end, so the result does not depend on partition order.
* Money is rounded half up to cents in doubles: ``floor(100 x + 0.5) / 100``.
* Random draws are keyed on a string, never on a partition-dependent generator.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0
_TWO_POW_53 = 9007199254740992.0


def round_cents(x: Column) -> Column:
    """Round half up to two decimals: floor(100 x + 0.5) / 100.

    ``floor`` gives a 64-bit integer; doubles from 2^53 on are whole already and skip it.
    """
    cents = x * F.lit(100.0) + F.lit(0.5)
    whole = F.when(F.abs(cents) < F.lit(_TWO_POW_53), F.floor(cents).cast("double")).otherwise(cents)
    return whole / F.lit(100.0)


def int_div(total: Column, count: Column) -> Column:
    """``total div count``: integer division truncated toward zero; null on 0."""
    return F.when(
        count != 0, F.call_function("div", total.cast("long"), count.cast("long"))
    )


def mean_of_long(total: Column, rows: Column) -> Column:
    """Exact integer sum divided once by the row count, as a double."""
    return F.when(rows > 0, total.cast("double") / rows.cast("double"))


def mean_share(price_sum: Column, rows: Column, pct) -> Column:
    """``pct`` percent of the mean price: double(sum * pct) / (100 * rows).

    ``double(sum) * pct`` equals ``double(sum * pct)`` while the sum is below
    2^53, and never overflows.  Null when there are no rows.
    """
    pct_col = pct if isinstance(pct, Column) else F.lit(pct)
    return F.when(
        rows > 0,
        (price_sum.cast("double") * pct_col) / (F.lit(100) * rows).cast("double"),
    )


def standard_normal_draw(key: Column) -> Column:
    """A standard normal value determined by a key string.

    The MD5 digest of the key's UTF-8 bytes gives two 32-bit integers from hex
    digits 1-8 and 9-16; each becomes a uniform ``(n + 0.5) / 2^32`` and the
    Box-Muller transform turns the pair into ``sqrt(-2 ln ua) cos(2 pi ub)``.
    The same key gives the same draw on any partitioning.
    """
    digest = F.md5(key)
    a = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    b = F.conv(F.substring(digest, 9, 8), 16, 10).cast("double")
    ua = (a + F.lit(0.5)) / F.lit(_TWO_POW_32)
    ub = (b + F.lit(0.5)) / F.lit(_TWO_POW_32)
    return F.sqrt(F.lit(-2.0) * F.log(ua)) * F.cos(F.lit(2.0 * math.pi) * ub)


def _tail_polynomial(degree: int = 20) -> tuple[float, list[float]]:
    """Smallest t and coefficients for the tail of the normal distribution.

    With t = 1 / (1 + z / 2), the chance of a value above z >= 0 is t exp(p(t) - z^2 / 2).
    """
    least = 1.0 / 19.0

    def p(t):
        z = 2.0 / t - 2.0
        return np.log([0.5 * math.erfc(x / math.sqrt(2.0)) for x in z]) + z * z / 2.0 - np.log(t)

    fitted = np.polynomial.Chebyshev.interpolate(p, degree, domain=[least, 1.0])
    return least, fitted.convert(kind=np.polynomial.Polynomial, domain=[least, 1.0], window=[-1, 1]).coef.tolist()


_LEAST_T, _TAIL = _tail_polynomial()


def log_normal_cdf(z: Column) -> Column:
    """Logarithm of the chance that a standard normal value is at most ``z``, far tails included."""
    size = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + size / F.lit(2.0))
    u = (F.greatest(t, F.lit(_LEAST_T)) - F.lit((1.0 + _LEAST_T) / 2.0)) / F.lit((1.0 - _LEAST_T) / 2.0)
    p = F.lit(_TAIL[-1])
    for coefficient in reversed(_TAIL[:-1]):
        p = p * u + F.lit(coefficient)
    log_tail = F.log(t) + p - size * size / F.lit(2.0)
    return F.when(z < 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))
