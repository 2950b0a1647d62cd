"""Exact pro-rata money arithmetic.

Spark divides ``bigint`` values in floating point and may cut a decimal
quotient to six places before ``round`` sees it, so prorating a small amount
over a long period can round the wrong way. Here the quotient is computed in
integers: with ``x = minor_units * numerator`` and ``d = denominator > 0`` the
rounded magnitude is ``(2|x| + d) div (2d)``, i.e. half away from zero, and the
sign is restored afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INT = DecimalType(38, 0)


def exact_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for integral decimals, ``b > 0``, without rounding error.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal quotient is an
    exact integer.
    """
    a, b = a.cast(_INT), b.cast(_INT)
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def prorate(amount: Column, numerator: Column, denominator: Column, scale: int = 2,
            precision: int = 18) -> Column:
    """``round(amount * numerator / denominator, scale)``, half away from zero, exactly.

    ``amount`` is a decimal with at most two places, or ``scale`` if that is
    more; ``numerator`` and ``denominator`` are integers. Only the quotient is
    rounded. NULL when the denominator is not positive.
    """
    places = max(scale, 2)
    units = (amount * F.lit(10 ** places)).cast(_INT)
    x = units * numerator.cast(DecimalType(20, 0))
    d = denominator.cast(DecimalType(20, 0)) * F.lit(10 ** (places - scale))
    magnitude = exact_div(F.abs(x) * F.lit(2) + d, d * F.lit(2))
    signed = F.when(x < 0, -magnitude).otherwise(magnitude)
    value = (signed / F.lit(10 ** scale)).cast(DecimalType(precision, scale))
    return F.when(d > 0, value)


def share(amount: Column, numerator: Column, denominator: Column) -> Column:
    """``amount * numerator / denominator`` in units of 10**-12, cut to a whole
    number. Sums of these are exact, so they don't depend on the order of rows;
    :func:`from_share` gives the sum as a double."""
    units = (amount * F.lit(100)).cast(DecimalType(18, 0)).cast(_INT) * numerator.cast(DecimalType(20, 0)) * F.lit(10 ** 10)
    return exact_div(units, denominator)


def from_share(total: Column) -> Column:
    return total.cast("double") / F.lit(1e12)
