"""Exact rounding.

Measures arrive as doubles that stand for short decimals (12.34 kWh). Summing
them as doubles and rounding at the end gives different last digits on
different engines, so sums and means are taken on ``DECIMAL`` values (the
double's shortest decimal text) and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(28,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_exact(c) -> Column:
    """The decimal value of a double, as its shortest decimal text."""
    return _col(c).cast(EXACT_TYPE)


def exact_sum(c) -> Column:
    """Sum of a double column on its decimal values; null when all are null."""
    return F.sum(as_exact(c))


def round_half_up(c, places: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def to_double(c) -> Column:
    return _col(c).cast("double")


def mean_half_up(total, count, places: int) -> Column:
    """Mean ``total / count`` of a decimal sum, rounded half away from zero.

    ``total`` is a decimal sum (scale 10) and ``count`` the number of non-null
    values. The quotient keeps 10 decimal places before the final rounding.
    """
    q = _col(total).cast("decimal(38,10)") / _col(count).cast("decimal(20,0)")
    return F.when(_col(count) > 0, F.round(q, places).cast("double"))


def ratio_half_up(num, den, places: int) -> Column:
    """``num / den`` of two whole numbers, rounded half away from zero, exactly.

    Integer arithmetic only: ``(2 |num| 10^p + den) div (2 den)``, then the sign.
    """
    scale = 10**places
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    m = F.abs(n) * (2 * scale) + d
    b = d * 2
    q = ((m - F.pmod(m, b)) / b).cast("long")
    return F.when(d > 0, (F.signum(n) * q / F.lit(float(scale))).cast("double"))


def bounded(value: Column, low: int, high: int) -> Column:
    """The value itself; outside ``low`` to ``high`` the query fails."""
    message = F.format_string(f"%d is not between {low} and {high}", value)
    return F.when(value.between(low, high), value).otherwise(F.raise_error(message).cast("long"))
