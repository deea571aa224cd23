"""Exact money arithmetic.

Exports store money as 32-bit floats (199.99 is held as 199.99000549...).
Amounts are rounded half up to cents as ``decimal(18,2)`` once, then summed,
compared and ranked as decimals, so float error never decides a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col

MONEY = "decimal(18,2)"


def cents(value) -> Column:
    """A float amount rounded half up to cents as ``decimal(18,2)``.

    The decimal cast rounds the float's stored value HALF_UP, so 199.99
    (stored as 199.99000549...) gives 199.99.
    """
    return as_col(value).cast(MONEY)


def money_sum(value) -> Column:
    """Exact sum of decimal amounts, typed ``decimal(18,2)``."""
    return F.sum(as_col(value)).cast(MONEY)


def ratio_pct(part, whole, scale: int = 2, type_: str = "decimal(5,2)") -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0 or NULL.

    Both are taken in hundredths. A decimal division would round its quotient
    before it is rounded to ``scale``, so whole units are counted instead:
    dividing twice the scaled part plus the whole by twice the whole, without
    its remainder, rounds once.
    """
    def whole_number(value) -> Column:
        return (as_col(value).cast("decimal(22,2)") * 100).cast("decimal(24,0)")

    p, w = whole_number(part), F.nullif(whole_number(whole), F.lit(0))
    above = F.abs(p) * F.lit(2 * 100 * 10 ** scale) + F.abs(w)
    units = (above - above % (F.abs(w) * 2)) / (F.abs(w) * 2)
    return (units.cast("decimal(38,6)") * F.signum(p) * F.signum(w) / 10 ** scale).cast(type_)


def percent(part, whole) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(as_col(part).cast("double") * 100,
                        F.nullif(as_col(whole).cast("double"), F.lit(0.0)))
