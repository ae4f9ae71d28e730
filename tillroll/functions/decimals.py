"""Exact decimal arithmetic on Spark columns.

Spark's decimal division rounds its quotient to a fixed scale before a later
``round`` rounds again, which can move a value like 12.3449999997 to 12.35.
The helpers here divide integers exactly and round once, half away from zero,
so reports match hand arithmetic to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
_WHOLE = "decimal(38,0)"


def _cent() -> Column:
    return F.lit(0.01).cast("decimal(2,2)")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both inputs must hold whole numbers.  Returns ``decimal(38,0)``, NULL when
    the denominator is 0 or either input is NULL.  The remainder is compared
    with half the divisor in integers, so no rounding happens before the last step.
    """
    n = numerator.cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    an = F.abs(n)
    ad = F.abs(d)
    rem = an % ad
    whole = ((an - rem) / ad).cast(_WHOLE)
    up = F.when(rem * 2 >= ad, F.lit(1)).otherwise(F.lit(0)).cast(_WHOLE)
    magnitude = (whole + up).cast(_WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude).cast(_WHOLE)
    return F.when(d != 0, signed)


def money_ratio(amount: Column, count: Column) -> Column:
    """``amount / count`` in currency, rounded half away from zero to cents.

    ``amount`` is a decimal with at most two places; ``count`` is a whole
    number.  NULL when ``count`` is 0.
    """
    cents = (amount.cast(MONEY) * 100).cast(_WHOLE)
    return (rounded_quotient(cents, count) * _cent()).cast(MONEY)


def percent_ratio(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places.

    ``part`` and ``whole`` are both whole numbers or both decimals with at most
    two places (they are scaled to cents first).  NULL when ``whole`` is 0.
    """
    part_cents = (part.cast(MONEY) * 100).cast(_WHOLE)
    whole_cents = (whole.cast(MONEY) * 100).cast(_WHOLE)
    return (rounded_quotient(part_cents * 10000, whole_cents) * _cent()).cast(MONEY)


def conform_price(price: Column) -> Column:
    """A double price as ``decimal(12,2)``.

    The double is read by its shortest decimal form and rounded half away from
    zero to cents (12.345 becomes 12.35).  NULL, NaN and infinite values, and
    values with more than ten integer digits after rounding, become NULL.
    """
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    return F.when(finite, price.try_cast("decimal(12,2)"))
