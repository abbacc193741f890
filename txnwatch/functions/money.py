"""Exact decimal arithmetic for money and percentages, rounded once, half up.

Spark's ``avg`` on decimals and decimal division already round to six places, so
``round(avg(x), 2)`` rounds twice and can be a cent off. These helpers work in integer
units instead: for a non-negative numerator ``a`` and positive ``n`` the half-up quotient
is ``(2 * a + n) div (2 * n)``, computed with Spark's exact decimal ``div``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_quotient(units: Column, n: Column) -> Column:
    """``round(units / n)`` to an integer, half away from zero, as BIGINT.

    NULL when ``units`` is NULL or ``n`` is 0 or NULL. The quotient must fit in BIGINT,
    which holds for means of money and for percentages.
    """
    a = units.cast("decimal(38,0)")
    d = n.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(a) * F.lit(2) + d, d * F.lit(2))
    signed = F.when(a < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed)


def cents(amount: Column) -> Column:
    """A DECIMAL(p,2) amount as an exact integer number of cents."""
    return (amount * F.lit(100)).cast("decimal(38,0)")


def from_units(units: Column, scale: int, precision: int) -> Column:
    """An integer count of ``10**-scale`` units as DECIMAL(precision, scale)."""
    return (units.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def mean_money(total: Column, n: Column, precision: int = 15) -> Column:
    """Exact mean of a money sum over ``n`` rows, rounded once to cents, half up."""
    return from_units(half_up_quotient(cents(total), n), 2, precision)


def percent(part: Column, whole: Column, scale: int, precision: int) -> Column:
    """``100 * part / whole`` rounded once to ``scale`` decimals, half up; NULL if whole is 0."""
    return from_units(half_up_quotient(part * F.lit(100 * 10**scale), whole), scale, precision)


def millions(total: Column) -> Column:
    """A money sum in millions, rounded once to two decimals, half up, as DECIMAL(20,2)."""
    return from_units(half_up_quotient(cents(total), F.lit(1_000_000)), 2, 20)


def rupees(amount: Column) -> Column:
    """Display format: the rupee sign, comma thousands separators, two decimals."""
    return F.concat(F.lit("₹"), F.format_number(amount, 2))
