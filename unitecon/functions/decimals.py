"""Exact money arithmetic on Spark decimals.

Money is ``decimal(18,2)`` on input and ``decimal(38,2)`` in every report.
Ratios are rounded to two places, half away from zero, as PostgreSQL's
``ROUND(numeric, 2)`` does.

Spark's decimal division keeps only six fractional digits once the operand
types are wide (for example a ``decimal(38,2)`` sum divided by another), so
``0.004999996`` would first become ``0.005000`` and then round up to ``0.01``.
To stay exact for any magnitude, the rounded ratios below are computed in
integer hundredths: both operands are scaled to whole cents, and
``round(a / b)`` is evaluated as ``(2|a| + |b|) div 2|b|`` with the sign
restored. Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
"""Type of every money and ratio column in the reports."""

_INTEGER = "decimal(38,0)"


def money(col: Column) -> Column:
    """Cast to the report money type ``decimal(38,2)``."""
    return col.cast(MONEY)


def _cents(col: Column) -> Column:
    """Exact integer number of hundredths in ``col`` (at most two decimals)."""
    return (col.cast(MONEY) * F.lit(100)).cast(_INTEGER)


def _rounded_hundredths(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` half away from zero, both integers.

    NULL when either side is NULL or the denominator is zero.
    """
    a = F.abs(numerator)
    b = F.abs(denominator)
    quotient = F.call_function("div", a * F.lit(2) + b, b * F.lit(2))
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    return F.when(denominator != 0, signed)


def _as_money(hundredths: Column) -> Column:
    return (hundredths.cast(_INTEGER) / F.lit(100)).cast(MONEY)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """``ROUND(numerator / denominator, 2)``; NULL on NULL input or zero divisor.

    Operands are counts or money with at most two decimals.
    """
    scaled = _cents(numerator) * F.lit(100)
    return _as_money(_rounded_hundredths(scaled, _cents(denominator)))


def round_percent(numerator: Column, denominator: Column) -> Column:
    """``ROUND(100 * numerator / denominator, 2)``; NULL on zero divisor."""
    scaled = _cents(numerator) * F.lit(10000)
    return _as_money(_rounded_hundredths(scaled, _cents(denominator)))


def round_money(col: Column) -> Column:
    """Round a decimal with more places to two, half away from zero."""
    return money(F.round(col, 2))
